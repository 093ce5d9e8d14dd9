"""Quality rules as a short-circuit cascade.

Every document gets its text statistics and two base conditions (enough words,
not mostly repeated phrases). Documents that pass them go through rejection
rules, each of which sees only what the rules before it kept. The order comes
from a sample: each rule's cost per document and the share it rejects are
measured, and rules run by rejections per second, so most bad documents leave
after the cheapest test that finds them. The order never changes a verdict.
"""
from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.words import byte_slices, mix, per_document, split_words, utf8_buffer

#: English insults; one of them rejects a document, as do the words that labels teach.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
PATTERN_WORDS = 200
#: Labelled documents from which toxic words are learned at most; a quarter of them checks the words.
MAX_LABELS = 20_000


def _share(texts: pa.Array, counted: str, among: str) -> np.ndarray:
    part = pc.count_substring_regex(texts, counted).to_numpy(zero_copy_only=False)
    whole = pc.count_substring_regex(texts, among).to_numpy(zero_copy_only=False)
    return part / np.maximum(whole, 1)


def _byte_share(texts: pa.Array, characters: bytes) -> np.ndarray:
    """Occurrences of ASCII characters per blank-separated word."""
    data, offsets = utf8_buffer(texts)
    wanted, blank = np.zeros(256, bool), np.zeros(256, bool)
    wanted[list(characters)] = True
    blank[list(b" \n")] = True
    return per_document(wanted[data], offsets) / (per_document(blank[data], offsets) + 1)


@dataclass(frozen=True)
class Rule:
    """A named test that says for each text (never null) whether to reject it."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def insult_rule(words: Iterable[str]) -> Rule:
    """Reject texts with one of the words, in any case and alphabet."""
    words = sorted(set(words))
    patterns = [r"(?i)(?:^|[^\p{L}\p{M}\p{N}_])(?:" + "|".join(map(re.escape, words[k:k + PATTERN_WORDS])) + r")(?:[^\p{L}\p{M}\p{N}_]|$)"
                for k in range(0, len(words), PATTERN_WORDS)]

    def rejects(texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for pattern in patterns:
            found |= pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        return found

    return Rule("insults", rejects)


RULES = (
    Rule("symbols", lambda texts: _byte_share(texts, b"#*$%&|<>") > 0.1),
    Rule("shouting", lambda texts: _share(texts, r"\p{Lu}", r"\p{L}") > 0.4),
    Rule("exclamations", lambda texts: _byte_share(texts, b"!") > 0.1),
    Rule("few_letters", lambda texts: _share(texts, r"\p{L}", r"[^\s]") < 0.6),
    insult_rule(INSULTS),
)


def learn_toxic_words(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS,
                      min_contexts: int = 5, min_share: float = 0.9) -> list[str]:
    """Words of any language that mark documents labelled toxic.

    `labels` has doc_id and toxic (0 or 1). About `max_labels` of them are drawn by hash. In
    three quarters of these a word must follow `min_contexts` different words in toxic
    documents, so that copies of one document do not count as many, and at least `min_share`
    of the documents that have it must be toxic. The share must hold in the last quarter too,
    where the word must occur.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    drawn = (labels.where(place < int(min(1, max_labels / max(labels.count(), 1)) * (1 << 30)))
             .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).withColumn("held", place % 4 == 0))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_slices(batch["text"]):
                lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+").to_pylist()
                seen = [dict(zip(words, ["", *words])) for words in lists]
                row = pa.array(np.repeat(np.arange(first, first + len(seen)), [len(words) for words in seen]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([word for words in seen for word in words], pa.string()),
                     pa.array([before for words in seen for before in words.values()], pa.string()),
                     batch["toxic"].take(row), batch["held"].take(row)], ["word", "before", "toxic", "held"])

    words = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic", "held")
             .mapInArrow(list_words, "word string, before string, toxic boolean, held boolean").where("word <> ''"))
    context = F.when(F.expr("toxic AND NOT held"), F.expr("shiftleft(1L, CAST(pmod(xxhash64(before), 64) AS INT))"))
    found = words.groupBy("word").agg(
        F.bit_count(F.bit_or(context)).alias("contexts"),
        F.expr("avg(CAST(toxic AS INT)) FILTER (WHERE NOT held)").alias("learned"),
        F.expr("avg(CAST(toxic AS INT)) FILTER (WHERE held)").alias("checked"))
    return sorted(r.word for r in found.where(
        (F.col("contexts") >= min_contexts) & (F.col("learned") >= min_share) & (F.col("checked") >= min_share)).select("word").collect())


def cascade(texts: pa.Array, alive: np.ndarray, rules: tuple[Rule, ...]) -> np.ndarray:
    """Index of the rule that rejects each text, or -1; only `alive` texts are tested."""
    verdict = np.full(len(texts), -1)
    rows = np.flatnonzero(alive)
    for k, rule in enumerate(rules):
        if not len(rows):
            break
        bad = rule.rejects(texts.take(pa.array(rows)))
        verdict[rows[bad]] = k
        rows = rows[~bad]
    return verdict


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, fraction: float = 0.005) -> tuple[Rule, ...]:
    """Rules by rejections per second of work, measured on a sample of documents.

    The tasks that hold the sample time the rules and return one row per rule,
    so no text reaches the driver. With an empty sample the given order stays.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in byte_slices(batch["text"]):
                texts = pc.fill_null(texts, "")
                for k, rule in enumerate(rules):
                    began = time.thread_time()
                    rejected = int(rule.rejects(texts).sum())
                    yield pa.RecordBatch.from_pydict(
                        {"rule": [k], "seconds": [time.thread_time() - began], "rejected": [rejected]},
                        pa.schema([("rule", pa.int32()), ("seconds", pa.float64()), ("rejected", pa.int64())]))

    sample = docs.select("text").sample(fraction, seed=7)
    found = (sample.mapInArrow(measure, "rule int, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds"), F.sum("rejected")).collect())
    worth = {rule: rejected / max(seconds, 1e-9) for rule, seconds, rejected in found}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: (-worth.get(k, 0.0), k)))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols, repeated lines and words in repeated phrases."""
    words = split_words(texts)
    data, offsets, n = words.data, words.offsets, len(texts)
    solid = np.ones(256, bool)
    solid[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False  # white space, bytes inside a code point
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True

    line_end = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    line_start = np.concatenate([[0], line_end[:-1] + (data[np.minimum(line_end[:-1], len(data) - 1)] == 10)]) if len(data) else line_end[:0]
    line_end = line_end[:len(line_start)]
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_document = np.searchsorted(offsets, line_start, "right") - 1
    key = mix(words.span_hashes(line_start, line_end) + mix(line_document.astype(np.uint64)))
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False

    position, run = words.runs(3)
    document = words.documents
    run = mix(run + mix(document[position].astype(np.uint64)))
    _, which, count = np.unique(run, return_inverse=True, return_counts=True)
    repeated = position[count[which] > 1]
    in_repeat = np.zeros(len(words.start), bool)
    for k in range(3):
        in_repeat[repeated + k] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_document(solid[data], offsets),
        "n_symbols": per_document(symbol[data], offsets),
        "n_dup_lines": np.bincount(line_document[again], minlength=n),
        "n_repeat_words": per_document(in_repeat, words.first),
    }


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                  max_repeat_percent: int = 50, fraction: float = 0.005) -> DataFrame:
    """Text statistics and verdict of every document.

    Returns doc_id, the five counts, `base_failed` (fewer than `min_words` words,
    or more than `max_repeat_percent` percent of them in repeated three-word
    phrases), `rejected_by` (a rule's name or null) and `kept`. A null text counts
    as empty; repeated rows are judged one by one; other columns are not read.
    """
    ordered = order_rules(docs, rules, fraction)
    names = np.array([rule.name for rule in ordered] + [None], object)
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, base_failed boolean, rejected_by string, kept boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_slices(batch["text"]):
                texts = pc.fill_null(texts, "")
                stats = text_statistics(texts)
                failed = (stats["n_words"] < min_words) | (
                    100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])
                verdict = cascade(texts, ~failed, ordered)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)),
                     *(pa.array(v.astype(np.int64)) for v in stats.values()), pa.array(failed),
                     pa.array(names[verdict], pa.string()), pa.array(~failed & (verdict < 0))],
                    ["doc_id", *stats, "base_failed", "rejected_by", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document of a folder, with toxic words from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    toxic = learn_toxic_words(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rules = tuple(insult_rule([*INSULTS, *toxic]) if rule.name == "insults" else rule for rule in RULES)
    return judge_quality(docs, rules).drop("rejected_by")
