"""Spelling variants: words of a corpus that differ in one character, grouped under common forms.

All frequent words stand in one trie, forwards and, behind a blank, backwards. States of
(word, position, node, edits) walk down it: one join with the trie's edges per depth moves
every state one letter on. A word starts at the node of its own first half, since an edit
there is met in the second half of the word read backwards. So states start where few words
share a node, and most end one letter after their edit. States that reach the end of their
word with one edit name the near words.
"""
from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.sinks.store import cut_lineage, cut_lineage_counted

MIN_LETTERS = 5
MIN_COUNT = 3
#: One run in so many loses a letter, which gives the corpus misspellings to find.
DROP_ONE_IN = 97
LETTER_DEPTH = 32
WORDS_HELD = 200_000
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_STATE = ["word", "position", "node", "edits"]


def corpus_words(docs: DataFrame, drop_one_in: int = 0) -> DataFrame:
    """Each word (A-Z folded) with its number of occurrences, n.

    Words are runs of Latin letters. With `drop_one_in`, runs of a document whose checksum it
    divides lose one letter. Counts are added up within a task before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                runs = Counter(map(re.Match.group, _RUN.finditer((text.as_py() or "").translate(_LOWER))))
                prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in runs.items():
                    if drop_one_in and (code := zlib.crc32(run.encode(), prefix)) % drop_one_in == 0:
                        run = run[:code % len(run)] + run[code % len(run) + 1:]
                    held[run] += n
                if len(held) > WORDS_HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _letter(word: str, position: str) -> F.Column:
    return F.expr(f"substring({word}, {position} + 1, 1)")


def _walks(words: DataFrame) -> DataFrame:
    """Every word forwards and, behind a blank, backwards, with its length and first position."""
    size = F.length("word")
    forwards = words.select("word", size.alias("size"), F.floor(size / 2).alias("start"))
    backwards = words.select(F.concat(F.lit(" "), F.reverse("word")).alias("word"), (size + 1).alias("size"),
                             (size - F.floor(size / 2) + 1).alias("start"))
    return forwards.unionByName(backwards).select(
        "word", F.col("size").cast("int"), F.least("start", F.lit(LETTER_DEPTH)).cast("int").alias("start"))


def _trie_edges(walks: DataFrame) -> DataFrame:
    """Edges (depth, node, label) below every node where a state can stand.

    A node is named by its letters. A label is one letter, but the whole rest of the word at
    LETTER_DEPTH, so that very long words add no further depths.
    """
    last = F.least(F.col("size") - 1, F.lit(LETTER_DEPTH))
    return (walks.select("word", F.explode(F.sequence(F.greatest(F.least("start", last) - 1, F.lit(0)), last)).alias("depth"))
            .select("depth", F.expr("substring(word, 1, depth)").alias("node"),
                    F.when(F.col("depth") < LETTER_DEPTH, _letter("word", "depth"))
                    .otherwise(F.expr("substring(word, depth + 1)")).alias("label")).distinct())


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one letter further down: the same letter, or another one, or one letter left out.

    Of two words with different letters the one with the smaller letter finds the other; of two
    words with different lengths the longer one does.
    """
    own, after = _letter("word", "position"), _letter("word", "position + 1")
    same, unchanged = F.col("label") == own, F.col("edits") == 0
    moved = states.join(edges.select("node", "label"), "node").where(
        same | (unchanged & ((F.col("label") > own) | (F.col("label") == after))))

    def state(condition: F.Column, letters: int, edits: F.Column) -> F.Column:
        return F.when(condition, F.struct((F.col("position") + letters).alias("position"), edits.cast("int").alias("edits")))

    reached = F.array_compact(F.array(
        state(same, 1, F.col("edits")), state(unchanged & (F.col("label") > own), 1, F.lit(1)),
        state(unchanged & (F.col("label") == after), 2, F.lit(1))))
    return moved.select("word", "size", F.concat("node", "label").alias("node"), F.inline(reached)).select("size", *_STATE)


def _ends(states: DataFrame) -> DataFrame:
    """Words whose states have arrived, with the node reached; the last letter may be left out."""
    return states.where((F.col("edits") == 1) & (F.col("position") == F.col("size"))
                        | (F.col("edits") == 0) & (F.col("position") == F.col("size") - 1)).select("word", F.col("node").alias("other"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, other), both ways, that differ by one inserted, deleted or replaced character.

    `words` are distinct and not null. Words that share their first and last LETTER_DEPTH letters
    are compared on what lies behind these.
    """
    walks = cut_lineage(_walks(words), "word-walks")
    edges = cut_lineage(_trie_edges(walks), "trie-edges")
    span = walks.agg(F.min("start"), F.max(F.least("size", F.lit(LETTER_DEPTH)))).first()
    found, states = [], None
    for depth in range(span[0] or 0, (span[1] if span[1] is not None else -1) + 1):
        entering = walks.where(F.col("start") == depth).select(
            "size", "word", F.col("start").alias("position"), F.expr("substring(word, 1, start)").alias("node"), F.lit(0).alias("edits"))
        states = entering if states is None else states.unionByName(entering)
        found.append(_ends(states))
        here = edges.where(F.col("depth") == depth)
        if depth < LETTER_DEPTH:
            states = cut_lineage(_step(states.where("position < size"), here), "trie-states")
        else:
            rest = F.expr("substring(word, position + 1)")
            alike = F.when(F.col("edits") == 1, rest == F.col("label")).otherwise(F.levenshtein(rest, F.col("label"), 1) == 1)
            found.append(states.join(here, "node").where(alike).select("word", F.concat("node", "label").alias("other")))
    if not found:
        return words.select("word", F.col("word").alias("other")).limit(0)

    def readable(name: str) -> F.Column:
        return F.when(F.col(name).startswith(" "), F.reverse(F.expr(f"substring({name}, 2)"))).otherwise(F.col(name)).alias(name)

    # Stored first, so that the plan of what follows doesn't hold every depth.
    reached = cut_lineage(reduce(DataFrame.unionByName, found).select(readable("word"), readable("other")), "nodes-reached")
    pairs = reached.join(words.select(F.col("word").alias("other")), "other", "left_semi")
    both = F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))
    return pairs.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of `forms` (word, form) leads to.

    A form is at least twice as frequent as its word, so chains are short and pointers that
    double their reach arrive after a few joins.
    """
    reach, moved = cut_lineage(forms.select("word", F.col("form").alias("root")), "word-roots"), 1
    while moved:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reach.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = cut_lineage(step, "word-roots")
        reach, moved = step.select("word", "root"), step.where("moved").limit(1).count()
    return reach


def spelling_variants(counts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent words with the commoner spelling that each is a variant of.

    `counts` has a row per word with its occurrences n. Of the words with enough letters and
    occurrences, returns word, n, form (the most frequent near word, ties the first in code-point
    order, if it is at least twice as frequent), form_n, root (where a chain of forms ends, else
    the word itself) and n_near. Null words and other columns are left out.
    """
    words = cut_lineage(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "frequent-words")
    other = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = (near_words(words.select("word")).join(other, "other").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")))
    common = -F.col("best.less") >= 2 * F.col("n")
    named = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")), "word-forms")
    roots = _roots(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of a folder's documents, dropped letters included."""
    return spelling_variants(corpus_words(spark.read.parquet(f"{folder}/documents.parquet"), DROP_ONE_IN))
