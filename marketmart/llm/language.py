"""Language of text by a linear-chain conditional random field over words.

Every word gets a score per language from its letters: affixes, letter n-grams and the
word itself. Learned transitions tie neighbours together, so text that switches language
is labelled in stretches, and forward-backward gives each word's probabilities. A
document's language is the one with the most expected words.

The field is trained on a bounded sample of labelled texts, cut into stretches and mixed,
so that it sees changes of language. Prediction works on arrays: words are scored once per
batch, and sequences run in blocks side by side, so one long text is no slower than many
short ones.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.words import Words, byte_slices, mix, split_words

FEATURE_BITS = 17
BLOCK = 64
SLICE_BYTES = (1 << 19) - 1
UNKNOWN = "und"
#: All ASCII characters but letters stand between words.
_NOT_LETTER = np.arange(256) < 128
_NOT_LETTER[[*range(65, 91), *range(97, 123)]] = False


@dataclass
class WordField:
    """A trained field: languages, feature weights and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def letter_words(texts: pa.Array) -> Words:
    """Lower-case words of letters."""
    return split_words(pc.utf8_lower(pc.fill_null(texts, "")), separators=_NOT_LETTER)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of the distinct words, where each word's begin, and each word's number.

    Words are framed by boundary marks, so the n-grams at their ends are its affixes; the
    whole word is the lexicon feature.
    """
    hashes = words.hashes
    distinct, sample, number = np.unique(hashes, return_index=True, return_inverse=True)
    if not len(distinct):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), number
    begin, size = words.start[sample], words.end[sample] - words.start[sample]
    stop = np.cumsum(size + 2)
    first = stop - size - 2
    place = np.arange(stop[-1]) - np.repeat(first, size + 2)
    framed = words.data[np.minimum(np.repeat(begin, size + 2) + np.maximum(place - 1, 0), len(words.data) - 1)].astype(np.uint64)
    framed[first], framed[stop - 1] = 1, 2
    left, features, owner = np.repeat(size + 2, size + 2) - place, [distinct], [np.arange(len(distinct))]
    value = np.zeros(len(framed), np.uint64)
    for n in range(1, 6):
        value[:len(framed) - n + 1] = value[:len(framed) - n + 1] * np.uint64(257) + framed[n - 1:]
        if n > 1:
            inside = np.flatnonzero(left >= n)
            features.append(mix(value[inside] + np.uint64(n << 56)))
            owner.append(np.repeat(np.arange(len(distinct)), size + 2)[inside])
    order = np.argsort(np.concatenate(owner), kind="stable")
    counts = np.bincount(np.concatenate(owner), minlength=len(distinct))
    features = (np.concatenate(features)[order] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return features, np.concatenate([[0], np.cumsum(counts)]), number


def word_scores(features: np.ndarray, begin: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean feature weight per word and language, as positive factors of at most 1."""
    if len(begin) == 1:
        return np.zeros((0, weights.shape[1]))
    total = np.add.reduceat(weights[features], begin[:-1]) / np.diff(begin)[:, None] ** 0.5
    return np.exp(total - total.max(1, keepdims=True))


def _scaled(values: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
    return values / np.maximum(values.sum(axes, keepdims=True), 1e-300)


def expected_words(factors: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of words per document and language, by forward-backward.

    Documents are cut into blocks. Each block's transfer matrix gives the messages at its
    ends; then all blocks run forward and backward at once. The result is exact.
    """
    languages, documents = factors.shape[1], len(first) - 1
    counts = np.diff(first)
    blocks = -(-counts // BLOCK)
    document = np.repeat(np.arange(documents), blocks)
    rank = np.arange(len(document)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = first[document] + rank * BLOCK
    size = np.minimum(first[document + 1] - begin, BLOCK)
    step = np.exp(transitions)
    at = lambda k: factors[np.minimum(begin + k, len(factors) - 1)]
    transfer = np.tile(np.eye(languages), (len(document), 1, 1))
    for k in range(int(size.max(initial=0))):
        moved = _scaled((transfer @ step) * at(k)[:, None, :], (1, 2))
        transfer = np.where((k < size)[:, None, None], moved, transfer)
    enter, leave = np.ones((2, len(document), languages)) / languages
    head = np.cumsum(blocks) - blocks
    for r in range(1, int(blocks.max(initial=0))):
        now = head[blocks > r] + r
        enter[now] = _scaled((enter[now - 1][:, None, :] @ transfer[now - 1])[:, 0], (1,))
    for r in range(int(blocks.max(initial=0)) - 1, 0, -1):
        now = head[blocks > r] + r
        leave[now - 1] = _scaled((transfer[now] @ leave[now][:, :, None])[:, :, 0], (1,))
    forward, message = np.zeros((int(size.max(initial=0)), len(document), languages)), enter
    for k in range(len(forward)):
        message = np.where((k < size)[:, None], _scaled((message @ step) * at(k), (1,)), message)
        forward[k] = message
    expected, message = np.zeros((len(document), languages)), leave
    for k in range(len(forward) - 1, -1, -1):
        inside = (k < size)[:, None]
        expected += np.where(inside, _scaled(forward[k] * message, (1,)), 0)
        message = np.where(inside, _scaled((message * at(k)) @ step.T, (1,)), message)
    out = np.zeros((documents, languages))
    np.add.at(out, document, expected)
    return out


def train_field(texts: list[str], labels: list[str], passes: int = 6, length: int = 48, seed: int = 5) -> WordField:
    """Fit a field by stochastic gradient on the likelihood of word labels."""
    languages = sorted(set(labels))
    count, pick = len(languages), np.random.default_rng(seed)
    weights, transitions = np.zeros((1 << FEATURE_BITS, count), np.float32), np.zeros((count, count))
    words = letter_words(pa.array(texts, pa.string()))
    features, begin, number = word_features(words)
    gold = np.array([languages.index(label) for label in labels], np.int64)[words.documents]
    cuts = np.flatnonzero(np.diff(words.documents, prepend=-1)) if len(number) else np.zeros(0, np.int64)
    squares, transition_squares = np.full(weights.shape, 1e-2, np.float32), np.full((count, count), 1e-2)
    for _ in range(passes):
        marks = np.unique(np.concatenate([cuts, np.flatnonzero(pick.random(len(number)) < 0.06), [0]]))
        stretches = np.split(np.arange(len(number)), marks[1:])
        order = np.concatenate([stretches[k] for k in pick.permutation(len(stretches))])
        sequences = order[:len(order) // length * length].reshape(-1, length)
        for k in range(0, len(sequences), 64):
            batch = sequences[k:k + 64].T
            used, place = np.unique(number[batch], return_inverse=True)
            size = np.diff(begin)[used]
            own = features[np.arange(size.sum()) + np.repeat(begin[used] - np.cumsum(size) + size, size)]
            factors = word_scores(own, np.concatenate([[0], np.cumsum(size)]), weights)[place.reshape(batch.shape)]
            step, message = np.exp(transitions), np.full((batch.shape[1], count), 1 / count)
            forward = [message := _scaled((message @ step) * f, (1,)) for f in factors]
            message, push = np.ones((batch.shape[1], count)), np.zeros((count, count))
            slope = np.zeros((len(used), count))
            truth = np.eye(count)[gold[batch]]
            for t in range(length - 1, -1, -1):
                np.add.at(slope, place.reshape(batch.shape)[t], truth[t] - _scaled(forward[t] * message, (1,)))
                message = message * factors[t]
                if t:
                    push += truth[t - 1].T @ truth[t] - _scaled(forward[t - 1][:, :, None] * step * message[:, None, :], (1, 2)).sum(0)
                message = _scaled(message @ step.T, (1,))
            slope = np.repeat(slope / size[:, None] ** 0.5, size, axis=0)
            touched, which = np.unique(own, return_inverse=True)
            change = np.column_stack([np.bincount(which, slope[:, c], len(touched)) for c in range(count)])
            squares[touched] += change ** 2
            weights[touched] += 0.2 * change / np.sqrt(squares[touched])
            transition_squares += push ** 2
            transitions += 0.2 * push / np.sqrt(transition_squares)
    return WordField(languages, weights, transitions)


def labelled_sample(docs: DataFrame, per_language: int, longest: int) -> tuple[list[str], list[str]]:
    """About `per_language` texts of each language, of at most `longest` characters, by hash order."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= longest)).select("text", "lang")
    counts = {row.lang: row["count"] for row in docs.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    chosen = usable.where(F.rand(3) < share[F.col("lang")]).limit(2 * per_language * len(counts)).collect()
    chosen.sort()
    return [row.text for row in chosen], [row.lang for row in chosen]


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 250, longest: int = 20_000) -> DataFrame:
    """Language of every document, from its text alone.

    `labelled` has text and lang; the field learns from about `per_language` texts of each
    language, each of at most `longest` characters. Returns doc_id, lang_pred and score (0 to
    1: the share of words expected in that language). A null text, one without letters, or any
    text when nothing is labelled gives `und` and 0. Repeated rows are judged one by one; other
    columns are not read.
    """
    field = train_field(*labelled_sample(labelled, per_language, longest))
    names = np.array([*field.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in byte_slices(batch["text"], SLICE_BYTES):
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(texts), -1), np.zeros(len(texts))
                if field.languages:
                    words = letter_words(texts)
                    features, begin, number = word_features(words)
                    expected = expected_words(word_scores(features, begin, field.weights)[number], words.first, field.transitions)
                    best = np.where(lettered, expected.argmax(1), -1)
                    score = np.where(lettered, expected.max(1) / np.maximum(np.diff(words.first), 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents by the checksum of their id; they are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of a folder, learned from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
