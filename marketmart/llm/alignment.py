"""Alignment of two tokenizers over the same texts.

One tokenizer is byte-level, the other works on pieces with a blank written as U+2581. Where
both end a token at the same byte, their tokens fall into groups. To find the groups, every
token points to its farthest-right overlapping token. Pointers that double their reach then
lead each token to the last one of its group, for all texts of a slice at once.

Neither tokenizer has a token across a blank between two visible characters. So a slice is cut
there, and each different cut is tokenised and aligned once. Counts of linked ids are gathered
over the corpus first. In the second pass every task knows the most frequent pairs, up to a fixed
number; rarer ones are joined.
"""
from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.words import byte_slices, per_document, utf8_buffer
from marketmart.sinks.store import cut_lineage, cut_lineage_counted

#: Files in the folder of tokenizers.
BYTE_RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 4 << 20
KNOWN_PAIRS = 1 << 20
PAIRS_HELD = 1 << 20
_NOTHING = pa.scalar("", pa.large_string())
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokenizers:
    """Both tokenizers, with the length in bytes of every token."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.by_bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]
        self.by_pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        pieces = range(self.by_pieces.get_piece_size())
        texts = [bytes([int(self.by_pieces.id_to_piece(i)[3:5], 16)]) if self.by_pieces.is_byte(i)
                 else self.by_pieces.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.b_size = np.array([len(text) for text in texts], np.int64)
        self.b_begin, self.b_bytes = np.cumsum(self.b_size) - self.b_size, np.frombuffer(b"".join(texts), np.uint8)


_load = lru_cache(maxsize=1)(Tokenizers)


def _spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions begin[i] to begin[i] + size[i] - 1 for every i, end to end."""
    total = np.cumsum(size)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + size, size)


def between_visible(data: np.ndarray) -> np.ndarray:
    """Which bytes are a blank between two visible characters, neither of them a wider blank.

    Visible are ASCII characters and letters of two bytes; others may be missed.
    """
    plain, lead = (data > 0x20) & (data < 0x7F), (data >= 0xC3) & (data <= 0xDF)
    found = data == 0x20
    found[:1] = found[-1:] = False
    found[1:] &= plain[:-1] | np.concatenate([[False], lead[:-2]])[:len(data) - 1]
    found[:-1] &= plain[1:] | lead[1:]
    return found


def cut_at_blanks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts with a blank in front, cut before blanks between visible characters.

    Returns the cuts of all texts end to end, and where those of each text begin. An empty or
    null text has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), _NOTHING, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, _NOTHING))
    data, offsets = utf8_buffer(texts)
    begins = between_visible(data)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    cuts = pa.Array.from_buffers(pa.large_string(), len(start), [
        None, pa.py_buffer(np.append(start, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return cuts, np.searchsorted(start, offsets)


def group_ends(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For the tokens of A and then those of B, the last B token of the group each is in.

    `a_end` and `b_end` are the ascending ends of tokens that cover the same bytes.
    """
    of_a = len(a_end) + np.searchsorted(b_end, a_end)
    over_b = np.searchsorted(a_end, b_end)
    own = np.arange(len(a_end), len(a_end) + len(b_end))
    target = np.concatenate([of_a, np.where(a_end[over_b] > b_end, over_b, own)])
    while True:
        onward = target[target]
        if (onward == target).all():
            return target - len(a_end)
        target = onward


@dataclass
class Aligned:
    """Both tokenisations of a list of cuts.

    `sound` says whether the pieces spell the cut; the others have no tokens. `counts` has a row
    for each of _COUNTS. `pair` holds the linked ids, A's times 65,536 plus B's, `cut` the cut of
    each link, and `groups` each cut's groups as text, with a semicolon behind every group.
    """

    sound: np.ndarray
    counts: np.ndarray
    pair: np.ndarray
    cut: np.ndarray
    groups: pa.Array


def align(cuts: pa.Array, tokenizers: Tokenizers) -> Aligned:
    """Tokenise and align cuts, each of which begins with a blank."""
    texts, (data, offsets) = cuts.to_pylist(), utf8_buffer(cuts)
    # Cuts that meet at such a blank again are split there again, so long runs are one call.
    apart, whole = [0, *offsets[1:-1][~between_visible(data)[offsets[1:-1]]].tolist(), len(data)], data.tobytes()
    a = np.array([i for begin, end in zip(apart, apart[1:]) for i in tokenizers.by_bytes.encode_ordinary(whole[begin:end].decode())], np.int64)
    a_cut = np.searchsorted(offsets, np.cumsum(tokenizers.a_size[a])) - 1
    pieces = tokenizers.by_pieces.encode([text[1:] for text in texts], num_threads=1) if texts else []
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    b, b_cut = np.fromiter(chain.from_iterable(pieces), np.int64, int(size.sum())), np.repeat(np.arange(len(pieces)), size)
    # Bytes always spell their text; pieces may not.
    length = np.bincount(b_cut, tokenizers.b_size[b], len(cuts)).astype(np.int64)
    sound = length == np.diff(offsets)
    held = sound[b_cut]
    spelled = tokenizers.b_bytes[_spans(tokenizers.b_begin[b[held]], tokenizers.b_size[b[held]])]
    same = spelled == data[_spans(offsets[:-1][sound], np.diff(offsets)[sound])]
    sound[np.flatnonzero(sound)[np.repeat(np.arange(sound.sum()), length[sound])[~same]]] = False

    a, a_cut, b, b_cut = a[sound[a_cut]], a_cut[sound[a_cut]], b[sound[b_cut]], b_cut[sound[b_cut]]
    a_end, b_end = np.cumsum(tokenizers.a_size[a]), np.cumsum(tokenizers.b_size[b])
    if not len(a):
        return Aligned(sound, np.zeros((4, len(cuts)), np.int64), a, a_cut, pa.array([""] * len(cuts), pa.large_string()))
    first = np.searchsorted(b_end, a_end - tokenizers.a_size[a], "right")
    linked = np.searchsorted(b_end, a_end) - first + 1
    link_a, link_b = np.repeat(np.arange(len(a)), linked), _spans(first, linked)
    end = group_ends(a_end, b_end)
    last = np.flatnonzero(np.bincount(end))
    counts = np.stack([np.bincount(of, minlength=len(cuts)) for of in (a_cut, b_cut, b_cut[last], a_cut[link_a])])

    order = np.argsort(2 * end + (np.arange(len(end)) >= len(a)), kind="stable")
    side, group = order >= len(a), end[order]
    mark = np.zeros(len(order), np.int8)
    mark[:-1][side[1:] != side[:-1]] = 1
    mark[np.append(group[1:] != group[:-1], True)] = 2
    written = pc.binary_join_element_wise(
        pa.array(np.concatenate([a, b])[order]).cast(pa.large_string()), pa.array([",", "|", ";"], pa.large_string()).take(pa.array(mark)), _NOTHING)
    at = np.frombuffer(written.buffers()[1], np.int64)[:len(written) + 1]
    tokens = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
    groups = pa.Array.from_buffers(pa.large_string(), len(cuts), [None, pa.py_buffer(at[tokens].copy()), written.buffers()[2]])
    return Aligned(sound, counts, (a[link_a] << 16) + b[link_b], a_cut[link_a], groups)


def _aligned_slices(texts: pa.Array, folder: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, Aligned]]:
    """Parts of a column: first row, each row's first cut, whether it has tokens, cuts as codes, and their alignment."""
    for row, part in byte_slices(texts, SLICE_BYTES):
        cuts, first = cut_at_blanks(part)
        coded = cuts.dictionary_encode()
        codes, found = coded.indices.to_numpy(), align(coded.dictionary, _load(folder))
        yield row, first, per_document(~found.sound[codes], first) == 0, codes, found


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, place = np.unique(keys, return_inverse=True)
    total = np.zeros(len(different), np.int64)
    np.add.at(total, place, values)
    return different, total


def linked_pairs(docs: DataFrame, folder: str) -> DataFrame:
    """How often each pair of ids is linked: pair, n, and whether n is the highest of its B id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, first, whole, codes, found in _aligned_slices(batch["text"], folder):
                times = np.bincount(codes[np.repeat(whole, np.diff(first))], minlength=len(found.sound))
                pairs, totals = _sum_by_key(np.concatenate([pairs, found.pair]), np.concatenate([totals, times[found.cut]]))
                if len(pairs) > PAIRS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals)], ["pair", "n"])
                    pairs, totals = pairs[:0], totals[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals)], ["pair", "n"])

    pairs = cut_lineage(docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 0"),
                        "linked-pairs")
    highest = pairs.groupBy((F.col("pair") % 65536).alias("b")).agg(F.max("n").alias("highest"))
    return (pairs.join(F.broadcast(highest), F.col("pair") % 65536 == F.col("b"))  # at most one row per id of B
            .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))


def _known_pairs(pairs: DataFrame, count: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, `most` at most: sorted pairs, their counts and whether they are best."""
    if count > most:
        bits = F.length(F.bin("n"))
        held, least = 0, 64
        for row in pairs.groupBy(bits.alias("bits")).count().orderBy(F.desc("bits")).collect():  # at most 64 rows
            held += row["count"]
            if held > most:
                break
            least = row.bits
        pairs = pairs.where(bits >= least)
    table = pairs.toArrow().sort_by("pair")
    return tuple(table[name].to_numpy() for name in ("pair", "n", "best"))


def align_tokenizers(docs: DataFrame, tokenizers: str | None = None, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Returns doc_id, n_a, n_b, n_groups, n_links (overlapping pairs of tokens), n_best (links whose
    pair is the most frequent of its B id in the corpus), count_sum (over all links, how often their
    pair is linked in the corpus) and groups_sha256, the digest of all groups as `a,a|b;a|b,b`.
    A text that is null or empty, or that the pieces don't spell, has zeros and an empty digest.
    Repeated rows count and are returned as often as they come. Other columns are not read.
    `tokenizers` is the folder of the two vocabularies, by default that of TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pairs, count = cut_lineage_counted(linked_pairs(docs, folder), "pair-counts")
    known, known_n, known_best = _known_pairs(pairs, count, known_pairs)
    numbers = [*_COUNTS, "n_best", "count_sum"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, first, whole, codes, found in _aligned_slices(batch["text"], folder):
                place = np.minimum(np.searchsorted(known, found.pair), max(len(known) - 1, 0))
                rare = known[place] != found.pair if len(known) else np.ones(len(found.pair), bool)
                best, total = np.zeros(len(found.sound), np.int64), np.zeros(len(found.sound), np.int64)
                if len(known):
                    np.add.at(best, found.cut[~rare], known_best[place[~rare]])
                    np.add.at(total, found.cut[~rare], known_n[place[~rare]])
                columns = [pa.array(per_document(values[codes], first) * whole) for values in (*found.counts, best, total)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(whole))), batch["doc_id"].slice(start, len(whole)), *columns,
                     _digests(found.groups, codes, first, whole), _rare_links(found, rare, codes, first, whole)],
                    ["row", "doc_id", *numbers, "groups_sha256", "rare"])
                row += len(whole)

    found = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, f"row long, doc_id long, {', '.join(f'{name} long' for name in numbers)}, groups_sha256 string, rare array<long>"), "aligned")
    rare = (found.select("row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("row")
            .agg(F.sum(F.col("best").cast("long")).alias("rare_best"), F.sum("n").alias("rare_sum")))
    return found.join(rare, "row", "left").select(
        "doc_id", *_COUNTS, (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def _digests(groups: pa.Array, codes: np.ndarray, first: np.ndarray, whole: np.ndarray) -> pa.Array:
    data, offsets = utf8_buffer(groups.take(pa.array(codes)))
    edges, text = offsets[first].tolist(), memoryview(np.ascontiguousarray(data))
    return pa.array([hashlib.sha256(text[a:b - 1]).hexdigest() if b > a and ok else ""
                     for a, b, ok in zip(edges, edges[1:], whole.tolist())], pa.string())


def _rare_links(found: Aligned, rare: np.ndarray, codes: np.ndarray, first: np.ndarray, whole: np.ndarray) -> pa.Array:
    """Per document, the pair of every link that is not among the known ones."""
    cut, pair = found.cut[rare], found.pair[rare]  # links stand in the order of their cuts
    size = np.bincount(cut, minlength=len(found.sound))
    begin, size = (np.cumsum(size) - size)[codes], size[codes] * np.repeat(whole, np.diff(first))
    offsets = np.concatenate([[0], np.cumsum(size)])[first]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(pair[_spans(begin, size)]))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Correspondence of the two tokenizers in every document of a folder."""
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"))
