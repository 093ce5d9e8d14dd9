"""Deletion of passages that an earlier document already has.

Lines are compared by hash, with the sentences of a line taken apart. Each document gives its
shortest runs of lines with enough words, from every line on and up to every line. A run that
several documents have is rare enough to name partners: the first document that has it, and
each later one. Partners are aligned by patience diff, matched runs grow word by word, and
the common blocks go from the later document.

Each shared run leads to one earlier document, and long documents are aligned in sections, so
the work is in proportion to the shared runs however many documents hold them. The first copy
of a passage always stays.
"""
from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.llm.joins import sparse_join
from marketmart.llm.words import Words, byte_slices, mix, release_memory, row_slices, split_words, utf8_buffer
from marketmart.sinks.store import cut_lineage

MIN_WORDS = 30
#: A block grows into an unequal sentence if this many words are equal there; fewer may be chance.
MIN_GROWN_WORDS = 5
SECTION_WORDS = 2048
_ID = "struct<doc_id:bigint,content:bigint>"


def line_starts(words: Words) -> np.ndarray:
    """First word of every line or sentence, over all documents of a slice.

    A sentence ends with one of ``.!?`` that does not follow another of them.
    """
    if not len(words.start):
        return np.zeros(0, np.int64)
    newlines = np.concatenate([[0], np.cumsum(words.data == 10)])
    stop = np.isin(words.data, list(b".!?"))
    ends = stop[words.end - 1] & ~stop[np.maximum(words.end - 2, words.start - 1)]
    new = np.ones(len(words.start), bool)
    new[1:] = ends[:-1] | (newlines[words.start[1:]] > newlines[words.end[:-1]])
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(new)


def passage_runs(lines: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, line after the last and hash of the shortest runs with `min_words` words.

    `lines` are hashes and `sizes` word counts; document i has the lines from `offsets[i]` to
    `offsets[i + 1]`, and no run leaves its document.
    """
    words = np.concatenate([[0], np.cumsum(sizes)])
    begin, end = (np.repeat(edge, np.diff(offsets)) for edge in (offsets[:-1], offsets[1:]))
    line = np.arange(len(lines))
    stop = np.searchsorted(words, words[:-1] + min_words)
    first = np.searchsorted(words, words[1:] - min_words, "right") - 1
    onward, upward = stop <= end, first >= begin
    both = np.concatenate([line[onward] * (len(lines) + 1) + stop[onward], first[upward] * (len(lines) + 1) + line[upward] + 1])
    first, stop = np.divmod(np.unique(both), len(lines) + 1)
    run = np.zeros(len(first), np.uint64)
    for k in range(int((stop - first).max(initial=0))):
        longer = np.flatnonzero(first + k < stop)
        run[longer] = mix(run[longer] + lines[first[longer] + k])
    return first, stop, run


class Runs:
    """Words, lines and runs of a slice of texts; lines and runs are counted over the whole slice."""

    def __init__(self, texts: pa.Array, min_words: int) -> None:
        self.words = split_words(texts)
        start = line_starts(self.words)
        self.bounds = np.append(start, len(self.words.start))
        self.lines = np.searchsorted(start, self.words.first)
        hashes = self.words.span_hashes(self.words.start[start], self.words.end[self.bounds[1:] - 1]) if len(start) else np.zeros(0, np.uint64)
        self.first, self.stop, self.run = passage_runs(hashes, np.diff(self.bounds), self.lines, min_words)
        self.document = np.searchsorted(self.lines, self.first, "right") - 1
        self.section = (self.bounds[self.first] - self.words.first[self.document]) // SECTION_WORDS


def _by_slices(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for `mapInArrow` that works on rows with texts slice by slice and holds one slice at a time."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in byte_slices(batch["text"]):
                yield work(batch.slice(row, len(texts)))

    return apply


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """The runs of every document: id, section (where the run begins) and run (hash)."""
    def find_runs(rows: pa.RecordBatch) -> pa.RecordBatch:
        runs = Runs(rows["text"], min_words)
        return pa.RecordBatch.from_arrays([rows["id"].take(pa.array(runs.document)), pa.array(runs.section.astype(np.int32)),
                                           pa.array(runs.run.view(np.int64))], ["id", "section", "run"])

    return docs.select("id", "text").mapInArrow(_by_slices(find_runs), f"id {_ID}, section int, run long")


def _sections(docs: DataFrame, min_words: int) -> DataFrame:
    """What stands around the given runs of each text: part (id, section), texts and the words before each.

    A section holds the given runs that begin in it whole, each with the line on either side;
    runs that touch share one text.
    """
    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        runs = Runs(rows["text"], min_words)
        given = np.flatnonzero(np.isin(runs.run.view(np.int64), rows["runs"].flatten().to_numpy()))
        given = given[np.lexsort((runs.first[given], runs.section[given], runs.document[given]))]
        document, section, words = runs.document[given], runs.section[given], runs.words
        first = np.maximum(runs.first[given] - 1, runs.lines[document])
        stop = np.minimum(runs.stop[given] + 1, runs.lines[document + 1])
        part = (np.diff(document, prepend=-1) != 0) | (np.diff(section, prepend=-1) != 0)
        apart = part.copy()
        apart[1:] |= first[1:] > np.maximum.accumulate(stop)[:-1]
        new = np.flatnonzero(apart)
        if len(new):
            first, stop = first[new], np.maximum.reduceat(stop, new)
        begin, end = words.start[runs.bounds[first]], words.end[runs.bounds[stop] - 1]
        offsets = pa.array(np.append(np.flatnonzero(part[new]), len(new)).astype(np.int32))
        texts = pa.array([words.data[a:b].tobytes().decode() for a, b in zip(begin, end)], pa.string())
        return pa.RecordBatch.from_arrays(
            [rows["id"].take(pa.array(document[part])), pa.array(section[part].astype(np.int32)), pa.ListArray.from_arrays(offsets, texts),
             pa.ListArray.from_arrays(offsets, pa.array(runs.bounds[first] - words.first[document[new]]))], ["id", "section", "texts", "before"])

    found = docs.select("id", "text", "runs").mapInArrow(_by_slices(cut), f"id {_ID}, section int, texts array<string>, before array<long>")
    return found.select(F.struct("id", "section").alias("part"), "texts", "before")


def longest_chain(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence (patience sorting)."""
    tops, piles, before = [], [], []
    for k, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [place]
        piles[pile:pile + 1] = [k]
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def _equal_words(one: np.ndarray, other: np.ndarray) -> int:
    """Number of equal words that two sequences begin with."""
    size = min(len(one), len(other))
    unequal = one[:size] != other[:size]
    return int(unequal.argmax()) if unequal.any() else size


def common_blocks(later: np.ndarray, earlier: np.ndarray, lines: np.ndarray, later_runs: list[tuple[int, int, int]],
                  earlier_runs: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Blocks (first word, word after the last) of `later` that `earlier` has too.

    Both are word hashes, with runs as (first word, word after the last, hash) in order, and
    `lines` are the words at which lines of `later` begin, its end included. Runs are matched
    by hash and occurrence; a longest chain keeps the common order, and each match grows
    over equal words. What stands in another order is aligned again until nothing is left.
    """
    held: dict[int, list[int]] = {}
    for first, _, run in earlier_runs:
        held.setdefault(run, []).append(first)
    left, blocks = [run for run in later_runs if run[2] in held], []
    while left:
        seen: dict[int, int] = {}
        places = []
        for _, _, run in left:
            seen[run] = seen.get(run, -1) + 1
            places.append(held[run][min(seen[run], len(held[run]) - 1)])
        reached, found = 0, []
        for k in longest_chain(places):
            first, stop, _ = left[k]
            if stop <= reached:
                continue
            place = places[k]
            begin = first - _equal_words(later[:first][::-1], earlier[:place][::-1])
            end = stop + _equal_words(later[stop:], earlier[place + stop - first:])
            whole = int(lines[np.searchsorted(lines, begin)])
            begin = whole if whole - begin < MIN_GROWN_WORDS else begin
            whole = int(lines[np.searchsorted(lines, end, "right") - 1])
            end = whole if end - whole < MIN_GROWN_WORDS else end
            found.append((begin, end))
            reached = end
        blocks += found
        ends = [end for _, end in found]
        left = [run for run in left if not _inside(run, found, ends)]
    return blocks


def _inside(run: tuple[int, int, int], blocks: list[tuple[int, int]], ends: list[int]) -> bool:
    """Whether one of the blocks, in order of their ends, holds the run whole."""
    k = bisect_left(ends, run[1])
    return k < len(blocks) and blocks[k][0] <= run[0]


def _blocks_of(rows: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Blocks of words that the later texts of each pair share with the earlier ones."""
    sides = []
    for name in ("texts", "earlier"):
        runs, pair = Runs(rows[name].flatten(), min_words), np.append(0, np.cumsum(rows[name].value_lengths().to_numpy()))
        origin = runs.words.first[pair]
        at, owner = np.searchsorted(runs.document, pair), np.searchsorted(pair, runs.document, "right") - 1
        columns = [(runs.bounds[edge] - origin[owner]).tolist() for edge in (runs.first, runs.stop)] + [runs.run.tolist()]
        sides.append((runs, pair, origin, at, columns, runs.words.hashes))
    runs, pair, origin = sides[0][:3]
    found, counts = [], []
    for k in range(len(rows)):
        words = [hashes[start[k]:start[k + 1]] for _, _, start, _, _, hashes in sides]
        listed = [list(zip(*(column[at[k]:at[k + 1]] for column in columns))) for _, _, _, at, columns, _ in sides]
        lines = np.append(runs.bounds[runs.lines[pair[k]]:runs.lines[pair[k + 1]]], origin[k + 1]) - origin[k]
        blocks = common_blocks(*words, lines, *listed)
        found += [(first + int(origin[k]), stop + int(origin[k])) for first, stop in blocks]
        counts.append(len(blocks))
    first, stop = np.array(found, np.int64).reshape(-1, 2).T
    text = np.searchsorted(runs.words.first, first, "right") - 1
    shift = rows["before"].flatten().to_numpy()[text] - runs.words.first[text]
    return pa.RecordBatch.from_arrays([rows["id"].take(pa.array(np.repeat(np.arange(len(rows)), counts))),
                                       pa.array(first + shift), pa.array(stop + shift)], ["id", "first", "stop"])


def _bytes_before(texts: pa.ListArray) -> np.ndarray:
    """Bytes of text before each list of texts, and of all."""
    return utf8_buffer(texts.flatten())[1][np.append(0, np.cumsum(texts.value_lengths().to_numpy()))]


def align_pairs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Shared blocks of all pairs; working memory follows the bytes of text aligned at once, not the batch."""
    for batch in batches:
        for first, last in row_slices(_bytes_before(batch["texts"]) + _bytes_before(batch["earlier"])):
            yield _blocks_of(batch.slice(first, last - first), min_words)
        release_memory()


def _aligned(pairs: DataFrame, min_words: int) -> DataFrame:
    """Blocks of words (id, first, stop) that the later texts of each pair share with the earlier ones."""
    return pairs.select("id", "texts", "before", "earlier").mapInArrow(
        lambda batches: align_pairs(batches, min_words), f"id {_ID}, first long, stop long")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents without the passages that documents of smaller doc_id have.

    A passage is a run of whole lines or sentences with at least `min_words` words, equal
    but for white space, and what is equal of the sentences around it, from five words on.
    Adds `removed_words` (long) to the columns given and changes `text` alone. A null or
    blank text stays as it is. Rows of equal doc_id count as different documents unless
    their texts are equal too; those are treated alike. A null doc_id comes first.
    """
    min_words = max(min_words, 1)
    mark = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("content"))
    marked = docs.select(mark.alias("id"), "text")
    runs = cut_lineage(_passages(marked, min_words), "passages")
    several = (runs.select("run", F.xxhash64("id").alias("one")).groupBy("run").agg(F.min("one").alias("least"), F.max("one").alias("most"))
               .where("least <> most").select("run"))
    shared = cut_lineage(sparse_join(runs, cut_lineage(several, "shared-keys"), "run", "left_semi")
                         .select("run", F.struct("id", "section").alias("part")), "shared-passages")
    # stored first, so that Spark can split the join at a passage that very many documents have
    holders = cut_lineage(shared.groupBy("run").agg(F.min("part").alias("holder")), "passage-holders")
    pairs = cut_lineage(shared.join(holders, "run").where("part.id <> holder.id").select("part", "holder").distinct(), "partners")
    partners = cut_lineage(shared.groupBy("part.id").agg(F.collect_set("run").alias("runs")), "partner-runs")
    texts = sparse_join(marked, partners, "id", "inner").dropDuplicates(["id"])
    sections = cut_lineage(_sections(texts, min_words), "sections")
    earlier = sections.select(F.col("part").alias("holder"), F.col("texts").alias("earlier"))
    blocks = (_aligned(sparse_join(earlier, pairs, "holder", "inner").join(sections, "part").withColumn("id", F.col("part.id")), min_words)
              .groupBy("id").agg(F.collect_set(F.struct("first", "stop")).alias("blocks")))
    blocks = cut_lineage(blocks, "repeated-blocks")
    own, found = f"{'_'.join(docs.columns)}_id", f"{'_'.join(docs.columns)}_blocks"  # names that no column has
    joined = sparse_join(docs.withColumn(own, mark), blocks.withColumnsRenamed({"id": own, "blocks": found}), own, "left")
    touched = F.col(found).isNotNull()
    cut = joined.withColumn(own, _cut_blocks(F.when(touched, F.col("text")), F.col(found)))
    kept = [F.when(touched, F.col(own)["text"]).otherwise(F.col("text")).alias("text") if name == "text" else F.col(f"`{name}`")
            for name in docs.columns if name != "removed_words"]
    return cut.select(*kept, F.coalesce(F.col(own)["removed"], F.lit(0)).cast("long").alias("removed_words"))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.LongType())]))
def _cut_blocks(texts: pa.Array, blocks: pa.Array) -> pa.Array:
    """Texts without the given blocks of words, and the number of words cut."""
    out, removed = [], []
    for k, found in enumerate(blocks.to_pylist()):
        if found is None:
            out.append(None)
            removed.append(0)
            continue
        words = split_words(texts.slice(k, 1))
        gone = np.zeros(len(words.start), bool)
        for block in found:
            gone[block["first"]:block["stop"]] = True
        byte = np.append(words.start, len(words.data))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        at, parts = 0, []
        for first, stop in edges.reshape(-1, 2):
            parts.append(words.data[at:byte[first]].tobytes())
            at = byte[stop]
        out.append(b"".join([*parts, words.data[at:].tobytes()]).decode())
        removed.append(int(gone.sum()))
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with the passages removed that earlier documents have."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
