"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Each bit of a fingerprint is the majority of that bit over the hashes of all word shingles,
so similar texts differ in few bits. Two fingerprints that differ in at most `limit` bits
agree on at least one of `limit` + 1 parts of their bits: Spark deals every fingerprint to one
bucket per part, and buckets that grow too large are dealt again by parts of the other bits.

Inside the buckets a hierarchical index finds the links. Fingerprints are sorted by Gray rank,
so neighbours share most bits. The bits that a few neighbours share move to a node above them,
level by level. A search adds up the differences on its way down and leaves a whole group as
soon as they exceed the limit.
"""
from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.components import connected_components
from marketmart.sinks.store import cut_lineage, cut_lineage_counted

SHINGLE_WORDS = 4
HASH_SEED = 42
BIT_LIMIT = 4
SECTION_BYTES = 1 << 20
FANOUT = 8
BUCKET_CODES = 4096
MAX_SPLITS = 3
GROUP_ROWS = 20_000
PAIRS_AT_ONCE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes, width: int) -> Iterator[list[bytes]]:
    """Shingles of a lower-cased text, section by section; a text of fewer words is one."""
    at, held, none = 0, [], True
    while at < len(text):
        space = _SPACE.search(text, at + SECTION_BYTES)
        stop = space.start() if space else len(text)
        words = held + text[at:stop].lower().split()
        if len(words) >= width:
            ends = np.cumsum([len(w) + 1 for w in words])
            joined, begin = b" ".join(words), np.concatenate([[0], ends[:-width]])
            yield [joined[a:b] for a, b in zip(begin.tolist(), (ends[width - 1:] - 1).tolist())]
            none = False
        held, at = words[1 - width:] if width > 1 else [], stop
    if none and held:
        yield [b" ".join(held)]


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half of the shingle hashes; zero without words."""
    ones, total = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, width):
        hashed = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", len(shingles))
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(shingles)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint((text.as_py() or "").encode(), width) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, code long")


def part_masks(parts: int, depth: int) -> list[int]:
    """Masks of the bits that fingerprints of one bucket share, `depth` splits deep.

    Each mask of one depth is followed, `parts` times as far on, by its extensions with one
    part of the bits that it leaves free.
    """
    masks = [0]
    for _ in range(depth):
        free = [[bit for bit in range(64) if not mask >> bit & 1] for mask in masks]
        masks = [mask | sum(1 << bit for bit in bits[part::parts]) for mask, bits in zip(masks, free) for part in range(parts)]
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deal(rows: DataFrame, parts: int, depth: int) -> DataFrame:
    """Rows with their bucket (path and shared bits) at the next depth."""
    masks = F.array(*[F.lit(_signed(mask)) for mask in part_masks(parts, depth)])
    return (rows.withColumn("path", F.explode(F.sequence(F.col("path") * parts, F.col("path") * parts + parts - 1)))
            .withColumn("shared", F.col("code").bitwiseAND(F.element_at(masks, F.col("path") + 1))))


def _buckets(codes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Every fingerprint with each of its buckets, and the number of rows."""
    rows, done, total = codes.withColumn("path", F.lit(0)), [], 0
    for depth in range(1, MAX_SPLITS + 1):
        dealt, count = cut_lineage_counted(_deal(rows, limit + 1, depth), "fingerprint-buckets")
        large, found = cut_lineage_counted(
            dealt.groupBy("path", "shared").count().where(F.col("count") > BUCKET_CODES).select("path", "shared"), "large-buckets")
        depth_column = F.lit(depth).alias("depth")
        if not found or depth == MAX_SPLITS:
            done.append(dealt.select("*", depth_column))
            total += count
            break
        done.append(dealt.join(large, ["path", "shared"], "left_anti").select(*dealt.columns, depth_column))
        rows, total = dealt.join(large, ["path", "shared"], "left_semi").select(codes.columns + ["path"]), total + count
    buckets = done[0]
    for more in done[1:]:
        buckets = buckets.unionByName(more)
    return buckets, total


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the order where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Nodes over sorted codes: a leaf per code, and one root per bucket.

    `levels` go from below the roots to the leaves. Each has the nodes' bit patterns, the bits
    that only this node and not its parent decides, and the last leaf under each node.
    `children` has the first child and the number of children of the nodes one level higher.
    """

    def __init__(self, codes: np.ndarray, bucket: np.ndarray):
        pattern, mask, last = codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes))
        self.levels, self.children = [], []
        self.root = np.unique(bucket, return_inverse=True)[1]
        while len(pattern) > (self.root[-1] + 1 if len(codes) else 0):
            start = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
            place = np.arange(len(bucket)) - np.repeat(start, np.diff(start, append=len(bucket)))
            head = np.flatnonzero(place % FANOUT == 0)
            size = np.diff(head, append=len(bucket))
            same = np.bitwise_and.reduceat(pattern, head)
            shared = np.bitwise_and.reduceat(mask, head) & ~(np.bitwise_or.reduceat(pattern, head) ^ same)
            self.levels.insert(0, (pattern, mask & ~np.repeat(shared, size), last))
            self.children.insert(0, (head, size))
            pattern, mask, bucket, last = same & shared, shared, bucket[head], last[head + size - 1]

    def pairs_of(self, codes: np.ndarray, query: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a queried leaf and a later one of its bucket that differ in at most `limit` bits."""
        node, differing = self.root[query], np.zeros(len(query), np.int64)
        for (pattern, own, last), (head, size) in zip(self.levels, self.children):
            count = size[node]
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, node = np.repeat(query, count), np.repeat(head[node], count) + offset
            differing = np.repeat(differing, count) + np.bitwise_count((codes[query] ^ pattern[node]) & own[node])
            near = (differing <= limit) & (last[node] > query)
            query, node, differing = query[near], node[near], differing[near]
        return (query, node) if self.levels else (query[:0], query[:0])


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups (each named by its first member) after linking a[i] with b[i]."""
    while len(a):
        left, right = group[a], group[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
        while (group[group] != group).any():
            group = group[group]
    return group


def linked_codes(codes: np.ndarray, bucket: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and group of all codes linked to an earlier one of the same bucket."""
    order = np.lexsort((gray_rank(codes), bucket))
    codes, bucket = codes[order], bucket[order]
    index, group = GrayIndex(codes, bucket), np.arange(len(codes))
    work = np.cumsum(np.bincount(index.root)[index.root]) if len(codes) else np.zeros(0, np.int64)
    first = 0
    while first < len(codes):
        stop = max(first + 1, int(np.searchsorted(work, work[first] + PAIRS_AT_ONCE)))
        group = join_groups(group, *index.pairs_of(codes, np.arange(first, stop), limit))
        first = stop
    linked = np.flatnonzero(group != np.arange(len(group)))
    return order[linked], order[group[linked]]


def _links(classes: DataFrame, limit: int) -> DataFrame:
    buckets, rows = _buckets(classes, limit)
    groups = -(-rows // GROUP_ROWS) or 1

    def search(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        a, b = linked_codes(group["code"].to_numpy().view(np.uint64), group["bucket"].to_numpy(), limit)
        return pa.table({"a": ids[a], "b": ids[b]})

    bucket = F.xxhash64("depth", "path", "shared")
    return (buckets.select("doc_id", "code", bucket.alias("bucket"))
            .withColumn("part", F.pmod("bucket", F.lit(groups)).cast("int"))
            .groupBy("part").applyInArrow(search, "a long, b long"))


def similar_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, limit: int = BIT_LIMIT) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates.

    Words are runs without ASCII white space, A-Z is folded. Documents are linked when their
    fingerprints differ in at most `limit` bits; a group is everything reachable over links.
    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the
    group. A null, empty or blank text has the fingerprint zero and is linked like any other.
    Repeated rows are returned as often as they come. A row without doc_id links nothing; it
    has the group of the documents with its fingerprint, or none. Other columns are not read.
    """
    coded = cut_lineage(_fingerprints(docs, width), "fingerprints")
    classes = cut_lineage(coded.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("doc_id")), "fingerprint-classes")
    components = connected_components(_links(classes.select("doc_id", "code"), limit))
    roots = (classes.join(components, classes.doc_id == components.node, "left")
             .select("code", F.coalesce("component", "doc_id").alias("component_id")))
    return coded.join(roots, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of a folder's documents."""
    return similar_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
