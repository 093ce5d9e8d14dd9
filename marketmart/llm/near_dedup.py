"""Near-duplicate documents by MinHash.

Texts become sets of word shingles. Equal sets form one class and go on as one
document. Each class gets many universal-hash minima; bands of them put similar
classes into common buckets. Inside a bucket, signatures and then the full sets
decide which classes are linked, and connected components join the links.

A bucket is compared in blocks of bounded size, so a bucket of any size spreads
over many tasks, and each block returns at most a spanning forest of its links.
Buckets with the same members are compared once.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.components import connected_components
from marketmart.llm.joins import sparse_join
from marketmart.llm.words import byte_slices, mix, split_words
from marketmart.sinks.store import cut_lineage

ROWS_PER_BAND = 5
MISS_RATE = 1e-5
BLOCK_SHINGLES = 250_000


def band_count(percent: int) -> int:
    """Bands that leave a pair at the threshold without a common bucket once in 100,000."""
    return math.ceil(math.log(MISS_RATE) / math.log(1 - min(percent / 100, 0.999) ** ROWS_PER_BAND))


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """Minimum of the set under each of `count` universal hash functions."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, (2, count), dtype=np.uint64)
    found = np.full(count, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 256):
        hashed = shingles[k:k + 256, None] * (factors[0] * np.uint64(2) + np.uint64(1)) + factors[1]
        np.minimum(found, (hashed >> np.uint64(32)).min(0), out=found)
    return found.astype(np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z is folded.

    A text with fewer than `width` words is one shingle, a text without words none.
    """
    for _, part in byte_slices(texts):
        words = split_words(part, lower=True)
        position, runs = words.runs(width)
        cut, hashes = np.searchsorted(position, words.first), words.hashes
        for i in range(len(part)):
            first, last = words.first[i], words.first[i + 1]
            if 0 < last - first < width:
                whole = np.uint64(last - first)
                for value in hashes[first:last]:
                    whole = mix(np.array([whole ^ value]))[0]
                yield np.array([whole])
            else:
                yield np.unique(runs[cut[i]:cut[i + 1]])


def _signatures(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """Set size, 128-bit set fingerprint and band keys of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            sizes, left, right, keys = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                left.append(mix(shingles).sum(dtype=np.uint64).view(np.int64))
                right.append(mix(~shingles).sum(dtype=np.uint64).view(np.int64))
                if len(shingles):
                    key = salt.copy()
                    for row in minima(shingles, bands * ROWS_PER_BAND).reshape(bands, -1).T:
                        key = mix(key + row)
                    keys.append(key.view(np.int64))
                else:
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(left, pa.int64()), pa.array(right, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "left", "right", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, left long, right long, bands array<long>")


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Members of every bucket to compare, dealt to pairs of blocks (i, j).

    Of buckets with the same members one is kept. Members are spread over blocks of
    about BLOCK_SHINGLES shingles, and each member goes to all pairs of its block.
    """
    listed = classes.select(F.explode("bands").alias("bucket"), "doc_id", "n_shingles")
    same = ("members", "smallest", "content", "shingles")
    buckets = (listed.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("smallest"),
                    F.bit_xor(F.xxhash64("doc_id")).alias("content"), F.sum("n_shingles").alias("shingles"))
               .where("members > 1").groupBy(*same).agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    return (listed.join(buckets, "bucket")
            .withColumn("own", F.pmod(F.xxhash64("doc_id", "bucket"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id"))


def linked_pairs(ids: np.ndarray, own: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray,
                 percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two blocks, or inside one.

    A pair whose signatures agree far too rarely (over four standard deviations below
    the threshold) is passed over; all others are decided on the full sets.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    least = percent / 100 - 4.5 * math.sqrt(percent / 100 * (1 - percent / 100) / signatures.shape[1])
    group, mark, links = np.arange(len(ids)), np.zeros(int(codes.max()) + 1, bool), []
    for a in range(len(ids)):
        near = (group != group[a]) & ((own != own[a]) | (own.min() == own.max()))
        near[:a + 1] = False
        near = np.flatnonzero(near)
        near = near[(signatures[near] == signatures[a]).mean(1) >= least]
        if not len(near):
            continue
        mark[codes[begin[a]:begin[a + 1]]] = True
        for b in near:
            common = int(mark[codes[begin[b]:begin[b + 1]]].sum())
            if group[a] != group[b] and 100 * common >= percent * (sizes[a] + sizes[b] - common):
                links.append((int(ids[a]), int(ids[b])))
                group[group == group[b]] = group[a]
        mark[codes[begin[a]:begin[a + 1]]] = False
    return links


def _links(docs: DataFrame, classes: DataFrame, width: int, percent: int, bands: int) -> DataFrame:
    members = cut_lineage(_bucket_members(classes), "bucket-members")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_slices(batch["text"]):
                sets = list(shingle_sets(texts, width))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([minima(s, bands * ROWS_PER_BAND).tobytes() for s in sets], pa.binary())],
                    ["doc_id", "shingles", "signature"])

    def compare(group: pa.Table) -> pa.Table:
        links = linked_pairs(
            group["doc_id"].to_numpy(), group["own"].to_numpy(),
            [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()],
            np.array([np.frombuffer(s, np.uint32) for s in group["signature"].to_pylist()]), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    wanted = members.select("doc_id").distinct()
    sets = (sparse_join(docs.select(F.col("doc_id").cast("long"), "text"), wanted, "doc_id", "left_semi")
            .mapInArrow(describe, "doc_id long, shingles binary, signature binary").dropDuplicates(["doc_id"]))
    return members.join(sets, "doc_id").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked when their sets of `width`-word shingles share at least
    `percent` percent of their union; a group is everything reachable over links.
    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and
    kept (true for that document). A null or blank text has no shingles and is its own
    group. Repeated rows are returned as often as they come; a row without doc_id is
    never kept. Other columns are not read.
    """
    bands = band_count(percent)
    signed = cut_lineage(_signatures(docs, width, bands), "signatures")
    classes = cut_lineage(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("left", "right", "n_shingles")
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select("left", "right", "n_shingles", "first.doc_id", "first.bands"), "shingle-classes")
    components = connected_components(_links(docs, classes, width, percent, bands))
    roots = (classes.join(components, classes.doc_id == components.node, "left")
             .select("left", "right", "n_shingles", F.coalesce("component", "doc_id").alias("root")))
    return (signed.join(roots, ["left", "right", "n_shingles"], "left")
            .withColumn("component_id", F.coalesce("root", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(False)).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of a folder's documents: three-word shingles, 85 percent."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)
