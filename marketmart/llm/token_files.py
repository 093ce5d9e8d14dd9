"""Token ids on disk: frequency-ranked ids in a byte-aligned variable-length code.

An id is stored as its rank by frequency, so common ids take one byte. As in stream
codes, two-bit lengths stand apart from the value bytes: four lengths to a control byte,
decoded by table lookup for a whole block at once.

A token folder holds three Parquet tables. `ranks` lists the ids by rank. `blocks` has one
row per run of consecutive documents, in ascending doc_id order over files and rows, with
the documents' ids and lengths and the two byte streams. `files` has the number of ids
before each file of blocks. Parquet brings committed writes
and any store that Spark can reach.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.tokens import token_slices, vocabulary_path
from marketmart.sinks.store import cut_lineage, fresh_warehouse

BLOCK_TOKENS = 1 << 20
#: Byte lengths (1 to 4) of the four values that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of unsigned 32-bit values."""
    size = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = size
    control = (padded.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    spread = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), spread[np.arange(4) <= size[:, None]].tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` values behind control and value bytes."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    spread = np.zeros((count, 4), np.uint8)
    spread[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return spread.view("<u4").ravel()


def _tokenized(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    """Ids of every document, two or four bytes each, and per task a row with the count of each id."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_tokens", "data", "counts"]
        path, counts = vocabulary_path(tokenizer), np.zeros(0, np.int64)
        for batch in batches:
            for row, ids, offsets in token_slices(batch["text"], path):
                seen = np.bincount(ids, minlength=len(counts))
                seen[:len(counts)] += counts
                counts = seen
                plain = ids.astype("<u2" if len(counts) <= 1 << 16 else "<u4")
                size = plain.itemsize
                data = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets * size), pa.py_buffer(plain)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(data)), pa.array(np.diff(offsets)), data.cast(pa.binary()),
                     pa.nulls(len(data), pa.list_(pa.int64()))], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                          pa.array([counts], pa.list_(pa.int64()))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, data binary, counts array<long>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of all documents to a new token folder in ascending doc_id order.

    Each text (null: empty) is followed by the end id. Rows without doc_id come first and
    repeated rows are kept. `tokenizer` is a tokenizer file, by default the word vocabulary
    in the folder TOKENIZER_DIR. Other columns are not read.
    """
    spark = docs.sparkSession
    coded = cut_lineage(_tokenized(docs, tokenizer), "token-ids", compression="zstd")
    counts = (coded.where("counts IS NOT NULL").select(F.posexplode("counts").alias("id", "n"))
              .groupBy("id").agg(F.sum("n").alias("n")).where("n > 0"))
    by_rank = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]  # bounded by the vocabulary
    spark.createDataFrame([(by_rank,)], "ids array<int>").write.parquet(f"{path}/ranks")
    rank = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def block(start: int, rows: list[tuple]) -> pa.RecordBatch:
        ids = np.concatenate([np.frombuffer(data, f"<u{len(data) // n}") for _, n, data in rows])
        control, data = encode_values(rank[ids])
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([start], pa.int64()),
             pa.array([[r[0] for r in rows]], pa.list_(pa.int64())), pa.array([[r[1] for r in rows]], pa.list_(pa.int64())),
             pa.array([len(ids)], pa.int64()), pa.array([control], pa.binary()), pa.array([data], pa.binary())],
            ["part", "start", "doc_ids", "lengths", "n_tokens", "control", "data"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, start = [], 0, 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("doc_id", "n_tokens", "data"))):
                rows.append(row)
                held += row[1]
                if held >= BLOCK_TOKENS:
                    yield block(start, rows)
                    rows, held, start = [], 0, start + held
        if rows:
            yield block(start, rows)

    documents = coded.where("counts IS NULL").drop("counts")
    parts = max(1, documents.rdd.getNumPartitions())
    (documents.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "n_tokens", "data")
     .mapInArrow(gather, "part int, start long, doc_ids array<long>, lengths array<long>, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # over one row per file
    parts.select("part", before.alias("before")).write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids before it), n_tokens and ids.

    `ids` is binary, little-endian unsigned 32-bit. An empty folder gives no rows.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = np.array(spark.read.parquet(f"{path}/ranks").first().ids, "<u4")
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch[name][k].as_py() for name in batch.schema.names}
                ids = by_rank[decode_values(row["control"], row["data"], row["n_tokens"])]
                ends = np.cumsum(row["lengths"])
                begin = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["start"] + begin), pa.array(ends - begin),
                     pa.array([ids[a:b].tobytes() for a, b in zip(begin, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(spark.read.parquet(f"{path}/files"), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder's documents as token files and return what the files say of each."""
    path = fresh_warehouse(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
