"""Best-fit packing of tokenised documents into training sequences.

Documents are cut into pieces only where they exceed a sequence. Pieces are spread
evenly over groups of bounded size, and each group is packed best-fit decreasing: the
longest piece first, each into the fullest sequence that still has room. A segment tree
over remaining capacities finds that sequence in logarithmic time.
"""
from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tokens import token_slices, vocabulary_path
from marketmart.sinks.store import cut_lineage_counted

SEQUENCE_TOKENS = 4096
PIECES_PER_GROUP = 16_000


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.held: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        """Open a sequence with `room` tokens left."""
        self.held[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (room, sequence) with the least room of at least `need`."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.held[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; lengths are 1 to `capacity`."""
    open_sequences = OpenSequences(capacity)
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, number = open_sequences.take_tightest(length) or (capacity, opened)
        opened += number == opened
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            open_sequences.put(room - length, number)
    return sequence, offset


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most `capacity` tokens of every document, with the checksum of their ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary_path(tokenizer)
        for batch in batches:
            for row, ids, offsets in token_slices(batch["text"], path):
                raw = memoryview(ids.astype("<u4").tobytes())
                pieces = -(-np.diff(offsets) // capacity)
                document = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(np.diff(offsets)[document] - start, capacity)
                begin = offsets[document] + start
                sums = [zlib.crc32(raw[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + document)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None,
                   pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens.

    Returns a row per piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32, sequence_id and offset. Offsets in a sequence leave no gap. A null or empty
    text is its end id alone; repeated rows are packed as often as they come; other columns
    are not read. `tokenizer` is a tokenizer file, by default the word vocabulary in the
    folder TOKENIZER_DIR.
    """
    pieces, count = cut_lineage_counted(token_pieces(docs, capacity, tokenizer), "token-pieces")
    groups = max(1, round(count / pieces_per_group))

    def pack(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        sequence += group["part"].to_numpy().astype(np.int64) << 32
        return (group.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    return dealt.groupBy("part").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
