"""Best-fit-decreasing packing into a matrix of token ids.

The longest pieces are placed first, each in the sequence with the least room that still takes it. A
segment tree over the room left finds that sequence in a few steps, however many are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiforge.llm.tokens import encoder, read_vocabulary


class RoomTree:
    """Open sequences by the room they have left; finds the tightest that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)  # number of sequences below each node
        self.stacks: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.stacks[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.open[node]:
            while node & 1:  # right children have nothing further right under their parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.stacks[room].pop()


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Numbers of the pieces in each sequence; no sequence holds more than ``size`` tokens."""
    tree, sequences = RoomTree(size), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, sequence = tree.take(length) or (size, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        if room > length:
            tree.add(room - length, sequence)
    return sequences


def pack_best_fit(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 50256, pad_id: int = 50256, id_col: str = "doc_id",
                  text_col: str = "text", block_tokens: int = 1 << 20) -> DataFrame:
    """Pack every document's ids, each followed by ``end_id``, into rows of a matrix ``size`` wide.

    One row per sequence: ``sequence_id``; ``ids`` and ``positions`` (little-endian unsigned 32-bit, ``size`` of each:
    ids padded with ``pad_id``, and positions that restart at 0 with every segment, and with the padding); ``segment_ends``
    (cumulative lengths, from 0); ``doc_ids`` and ``doc_starts`` (which document a segment is from, and how many of its
    ids come before). Documents longer than ``size`` are split into segments without loss. Each task packs
    about ``block_tokens`` at a time, without an exchange.

    Names of added tokens in a text are ordinary text. Null and empty texts are a lone ``end_id``. Null ids and repeated rows are packed like any other. An empty table
    gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = read_vocabulary(tokenizer_path)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary, plain=True), end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 40
        pieces: list[tuple[object, int, bytes]] = []
        waiting, doc_type = 0, None

        def packed() -> pa.RecordBatch:
            nonlocal number
            sequences = best_fit(np.array([len(ids) // 4 for _, _, ids in pieces]), size)
            matrix, positions, ends = [], np.empty((len(sequences), size), "<u4"), []
            for row, held in zip(positions, sequences):
                ids = b"".join(pieces[i][2] for i in held)
                matrix.append(ids + pad_id.to_bytes(4, "little") * (size - len(ids) // 4))
                ends.append(np.cumsum([0, *(len(pieces[i][2]) // 4 for i in held)]).astype(np.int32))
                for start, stop in zip(ends[-1], [*ends[-1][1:], size]):
                    row[start:stop] = np.arange(stop - start)
            batch = pa.record_batch({
                "sequence_id": pa.array(range(number, number + len(sequences)), pa.int64()), "ids": pa.array(matrix, pa.binary()), "positions": pa.array([row.tobytes() for row in positions], pa.binary()),
                "segment_ends": pa.array(ends, pa.list_(pa.int32())), "doc_ids": pa.array([[pieces[i][0] for i in held] for held in sequences], pa.list_(doc_type)),
                "doc_starts": pa.array([[pieces[i][1] for i in held] for held in sequences], pa.list_(pa.int64())),
            })
            number += len(sequences)
            return batch

        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                pieces += [(doc_id, start // 4, ids[start : start + 4 * size]) for start in range(0, len(ids), 4 * size)]
                waiting += len(ids) // 4
                if waiting >= block_tokens:
                    yield packed()
                    pieces, waiting = [], 0
        if pieces:
            yield packed()

    return rows.mapInArrow(run, f"sequence_id long, ids binary, positions binary, segment_ends array<int>, doc_ids array<{id_type}>, doc_starts array<long>")
