"""Order-preserving packing of documents into training windows.

Documents keep their order. Every place where a window may end (the ends of
documents and sentences) is a node, and dynamic programming picks the ends that minimise
padding plus a penalty for each document that a window cuts. The best start of
a window among all those within reach is the front of a monotone queue, so the plan
takes time in proportion to the number of nodes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiforge.llm.tokens import encoder, read_vocabulary

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Costs:
    """What a window costs, in tokens of padding."""

    sentence_cut: int = 2
    forced_cut: int = 64
    window: int = 48  # or documents would end up in many tiny windows whose lengths happen to be powers of two


def plan_windows(nodes: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Ends of the cheapest windows over a stream of tokens.

    ``nodes`` are the rising positions at which a window may end, the last being
    the stream's end, with the penalty of each. No gap is longer than ``size``. A window costs
    ``size`` minus its length; one whose length is a power of two needs no padding.
    """
    count = len(nodes)
    unpadded: dict[int, list[int]] = {}
    at = np.concatenate([[0], nodes])
    for power in range((size - 1).bit_length()):
        found = np.searchsorted(at, nodes - (1 << power))
        for end in np.flatnonzero(at[found] == nodes - (1 << power)).tolist():
            unpadded.setdefault(end + 1, []).append(int(found[end]))
    ends, fees = at.tolist(), [0, *penalties.tolist()]
    cost, came = [0] * (count + 1), [0] * (count + 1)
    queue = deque([(0, 0, 0)])  # start's cost plus position, rising; start; position
    for i in range(1, count + 1):
        end = ends[i]
        while queue[0][2] < end - size:
            queue.popleft()
        best, source, _ = queue[0]
        best += size - end
        for start in unpadded.get(i, ()):
            if cost[start] < best:
                best, source = cost[start], start
        cost[i] = best = best + fees[i]
        came[i] = source
        best += end
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, i, end))
    chosen = []
    while count:
        chosen.append(ends[count])
        count = came[count]
    return chosen[::-1]


class _Stream:
    """Documents of one task that wait for their windows."""

    def __init__(self, size: int, closes_sentence: np.ndarray, costs: Costs, first_sequence: int):
        self.size, self.closes, self.costs, self.sequence = size, closes_sentence, costs, first_sequence
        self.ids: list[bytes] = []
        self.docs: list[tuple[object, int, int, int]] = []  # id, tokens already packed, tokens here, tokens in all
        self.length = 0

    def add(self, doc_id: object, ids: bytes) -> None:
        tokens = len(ids) // 4
        self.ids.append(ids)
        self.docs.append((doc_id, 0, tokens, tokens))
        self.length += tokens

    def _nodes(self, ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sentences = np.flatnonzero(self.closes[ids]) + 1
        natural = np.union1d(sentences, doc_ends)
        gaps = np.diff(natural, prepend=0)
        forced = [np.arange(end - gap + self.size, end, self.size) for end, gap in zip(natural[gaps > self.size], gaps[gaps > self.size])]
        nodes = np.union1d(natural, np.concatenate(forced)) if forced else natural
        fees = np.full(len(nodes), self.costs.forced_cut)
        fees[np.searchsorted(nodes, natural)] = self.costs.sentence_cut
        fees[np.searchsorted(nodes, doc_ends)] = 0
        return nodes, fees + self.costs.window

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of all planned windows; before the last call the final window stays open for what follows."""
        stream = b"".join(self.ids)
        doc_ends = np.cumsum([doc[2] for doc in self.docs])
        nodes, fees = self._nodes(np.frombuffer(stream, "<u4"), doc_ends)
        windows = np.array([0, *plan_windows(nodes, fees, self.size)])
        if not last and len(windows) > 2:
            windows = windows[:-1]
        packed = int(windows[-1])
        cuts = np.union1d(windows, np.concatenate([[0], doc_ends[doc_ends <= packed]]))
        starts, lengths = cuts[:-1], np.diff(cuts)
        doc = np.searchsorted(doc_ends, starts, "right")
        window = np.searchsorted(windows, starts, "right") - 1
        before = np.array([d[1] for d in self.docs]) - np.concatenate([[0], doc_ends[:-1]])
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(stream)])
        batch = pa.record_batch({
            "doc_id": pa.array([self.docs[i][0] for i in doc]), "start": starts + before[doc], "length": lengths,
            "doc_tokens": np.array([d[3] for d in self.docs])[doc], "sequence_id": self.sequence + window, "offset": starts - windows[window], "ids": ids,
        })
        self.sequence += len(windows) - 1
        self.ids, self.length = [stream[4 * packed:]], len(stream) // 4 - packed
        kept = int(np.searchsorted(doc_ends, packed, "right"))
        rest = self.docs[kept:]
        if rest:  # the first may have been cut
            doc_id, done, here, tokens = rest[0]
            left = int(doc_ends[kept]) - packed
            rest[0] = (doc_id, done + here - left, left, tokens)
        self.docs = rest
        return batch


def pack_in_order(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", costs: Costs = Costs(), block_tokens: int = 1 << 19) -> DataFrame:
    """Pack every document's token ids, each followed by ``end_id``, into windows of at most ``size`` tokens.

    Returns one row per piece of a document: ``doc_id, start`` (ids of the document before it), ``length,
    doc_tokens, sequence_id, offset`` (in the sequence) and ``ids`` (little-endian unsigned
    32-bit). Each id lies in exactly one piece. The order is that of the input's
    partitions; each task packs its own documents without an exchange, planning
    about ``block_tokens`` at a time and leaving the last window open in between.

    Names of added tokens in a text get their single id. Null and empty texts are a lone ``end_id``. Null ids and repeated rows are packed like any
    other. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = read_vocabulary(tokenizer_path)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        closes = np.zeros(words.size, bool)
        closes[[i for i, token in words.tokens.items() if any(mark in token for mark in (b".", b"!", b"?", b"\n"))]] = True
        stream = _Stream(size, closes, costs, TaskContext.get().partitionId() << 40)
        end, schema = end_id.to_bytes(4, "little"), None
        for batch in batches:
            schema = schema or pa.schema([("doc_id", batch.schema.field(0).type), *((n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, words.encode(text.as_py()) + end)
                if stream.length >= block_tokens:
                    yield stream.pack(last=False).cast(schema)
        if stream.docs:
            yield stream.pack(last=True).cast(schema)

    return rows.mapInArrow(run, f"doc_id {id_type}, {PIECES}")
