"""Pack documents into token sequences of one length, with no padding.

A task takes its documents in runs of about WINDOWS sequences.  Whole sequences
are cut from the front of long documents.  The rests, all shorter than a sequence,
are dealt to windows by Karmarkar-Karp differencing: every rest starts as a
partition of its own, and the two partitions that are least even are merged, the
fullest windows of one onto the emptiest of the other.  That leaves near-equal windows.  What
exceeds a window's capacity is cut off and fills the room in others; when no room is
left, the count of windows rises.  The last tokens open windows whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.encoding import Encoder, runs_of

WINDOWS = 512  # sequences that are packed together: what a task holds at a time
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def near_equal(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items of these sizes to ``windows`` groups of near-equal sums; returns the items of each group.

    A partial partition holds the sums of all its groups in ascending order, and
    for each group a node of a tree whose leaves are items (-1: empty).
    """
    pairs: list[tuple[int, int]] = []  # inner nodes, numbered on from the items
    heap = []
    for item, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], nodes[-1] = size, item
        heap.append((-size, item, sums, nodes))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, others, joined = heapq.heappop(heap)
        sums, others, joined = sums + others[::-1], nodes, joined[::-1]
        both = (others >= 0) & (joined >= 0)
        merged = np.where(others >= 0, others, joined)
        merged[both] = len(sizes) + len(pairs) + np.arange(both.sum())
        pairs.extend(zip(others[both].tolist(), joined[both].tolist()))
        by_sum = np.argsort(sums, kind="stable")
        sums = sums[by_sum]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), order, sums, merged[by_sum]))
        order += 1
    groups = []
    for node in heap[0][3].tolist() if heap else [-1] * windows:
        items, open_nodes = [], [node] if node >= 0 else []
        while open_nodes:
            node = open_nodes.pop()
            if node < len(sizes):
                items.append(node)
            else:
                open_nodes.extend(pairs[node - len(sizes)])
        groups.append(sorted(items))
    return groups


def pack(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token of documents of these lengths once.

    Every sequence is ``capacity`` long, or else a power of two.
    """
    full, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        full.extend([(doc, start, capacity)] for start in range(0, whole, capacity))
        if length > whole:
            rests.append((doc, whole, length - whole))
    total = sum(x[2] for x in rests)
    windows, over = [], []
    if total >= capacity:
        for items in near_equal([x[2] for x in rests], total // capacity):
            # Longest pieces last, so that the cut falls into one of them.
            window, room = [], capacity
            for doc, start, length in sorted((rests[i] for i in items), key=lambda x: x[2]):
                taken = min(length, room)
                if taken:
                    window.append((doc, start, taken))
                if length > taken:
                    over.append((doc, start + taken, length - taken))
                room -= taken
            windows.append((window, room))
    else:
        over = rests
    over.sort(key=lambda x: -x[2])
    left = total - total // capacity * capacity
    windows += [([], 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    for window, room in windows:
        while room:
            doc, start, length = over.pop()
            taken = min(length, room)
            window.append((doc, start, taken))
            if length > taken:
                over.append((doc, start + taken, length - taken))
            room -= taken
    return full + [window for window, _ in windows]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, by_word: bool = True) -> DataFrame:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of ``docs``, packed into sequences.

    ``start`` counts the ids of the document before the piece, ``offset`` those of its
    sequence; ``ids`` are little-endian unsigned 32-bit numbers.  Every document is
    closed by ``end_id``; a null or empty text has that id alone.  Each row is a
    document of its own, also where a doc_id repeats or is null.  Other columns are
    left out.  Nothing is shuffled: a task packs the documents it reads, and its number is the upper
    part of its sequence ids.  ``tokenizer`` is a file path that every executor can
    read; ``by_word`` encodes each distinct word once (see :class:`Encoder`).
    """
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = Encoder.of(tokenizer, by_word), TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, bytes]] = []
        tokens = 0

        def pieces() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for pieces_of in pack([len(ids) // 4 for _, ids in held], capacity):
                offset = 0
                for doc, start, length in pieces_of:
                    doc_id, ids = held[doc]
                    row = (doc_id, start, length, ids[start * 4:(start + length) * 4], len(ids) // 4, sequence, offset)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequence += 1
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [x or "" for x in batch.column(1).to_pylist()]
            for run in runs_of(texts):
                for doc_id, ids in zip(doc_ids[run], encode(texts[run])):
                    held.append((doc_id, ids + end))
                    tokens += len(ids) // 4 + 1
                    if tokens >= WINDOWS * capacity:
                        yield from pieces()
                        held.clear()
                        tokens = 0
        if held:
            yield from pieces()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, SCHEMA)
