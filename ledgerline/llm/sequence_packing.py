"""Pack token pieces into training sequences by length patterns.

Only the histogram of piece lengths decides how sequences are filled, so the plan's size does
not grow with the number of documents:

1. Enumerate patterns of a few lengths that fill a sequence exactly.
2. Fit how often each is used to the histogram by non-negative least squares, and round down.
3. Pack what is left by taking the longest length that still fits, again and again.

The n-th piece of a length then takes the n-th place that the plan has for that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import slices
from ledgerline.llm.tokens import SLICE, tokenizer_json, with_end, word_encoder
from ledgerline.sources.tables import read_table

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task int, number long")
SHARES = (0.35, 0.5, 0.65, 0.8)


def _pieces(source: str, end: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(source), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch, data, offsets in slices(batches, size=SLICE):
            ids, counts = with_end(*encoder.encode(data, offsets), end)
            pieces = -(-counts // size)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(counts[row] - piece * size, size)
            begin = (np.cumsum(counts) - counts)[row] + piece * size
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length, strict=True)]
            # number the pieces of each length in this task
            order = np.argsort(length, kind="stable")
            _, first, repeats = np.unique(length[order], return_index=True, return_counts=True)
            number = np.empty(len(row), np.int64)
            number[order] = np.arange(len(row)) - np.repeat(first, repeats)
            number += seen[length]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(piece * size), pa.array(length), pa.array(crc, pa.int64()),
                 pa.array(np.full(len(row), task, np.int32)), pa.array(number)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])
        # the process lives on and may next do work that needs the memory
        encoder.forget()
        pa.default_memory_pool().release_unused()
    return run


def length_patterns(lengths: np.ndarray, size: int, most: int = 5) -> np.ndarray:
    """Patterns of up to ``most`` present lengths that fill ``size`` exactly, padded with zeros.

    Every length leads patterns that split the space beside it in two to ``most`` - 1 parts, at
    a few different shares.
    """
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    found = [np.stack([lengths[lengths == size]] + [lengths[lengths == size] * 0] * (most - 1), 1)]
    for parts in range(1, most):
        for share in SHARES if parts > 1 else (1.0,):
            row, rest = [lengths], size - lengths
            for left in range(parts, 1, -1):
                taken = (rest * (share if left == 2 else 1 / left)).astype(np.int64)
                row.append(taken)
                rest = rest - taken
            row = np.stack([*row, rest], 1)
            row = row[(row > 0).all(1) & present[np.maximum(row, 0)].all(1)]
            found.append(np.pad(row, ((0, 0), (0, most - row.shape[1]))))
    return np.unique(-np.sort(-np.concatenate(found), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern to meet the histogram.

    Accelerated projected gradient steps; a pattern touches a few lengths only, so the matrix
    is never built.
    """
    use = patterns.ravel() > 0
    lengths = patterns.ravel()[use]
    owner = np.repeat(np.arange(len(patterns)), patterns.shape[1])[use]
    target = histogram.astype(float)
    apply = lambda x: np.bincount(lengths, x[owner], len(histogram))
    back = lambda r: np.bincount(owner, r[lengths], len(patterns))
    bound = max(back(apply(np.ones(len(patterns)))).max(), 1.0)
    x = momentum = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        after = np.maximum(momentum - back(apply(momentum) - target) / bound, 0)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        momentum = after + (last - 1) / t * (after - x)
        x = after
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequence patterns and their repeats that hold every piece; entry n counts length n."""
    size, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []
    patterns = length_patterns(np.flatnonzero(left), size)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left) + 1e-9).astype(np.int64)
        for i in np.argsort(-repeats):
            if not repeats[i]:
                break
            members = patterns[i][patterns[i] > 0]
            lengths, times = np.unique(members, return_counts=True)
            n = int(min(repeats[i], (left[lengths] // times).min()))
            if n:
                left[lengths] -= n * times
                plan.append((members.tolist(), n))
    while left.any():
        members, room, rest = [], size, left.copy()
        while room:
            fitting = np.flatnonzero(rest[:room + 1])
            if not len(fitting):
                break
            length = int(fitting[-1])
            n = int(min(rest[length], room // length))
            members += [length] * n
            rest[length] -= n
            room -= n * length
        lengths, times = np.unique(members, return_counts=True)
        n = int((left[lengths] // times).min())
        left[lengths] -= n * times
        plan.append((members, n))
    return plan


def _placed(plan: list[tuple[list[int], int]], size: int):
    """Look up the sequence and the place in it of the n-th piece of a length."""
    used = np.zeros(size + 1, np.int64)
    rows, sequence = [], 0
    for members, repeats in plan:
        offset = 0
        for length in members:
            rows.append((length, used[length], sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, (length << 48) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(table[at, 2] + number - table[at, 1]),
                 pa.array(table[at, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(documents: DataFrame, size: int = 4096, tokenizer: str | None = None,
                   end: int = 1) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; a null text is empty.  The id ``end`` follows
    every document.  Only documents longer than ``size`` are cut, into full pieces and a last
    one.  Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).
    Repeated rows are packed once each.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(documents.mapInArrow(_pieces(tokenizer_json(tokenizer), end, size), PIECES),
                    "sequence_packing")
    by_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")),
                     "sequence_packing")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most ``size`` rows
        histogram[length] = n
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = (pieces.join(by_task.select("task", "length", before.alias("before")),
                            ["task", "length"])
                .select("doc_id", "piece", "start", "length", "ids_crc32",
                        (F.col("number") + F.col("before")).alias("number")))
    return numbered.mapInArrow(
        _placed(packing_plan(histogram), size),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long")


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
