"""Compress vectors to one byte per part, with codebooks learned from all of them.

Vectors are cut into parts, and each part position has a codebook.  A part's nearest entry is
found by equal-average search: codebook entries are sorted by component sum, and the search
expands outward from the part's own sum.  By the Cauchy-Schwarz inequality an entry whose sum is
off by g has a squared distance of at least g**2 / dimension, so the search stops on a side once
that exceeds the best distance found.

A task learns nothing on its own: it returns the component sums of every entry's parts, and
Spark adds them up.  Only the codebooks, whose size is fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

ROWS = 8_192
NEAR = 256  # parts with similar sums that search together
STEP = 16  # entries that a search looks at before it checks its bound again


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, ties to the lowest, and the squared distance.

    Both sides hold whole numbers as doubles, small enough for exact sums of squares.
    """
    width = parts.shape[1]
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, sorted_entries = sums[order], entries[order]
    lengths = (sorted_entries ** 2).sum(1)
    own = parts.sum(1)
    index, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.inf)
    by_sum = np.argsort(own, kind="stable")
    for at in range(0, len(parts), NEAR):
        rows = by_sum[at:at + NEAR]
        middle = int(np.searchsorted(sums, own[rows[len(rows) // 2]]))
        for low_side in (False, True):
            edge, asking = middle, rows
            while len(asking) and (edge > 0 if low_side else edge < len(sums)):
                a, b = (max(edge - STEP, 0), edge) if low_side else (edge, min(edge + STEP, len(sums)))
                x = parts[asking]
                found = (x ** 2).sum(1)[:, None] - 2 * (x @ sorted_entries[a:b].T) + lengths[a:b]
                least = found.min(1)
                first = np.where(found == least[:, None], order[a:b], len(sums)).min(1)
                better = (least < distance[asking]) | ((least == distance[asking])
                                                       & (first < index[asking]))
                index[asking[better]], distance[asking[better]] = first[better], least[better]
                edge = a if low_side else b
                if edge in (0, len(sums)):
                    break
                # entries beyond the edge are farther off by sum, if the part's sum is on this side
                gap = own[asking] - sums[edge - 1] if low_side else sums[edge] - own[asking]
                asking = asking[(gap <= 0) | (gap ** 2 <= width * distance[asking])]
    return index, distance.astype(np.int64)


def _whole_numbers(vectors: pa.ListArray, width: int, scale: int, limit: int) -> np.ndarray:
    """Scaled and floored components, short vectors filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -limit, limit)
    return out


def _largest_component(part_width: int) -> int:
    """Largest size of a component for which squared distances stay exact in doubles."""
    return 1 << ((50 - max(part_width - 1, 0).bit_length()) // 2)


def _encoded(codebooks: list[np.ndarray], width: int, scale: int):
    """Yield each batch with the entry and squared distance of every part."""
    part = width // len(codebooks)
    limit = _largest_component(part)

    def each(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                piece = batch.slice(at, ROWS)
                numbers = _whole_numbers(piece.column("embedding"), width, scale, limit)
                parts = [numbers[:, i * part:(i + 1) * part] for i in range(len(codebooks))]
                yield piece, parts, [nearest_entries(*pair)
                                     for pair in zip(parts, codebooks, strict=True)]
    return each


def _entry_sums(codebooks: list[np.ndarray], width: int, scale: int):
    each = _encoded(codebooks, width, scale)
    part, size = width // len(codebooks), len(codebooks[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(codebooks), size, part), np.int64)
        counts = np.zeros((len(codebooks), size), np.int64)
        for _, parts, found in each(batches):
            for i, (index, _) in enumerate(found):
                np.add.at(sums[i], index, parts[i].astype(np.int64))
                counts[i] += np.bincount(index, minlength=size)
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[tuple(used.T)]),
             pa.array(list(sums[tuple(used.T)]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"])
    return run


def _codes(codebooks: list[np.ndarray], width: int, scale: int):
    each = _encoded(codebooks, width, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found in each(batches):
            code = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([row.tobytes().hex() for row in code], pa.string()),
                 pa.array(sum(distance for _, distance in found))],
                names=["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Code every vector by the nearest codebook entry of each of its ``parts``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Components count as ``floor(scale * x)``.  Rows whose vector is null or holds a null or
    non-finite component are dropped.  Codebooks start with the parts of the ``entries`` (at most
    256) smallest ids, rows without an id first and equal ids in order of their vectors; each
    round moves every used entry to the floored mean of its parts.  If lengths differ or do not
    divide by ``parts``, vectors count as filled up with zeros.  Components are cut to the range
    in which squared distances are exact, which for parts of up to 16 components is 2**23 after
    scaling.

    Returns ``vec_id``, ``label``, ``code`` (two hexadecimal digits per part) and ``error`` (the
    squared distance to the entries), and the codebooks.  Without vectors both are empty.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                                        "label")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    columns = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, code string, error long"
    if longest is None:
        return rows.sparkSession.createDataFrame([], columns), []
    width = max(-(-longest // parts), 1) * parts
    first = rows.orderBy("vec_id", "embedding").select("embedding").limit(entries).toArrow()
    start = _whole_numbers(first["embedding"].combine_chunks(), width, scale,
                           _largest_component(width // parts))
    codebooks = [np.ascontiguousarray(p) for p in np.split(start, parts, axis=1)]
    part_width = width // parts
    for _ in range(rounds):
        sums = rows.select("embedding").mapInArrow(
            _entry_sums(codebooks, width, scale), "part long, entry long, n long, sums array<long>")
        moved = sums.groupBy("part", "entry").agg(
            F.sum("n").alias("n"),
            *(F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}")
              for i in range(part_width)))
        for part, entry, n, *total in moved.collect():
            codebooks[part][entry] = [int(s) // n for s in total]
    return rows.mapInArrow(_codes(codebooks, width, scale), columns), codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    numbers = [str(int(x)) for book in codebooks for x in book.reshape(-1)]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of all vectors, with the errors summed per label."""
    codes, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "vector_codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
