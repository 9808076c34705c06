"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item shares few shingles with a long document, so their Jaccard similarity says little.
What counts is containment: the share of the item's shingles that the document has.

* Each item is represented by its least shingle hashes: enough of them that an item contained
  to the required share has at least one in the document, all but ``miss`` of the time.
* Items are partitioned by the number of their shingles.  A partition's cutoff is its largest
  representative.  A document looks up only hashes up to the cutoffs of partitions whose items
  it is long enough to hold.
* Every document and item that meet are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.near_duplicates import shingle_codes
from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import list_array, slices, word_spans
from ledgerline.sources.tables import read_table


def representatives(size: int, percent: int, miss: float) -> int:
    """How many least hashes of an item to look up."""
    absent = size - -(-size * percent // 100)
    count, probability = 0, 1.0
    while count <= absent and probability > miss:
        probability *= (absent - count) / (size - count)
        count += 1
    return max(count, 1)


def _items(shingle: int, percent: int, miss: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            words = np.diff(word_spans(data, offsets)[2])
            codes, sizes = shingle_codes(data, offsets, shingle)
            edges = np.concatenate([[0], np.cumsum(sizes)])
            # codes are sorted within an item, so its least hashes come first
            counts = np.array([representatives(n, percent, miss) if n else 0 for n in sizes],
                              np.int64)
            least = [codes[a:a + n] for a, n in zip(edges[:-1], counts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(np.minimum(words, shingle).astype(np.int32)),
                 list_array(pa.array(codes.view(np.int64)), sizes),
                 list_array(pa.array(np.concatenate(least).view(np.int64)), counts)],
                names=["item_id", "width", "codes", "least"])
    return run


def _size_class(n: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(n, 1))).astype(np.int64)


def _looked_up(cutoffs: dict[int, np.ndarray], percent: int):
    """Hashes of each document that an item could be represented by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            for width, by_class in cutoffs.items():
                codes, sizes = shingle_codes(data, offsets, width)
                # the largest size class of which a document can hold an item to the share
                reach = _size_class(sizes * 100 // percent)
                limit = np.maximum.accumulate(by_class)[np.minimum(reach, len(by_class) - 1)]
                row = np.repeat(np.arange(len(sizes)), sizes)
                found = codes <= limit[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row[found])),
                     pa.array(np.full(found.sum(), width, np.int32)),
                     pa.array(codes[found].view(np.int64))], names=["doc_id", "width", "code"])
    return run


def _compared(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            rows = []
            for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                items, sets = batch.column("items")[row].values, {}
                for i in range(len(items)):
                    item, width, codes = (items.field(k)[i] for k in range(3))
                    width = width.as_py()
                    if width not in sets:
                        sets[width] = shingle_codes(data[a:b], np.array([0, b - a]), width)[0]
                    codes = codes.values.to_numpy().view(np.uint64)
                    common = int(np.isin(codes, sets[width]).sum())
                    if 100 * common >= percent * len(codes):
                        rows.append((batch.column("doc_id")[row].as_py(), item.as_py(), common,
                                     len(codes)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=["doc_id", "item_id", "n_common", "n_shingles"])
    return run


def contained_items(documents: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80,
                    miss: float = 3e-6) -> DataFrame:
    """Pairs of a document and an item of which it has at least ``percent`` % of the shingles.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  A shingle is a run of ``shingle`` lower-cased words; an
    item with fewer words is one shingle as long as itself.  Items and documents
    without words are in no pair.  Returns ``doc_id``, ``item_id``, ``n_common``,
    ``n_shingles`` (of the item) and ``containment``, once for each pair of ids and text.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    sets = stored(
        items.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).mapInArrow(
            _items(shingle, percent, miss),
            "item_id long, width int, codes array<long>, least array<long>")
        .where("size(codes) > 0"), "decontamination")
    # one row for each width and power of two; hashes are compared as unsigned numbers
    ordered = F.array_max(F.transform("least", lambda c: c.bitwiseXOR(F.lit(-1 << 63))))
    cutoffs: dict[int, np.ndarray] = {}
    for width, size_class, cutoff in (
            sets.groupBy("width", F.floor(F.log2(F.size("codes"))).alias("size_class"))
            .agg(F.max(ordered)).collect()):
        cutoffs.setdefault(width, np.zeros(32, np.uint64))[size_class] = cutoff + (1 << 63)
    keys = sets.select("item_id", "width", F.explode("least").alias("code"))
    met = stored(documents.mapInArrow(_looked_up(cutoffs, percent),
                                      "doc_id long, width int, code long")
                 .join(stored(keys, "decontamination"), ["width", "code"])
                 .select("doc_id", "item_id").distinct(), "decontamination")
    listed = (met.join(sets, "item_id").groupBy("doc_id")
              .agg(F.collect_list(F.struct("item_id", "width", "codes")).alias("items")))
    return (documents.join(listed, "doc_id")
            .mapInArrow(_compared(percent),
                        "doc_id long, item_id long, n_common long, n_shingles long").distinct()
            .withColumn("containment", F.col("n_common") / F.col("n_shingles")))


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items of which a document holds at least 80% of the five-word shingles."""
    return contained_items(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "benchmark"))
