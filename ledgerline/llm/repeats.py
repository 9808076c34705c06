"""Find every fixed-length stretch of a text that also occurs earlier in a collection.

Texts are sequences of units (words or bytes).  A window is ``length`` consecutive units.

* Of the ``gram``-unit runs in a window, the one with the least hash is the window's anchor, so
  equal windows have equal anchors at the same place.  Neighbouring windows mostly share their
  anchor; only one row is made for them, with a hash of the whole region they cover.
* Of equal regions only the earliest can hold a first occurrence, so all others are repeats as a
  whole.  Copies of a text end here: first those within a block of texts, before any shuffle, then
  the others, once anchors that occur only once are dropped.
* Where one anchor has several different regions, the windows of the earliest occurrence of
  each region are compared one by one.

No step pairs up the members of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import RunHashes, list_array, ragged, slices
from ledgerline.session import reused

POSITION_BITS = np.uint64((1 << 31) - 1)
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def anchored_regions(codes: np.ndarray, edges: np.ndarray, length: int, gram: int
                     ) -> tuple[np.ndarray, ...]:
    """Text number, first window, window count, anchor hash and region hash of every region.

    ``edges`` holds the first unit of every text, then the number of units.
    """
    sizes = np.diff(edges)
    windows = np.maximum(sizes - length + 1, 0)
    if not windows.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    hashes = RunHashes(codes)
    at = np.arange(len(codes) - gram + 1)
    grams = hashes.of(at, at + gram)
    least = (grams & ~POSITION_BITS) | at.astype(np.uint64)
    span, width = 1, length - gram + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    starts = ragged(edges[:-1], windows)
    anchors = (least[starts] & POSITION_BITS).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(first, len(anchors)))
    begin = starts[first]
    text = np.searchsorted(edges, begin, "right") - 1
    return (text, begin - edges[text], count, grams[anchors[first]].view(np.int64),
            hashes.of(begin, begin + count + length - 1).view(np.int64))


def _regions(units: Units, length: int, gram: int, within: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            codes, edges = units(data, offsets)
            text, start, count, anchor, region = anchored_regions(codes, edges, length, gram)
            place = [start] if within else []
            start = pa.array(start.astype(np.int32))
            if not within:  # a text that says the same over and over gives one row with all places
                order = np.lexsort((region, anchor, text))
                key = np.stack([text, anchor, region])[:, order]
                first = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0))[:len(order)])
                start = list_array(start.take(pa.array(order)), np.diff(np.append(first, len(order))))
                text, anchor, region = key[:, first]
                count = count[order[first]]
            ids = batch.column("doc_id").to_numpy()[text]
            later = met_before([anchor, region], [ids, *place])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), start, pa.array(count.astype(np.int32)), pa.array(anchor),
                 pa.array(region), pa.array(later)],
                names=["doc_id", "start", "count", "anchor", "region", "later"])
    return run


def met_before(key: list[np.ndarray], place: list[np.ndarray]) -> np.ndarray:
    """Which rows have the same key as a row at an earlier place."""
    order = np.lexsort([*reversed(place), *key])
    same = np.zeros(len(order), bool)
    same[1:] = np.all([k[order][1:] == k[order][:-1] for k in key], axis=0)
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    later = np.zeros(len(order), bool)
    later[order] = np.any([p[order] != p[first] for p in place], axis=0)
    return later


def window_hashes(units: Units, length: int):
    """Hash every listed window; equal ones meet after a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            codes, edges = units(data, offsets)
            row, start, anchor = listed_windows(batch)
            begin = edges[row] + start
            yield window_rows(batch, row, start, anchor,
                              RunHashes(codes).of(begin, begin + length).view(np.int64),
                              np.zeros(len(row), bool))
    return run


def listed_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and anchor of every window in a batch's ``ranges`` column."""
    ranges = batch.column("ranges")
    sizes = np.diff(ranges.offsets.to_numpy())
    start, count, anchor, row = every_place(
        ranges.flatten(), np.repeat(np.arange(len(sizes)), sizes))
    return (np.repeat(row, count), ragged(start.astype(np.int64), count.astype(np.int64)),
            np.repeat(anchor, count))


def every_place(stretches: pa.StructArray, *others: np.ndarray) -> list[np.ndarray]:
    """The fields of ``stretches`` and ``others``, with one value for each place.

    The first field is the place of a stretch, or the list of its places.
    """
    start, *fields = stretches.flatten()
    values = [*(f.to_numpy() for f in fields), *others]
    if pa.types.is_list(start.type):
        places = start.value_lengths().to_numpy()
        start, values = start.flatten(), [np.repeat(v, places) for v in values]
    return [start.to_numpy(), *values]


WINDOWS = "doc_id long, start int, anchor long, code long, later boolean"


def window_rows(batch, row, start, anchor, code, later) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32)),
         pa.array(anchor), pa.array(code), pa.array(later)],
        names=["doc_id", "start", "anchor", "code", "later"])


def _compared_regions(documents: DataFrame, units: Units, length: int, gram: int, within: bool,
                      place: Column, job: str) -> tuple[DataFrame, DataFrame]:
    """Regions that repeat an earlier one, and per document the ``ranges`` still to compare.

    Unless ``within`` is set, ``start`` lists all places that a region has in its document.
    """
    kind = "int" if within else "array<int>"
    regions = documents.mapInArrow(
        _regions(units, length, gram, within),
        f"doc_id long, start {kind}, count int, anchor long, region long, later boolean")
    with ExitStack() as tables:
        with reused(regions) as regions:
            copies = stored(regions.where("later").select("doc_id", "start", "count"), job)
            fresh = regions.where("not later").drop("later")
            anchors = fresh.groupBy("anchor")
            if within:
                repeated = anchors.agg(F.count("*").alias("n")).where("n > 1")
            else:
                repeated = (anchors.agg(F.min("doc_id").alias("p"), F.max("doc_id").alias("q"))
                            .where("p < q"))
            with reused(repeated.select("anchor")) as repeated:
                hits = tables.enter_context(
                    reused(fresh.join(repeated, "anchor", "left_semi")))
        # A block of texts leaves one of its equal regions, so even a region that most texts share
        # has few rows to rank.
        by_place = Window.partitionBy("anchor", "region").orderBy(place)
        ranked = tables.enter_context(
            reused(hits.withColumn("later", F.rank().over(by_place) > 1)))
        copies = copies.union(
            stored(ranked.where("later").select("doc_id", "start", "count"), job))
        firsts = ranked.where("not later")
        several = (firsts.groupBy("anchor").agg(F.min("region").alias("p"), F.max("region").alias("q"))
                   .where("p < q").select("anchor"))
        ranges = stored(firsts.join(several, "anchor", "left_semi").groupBy("doc_id")
                        .agg(F.collect_list(F.struct("start", "count", "anchor")).alias("ranges")), job)
    return copies, ranges


def later_places(windows: DataFrame) -> DataFrame:
    """Places of the windows that equal one at an earlier place; equal places count as one.

    Equal windows are ordered in one task.  That task stays small because each block of texts
    has already set its own repeats aside, so a window comes at most once from each block.
    """
    by_place = Window.partitionBy("anchor", "code").orderBy("doc_id", "start")
    return (windows.withColumn("rank", F.rank().over(by_place)).where("rank > 1")
            .select("doc_id", "start"))


def repeated_windows(documents: DataFrame, units: Units, length: int, gram: int,
                     compare: Callable, within: bool, job: str) -> DataFrame:
    """Per document with repeats: ``doc_id`` and ``spans``, a list of (start, count) of windows.

    A window is listed if an equal one starts in a document with a smaller ``doc_id`` or, if
    ``within`` is set, earlier in the same document.  Unless it is set, ``start`` lists all places
    where a document has the same windows.  ``compare`` reads documents with their
    open ``ranges`` and gives rows of ``WINDOWS``.  With ``within`` it marks as ``later`` every
    window that it has already met in the same block of texts.
    """
    place = F.struct("doc_id", "start") if within else F.struct("doc_id")
    copies, ranges = _compared_regions(documents, units, length, gram, within, place, job)
    with ExitStack() as tables:
        windows = tables.enter_context(
            reused(documents.join(ranges, "doc_id").select("doc_id", "text", "ranges")
                   .mapInArrow(compare, WINDOWS)))
        fresh = windows.where("not later")
        if within:
            again = later_places(fresh)
        else:  # here one window can come from very many documents
            earliest = tables.enter_context(
                reused(fresh.groupBy("anchor", "code")
                       .agg(F.min(place).alias("first"), F.count("*").alias("n"))
                       .where("n > 1").select("anchor", "code", "first")))
            again = (fresh.join(earliest, ["anchor", "code"])
                     .where(place > F.col("first")).select("doc_id", "start"))
        again = again.union(windows.where("later").select("doc_id", "start"))
        if not within:
            again = again.withColumn("start", F.array("start"))
        again = stored(again.withColumn("count", F.lit(1)), job)
    return (copies.union(again).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "count")).alias("spans")))


def covered_units(batch: pa.RecordBatch, row: int, size: int, length: int) -> np.ndarray:
    """Which of the ``size`` units of a row's text lie in one of its repeated windows."""
    spans = batch.column("spans")[row].values
    if spans is None or not len(spans):
        return np.zeros(size, bool)
    start, count = every_place(spans)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def span_lists(runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    starts = np.concatenate([r[0] for r in runs] or [np.zeros(0, np.int64)]).astype(np.int64)
    ends = np.concatenate([r[1] for r in runs] or [np.zeros(0, np.int64)]).astype(np.int64)
    return list_array(pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)],
                                                 names=["start", "end"]),
                      np.array([len(r[0]) for r in runs], np.int64))
