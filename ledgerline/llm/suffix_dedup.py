"""Remove byte strings that occurred before, with suffixes sorted by a deep-shallow sort.

Suffixes that cannot share ``length`` bytes with another one are set aside by anchors (see
``repeats``).  The others are sorted block by block on their first ``length`` bytes: a multikey
quicksort on eight bytes at a time orders them down to ``SHALLOW`` bytes, and blind tries order
the groups that are still tied.  Equal neighbours are repeats, and only the earliest of them
leaves its task; the earliest ones of all blocks then meet by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.repeats import (
    covered_units, listed_windows, repeated_windows, runs_of, span_lists, window_rows,
)
from ledgerline.llm.text_arrays import BYTE_CODES, RunHashes, slices
from ledgerline.sources.tables import read_table

SHALLOW = 32
ANCHOR_SHARE = 0.36
BLOCK_BYTES = 8 << 20


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], offsets


def blind_trie_order(strings: list[bytes]) -> list[list[int]]:
    """Group equal strings of one length, groups in byte order.

    An inner node is ``[depth, {byte: child}]``: it stores where its strings part, not what
    they share.  A string descends by the branching bytes alone, is compared once with the
    leaf it reaches, and is hung in at the depth where the two differ.
    """
    length = len(strings[0])
    root: list | tuple = (strings[0], [0])
    for i, new in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, list):
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        leaf, members = node
        if leaf == new:
            members.append(i)
            continue
        differing = int.from_bytes(leaf, "big") ^ int.from_bytes(new, "big")
        depth = length - (differing.bit_length() + 7) // 8
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][new[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][new[depth]] = (new, [i])
            continue
        fork = [depth, {leaf[depth]: node, new[depth]: (new, [i])}]
        if above is None:
            root = fork
        else:
            above[1][new[above[0]]] = fork
    groups, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
        else:
            groups.append(node[1])
    return groups


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``length`` bytes.

    Returns the order and, for every place in it, whether the suffix there equals the one
    before it.  Equal suffixes keep their order in ``starts``.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    tied = order.copy()  # places in the order whose suffix is still tied with a neighbour
    shallow = min(SHALLOW, length // 8 * 8)
    for depth in range(0, shallow, 8):
        key = words[starts[order[tied]] + depth].copy().view(">u8").reshape(-1).astype(np.uint64)
        by = np.lexsort((key, group[tied]))
        order[tied] = order[tied][by]
        key, own = key[by], group[tied][by]
        new = np.ones(len(tied), bool)
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    equal = np.zeros(len(starts), bool)
    if len(tied):
        text = data.tobytes()
        firsts = np.flatnonzero(np.concatenate([[True], group[tied][1:] != group[tied][:-1]]))
        for a, b in zip(firsts, np.append(firsts[1:], len(tied)), strict=True):
            places = tied[a:b]
            members = order[places]
            at = starts[members].tolist()
            groups = blind_trie_order([text[p:p + length] for p in at])
            order[places] = members[[i for g in groups for i in g]]
            place = places[0]
            for g in groups:
                equal[place + 1:place + len(g)] = True
                place += len(g)
    return order, equal


def _sorted_blocks(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches, size=BLOCK_BYTES):
            row, start, anchor = listed_windows(batch)
            if not len(row):
                continue
            ids = batch.column("doc_id").to_numpy()
            earliest = np.lexsort((start, ids[row]))
            row, start, anchor = row[earliest], start[earliest], anchor[earliest]
            begin = offsets[row] + start
            order, equal = sort_suffixes(data, begin, length)
            later = np.zeros(len(row), bool)
            later[order] = equal
            code = RunHashes(BYTE_CODES[data]).of(begin, begin + length).view(np.int64)
            yield window_rows(batch, row, start, anchor, code, later)
    return run


def _without_repeats(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            texts, runs = [], []
            for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                covered = covered_units(batch, row, end - begin, length)
                texts.append(data[begin:end][~covered].tobytes())
                runs.append(runs_of(covered))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(np.diff(offsets)),
                 span_lists(runs)], names=["doc_id", "kept", "n_bytes", "spans"])
    return run


def remove_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Drop every byte in a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in the same one.
    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are taken as
    UTF-8 bytes and strings are judged on the input.  Returns one row per document: ``doc_id``,
    ``kept`` (the bytes left), ``n_bytes`` and ``spans`` (start and end byte of every maximal
    removed run).  A null text is empty.  Of rows that repeat a ``doc_id``, equal places count
    as one place.  A row without a ``doc_id`` is returned as it is.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_windows(documents.where("doc_id is not null"), _bytes, length,
                             max(1, int(length * ANCHOR_SHARE)), _sorted_blocks(length), True,
                             "suffix_dedup")
    return documents.join(spans, "doc_id", "left").mapInArrow(
        _without_repeats(length),
        "doc_id long, kept binary, n_bytes long, spans array<struct<start:long,end:long>>")


def unrepeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and a digest of each document without its repeated 100-byte strings."""
    cleaned = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
