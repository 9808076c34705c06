"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits.  Level 0 holds the lowest chunk of every id, level 1
the next chunk of the ids that have one, and so on.  A bitmap per level marks the ids that
continue, and a directory holds the number of marks before every 512th bit.  Any id is found by
one look-up per level, without decoding its neighbours:

    at level l, entry i: take chunk i; if bit i is set, go on at entry rank(i) of level l + 1

A store is a Parquet folder with one row per segment of whole documents, in ascending order of
``doc_id``; ``codes`` holds the levels, and ``documents`` the ids and lengths of its documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import list_array, slices
from ledgerline.llm.tokens import SLICE, tokenizer_json, with_end, word_encoder
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table

BLOCK_BITS = 512
SEGMENT = ("shard int, segment int, n_tokens long, "
           "documents array<struct<doc_id:long,n_tokens:long>>, codes binary")


def encode_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >= 256
        bitmap = np.packbits(more, bitorder="little").tobytes()
        marks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS)) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(marks)])[:-1] if len(more) else marks
        levels.append(struct.pack("<I", len(rest)) + (rest & 255).astype(np.uint8).tobytes()
                      + bitmap + ranks.astype("<u4").tobytes())
        if not more.any():
            return struct.pack("<I", len(levels)) + b"".join(levels)
        rest = rest[more] >> np.uint32(8)


class TokenCodes:
    """Read ids from the bytes that ``encode_ids`` made."""

    def __init__(self, codes: bytes):
        (count,), at = struct.unpack_from("<I", codes), 4
        self._levels = []
        for _ in range(count):
            (n,) = struct.unpack_from("<I", codes, at)
            chunks = np.frombuffer(codes, np.uint8, n, at + 4)
            bitmap = np.frombuffer(codes, np.uint8, (n + 7) // 8, at + 4 + n)
            at += 4 + n + len(bitmap)
            ranks = np.frombuffer(codes, "<u4", -(-n // BLOCK_BITS), at)
            at += 4 * len(ranks)
            self._levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            value |= int(chunks[i]) << (8 * level)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(level, i)
        return value

    def _rank(self, level: int, i: int) -> int:
        """Marks before bit ``i``: the directory's count plus those since its block began."""
        _, bitmap, ranks = self._levels[level]
        if i >= len(self._levels[level][0]):
            return len(self._levels[level + 1][0]) if level + 1 < len(self._levels) else 0
        block = i // BLOCK_BITS
        bits = np.unpackbits(bitmap[block * BLOCK_BITS // 8:i // 8 + 1], bitorder="little")
        return int(ranks[block]) + int(bits[:i - block * BLOCK_BITS].sum())

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids at places ``start`` to ``end``, as unsigned 32-bit integers."""
        places, out = np.arange(end - start), np.zeros(end - start, "<u4")
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            out[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8:-(-end // 8)], bitorder="little")
            more = bits[start % 8:start % 8 + end - start].astype(bool)
            if not more.any():
                break
            places = places[more]
            start, end = self._rank(level, start), self._rank(level, start) + len(places)
        return out


def _segments(source: str, end: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, segment = word_encoder(source), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def packed() -> pa.RecordBatch:
            ids, counts, names = zip(*held, strict=True)
            ids, counts = np.concatenate(ids), np.concatenate(counts)
            documents = pa.StructArray.from_arrays(
                [pa.concat_arrays(names), pa.array(counts)], names=["doc_id", "n_tokens"])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([segment], pa.int32()),
                 pa.array([len(ids)]), list_array(documents, np.array([len(counts)])),
                 pa.array([encode_ids(ids)])],
                names=["shard", "segment", "n_tokens", "documents", "codes"])

        for batch, data, offsets in slices(batches, size=SLICE):
            ids, counts = with_end(*encoder.encode(data, offsets), end)
            held.append((ids, counts, batch.column("doc_id")))
            if sum(len(h[0]) for h in held) >= size:
                yield packed()
                held, segment = [], segment + 1
        if held:
            yield packed()
    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None, end: int = 2,
                 segment_tokens: int = 1_000_000) -> None:
    """Encode whole texts and write them to the new folder ``path`` in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` and ``text``; a null text is empty.  The id ``end`` follows
    every document.  A segment ends after the slice of documents that fills it.
    """
    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(_segments(tokenizer_json(tokenizer), end, segment_tokens), SEGMENT)
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            codes = TokenCodes(batch.column("codes")[row].as_buffer())
            documents = batch.column("documents")[row].values
            counts = documents.field(1).to_numpy()
            ends = np.cumsum(counts)
            ids = codes.read(0, len(codes))
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
            start = ends - counts + batch.column("before")[row].as_py()
            yield pa.RecordBatch.from_arrays(
                [documents.field(0), pa.array(start), pa.array(counts), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: each document's place, length and checksum, from its decoded ids.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    store = spark.read.schema(SEGMENT).parquet(path)
    # one row per shard, so the running total over all shards is short
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    within = (F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("segment"))
              - F.col("n_tokens"))
    places = (store.select("shard", "segment", within.alias("within"))
              .join(shards.select("shard", before.alias("shard_start")), "shard")
              .select("shard", "segment", (F.col("within") + F.col("shard_start")).alias("before")))
    return (store.join(places, ["shard", "segment"]).select("documents", "codes", "before")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and report each document as read back from the files."""
    path = job_folder(spark, "token_store")
    write_tokens(read_table(spark, tables_dir, "documents"), path)
    return read_token_index(spark, path)
