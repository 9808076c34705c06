"""Remove passages that documents share.

Winnowed word runs are the seeds.  The stretches of text around equal seeds are compared by hash,
first as a whole and, where they differ, in windows of ``n_words`` words (see ``repeats``).
Repeated windows are merged into maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerline.llm.repeats import (
    covered_units, repeated_windows, runs_of, span_lists, window_hashes,
)
from ledgerline.llm.text_arrays import slices, word_codes, word_spans
from ledgerline.sources.tables import read_table

SEED_SHARE = 0.4


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = word_spans(data, offsets)
    return word_codes(data, starts, ends), firsts


def _without_passages(n_words: int, carry: tuple[str, ...], as_is: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            texts, sizes, runs = [], [], []
            raw = data.tobytes()
            for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                words = raw[begin:end].split()
                covered = covered_units(batch, row, len(words), n_words)
                starts, ends = runs_of(covered)
                kept = words
                if len(starts):
                    kept = [w for a, b in zip([0, *ends], [*starts, len(words)], strict=True)
                            for w in words[a:b]]
                texts.append(b" ".join(kept))
                sizes.append((len(words), len(words) - len(kept)))
                runs.append((starts, ends))
            total, removed = np.array(sizes, np.int64).T
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            if as_is:
                texts = pc.if_else(pa.array(removed > 0), texts, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, *(batch.column(c) for c in carry), pa.array(total), pa.array(removed),
                 span_lists(runs)],
                names=["doc_id", "text", *carry, "n_words", "n_removed", "passages"])
    return run


def remove_repeated_passages(documents: DataFrame, n_words: int = 50,
                             carry: tuple[str, ...] = (), as_is: bool = False) -> DataFrame:
    """Drop every word in a run of ``n_words`` words that a document with a smaller id has too.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Words end at ASCII
    white space and are compared unchanged.  Runs are judged on the input, so what is removed
    does not depend on the order of the work.  Returns one row per document: ``doc_id``,
    ``text`` (the words left, joined by one space), ``n_words``, ``n_removed`` and ``passages``
    (start and end word of every maximal removed passage), and the columns in ``carry``.  With
    ``as_is``, a text that loses nothing is returned as it was.  A null text has no words.  Rows
    that share a ``doc_id``, or have none, are never matched with each other.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", *carry)
    documents = rows.select("doc_id", "text")
    spans = repeated_windows(documents.where("doc_id is not null"), _words, n_words,
                             max(1, int(n_words * SEED_SHARE)),
                             window_hashes(_words, n_words), False, "repeated_passages")
    span = StructType().add("start", "long").add("end", "long")
    schema = (StructType([*rows.schema.fields]).add("n_words", "long").add("n_removed", "long")
              .add("passages", ArrayType(span)))
    return rows.join(spans, "doc_id", "left").mapInArrow(_without_passages(n_words, carry, as_is), schema)


def unrepeated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of each document without its repeated 50-word passages."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2("text", 256).alias("kept_sha256"))
