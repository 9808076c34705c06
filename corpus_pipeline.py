"""Turn raw documents into packed training sequences, one stage after another.

Each stage reads what the one before it kept and returns the columns of ``documents``; the last
returns the packed pieces.  Between stages the documents are written as Parquet below the shared
checkpoint folder, so a failed stage starts again from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import contained_items
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import THRESHOLD, score_quality, training_labels
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.sequence_packing import pack_documents
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table


def _others(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text in one, which clashes with no new name."""
    names = [c for c in docs.columns if c not in ("doc_id", "text")]
    # a table of ids and texts alone still needs a field
    return docs.select("doc_id", "text", F.struct(*(names or [F.lit(0).alias("none")])).alias("others"))


def _restored(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c)
                            for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = training_labels(read_table(spark, tables_dir, "labels"))
    scored = score_quality(_others(docs), labels, carry=("others",))
    return _restored(scored.where(F.col("score") >= THRESHOLD), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id"), "pipeline")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too.

    Documents that lose nothing keep their text as it is, with its line breaks.
    """
    changed = _restored(remove_repeated_passages(_others(docs), carry=("others",), as_is=True), docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contained_items(docs, read_table(spark, tables_dir, "benchmark"))
    leaked = stored(found.select("doc_id").distinct(), "pipeline")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
