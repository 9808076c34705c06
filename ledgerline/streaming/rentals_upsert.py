"""Upsert the rentals change feed into a current-state table, batch by batch.

Each micro-batch is reduced to its latest version per rental_id and written
as its own folder; the table's current state is the latest version per
rental_id over all folders.  A version therefore never overwrites one with
a later last_update, whatever order or batch sizes the feed arrives in.
Every ``compact_every`` batches the state is rewritten as a snapshot, so
reads stay proportional to the live rentals, not to the feed's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.versions import latest_versions
from ledgerline.streaming import batch_log

RENTAL_SCHEMA = (
    "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
    "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"
)
COLUMNS = [f.split()[0] for f in RENTAL_SCHEMA.split(", ")]


def current_state(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The target table's rows: the latest snapshot plus the batches after it.

    With ``upto``, only batches up to that id count and only snapshots
    before it, which is what a compaction at ``upto`` reads.
    """
    snap_ids = [
        i for i in batch_log.batch_ids(spark, f"{target}/snapshot") if upto is None or i < upto
    ]
    last = snap_ids[-1] if snap_ids else -1
    logs = batch_log.read_log(
        spark, f"{target}/log", RENTAL_SCHEMA, None if upto is None else upto + 1, after=last)
    parts = logs.select(*COLUMNS)
    if snap_ids:
        snap = spark.read.schema(RENTAL_SCHEMA).parquet(f"{target}/snapshot/batch={last}")
        parts = snap.select(*COLUMNS).unionByName(parts)
    return latest_versions(parts, "rental_id", "last_update")


def _upsert(target: str, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_log.write_batch(
            latest_versions(batch.select(*COLUMNS), "rental_id", "last_update"),
            f"{target}/log", batch_id,
        )
        if compact_every and batch_id % compact_every == compact_every - 1:
            state = current_state(spark, target, upto=batch_id)
            batch_log.write_batch(state, f"{target}/snapshot", batch_id)

    return apply


def start(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet files of rental versions from ``source`` into ``target``.

    Progress is recorded in ``checkpoint``; a restart continues with the
    files not yet committed and replays an unfinished batch into the same
    folder.
    """
    reader = spark.readStream.schema(RENTAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(_upsert(target, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
