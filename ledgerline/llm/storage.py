"""Written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import job_folder, write_result


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result has no lineage to repeat when an executor is lost, and Spark knows its size, so
    it broadcasts it in a join only when it is below the session's broadcast threshold.
    """
    folder = job_folder(df.sparkSession, job)
    write_result(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
