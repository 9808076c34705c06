from __future__ import annotations

import tempfile

import pytest

from ledgerline import cli


def test_every_job_is_callable():
    assert all(callable(f) for f in cli.jobs().values())
    assert "customer_balance" in cli.jobs()


def test_run_writes_the_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staff"
    cli.run(spark, "staff_list", sf001, out)
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/staff.parquet").count()
    cli.run(spark, "staff_list", sf001, out + "_csv", "csv")
    assert spark.read.option("header", True).csv(out + "_csv").columns[0] == "id"
    with pytest.raises(Exception):
        cli.run(spark, "staff_list", sf001, out)


def test_list(capsys):
    cli.main(["--list"])
    assert "draw_code_gaps" in capsys.readouterr().out
