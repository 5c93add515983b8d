"""The command-line runner lists jobs and writes a job's result as Parquet."""

import os
import tempfile

from tablesync.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "products_cdc_merge" in out and "receipts_columnar_append" in out


def test_run_writes_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "closed")
    assert main(["cases_close_from_checks", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf0001, "stock_cases.parquet")).count()
