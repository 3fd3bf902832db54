"""Totals kept from batches against totals over all records."""

from __future__ import annotations

from compare import  spark_rows
from pyspark.sql import functions as F

from tracklake import jobs
from tracklake.plans import totals


def test_no_records_give_no_totals(spark, odd_dir, tmp_path):
    totals.add_batch(jobs.stg_trajectory_records(spark, odd_dir).limit(0), "none", str(tmp_path))
    assert spark_rows(totals.read_totals(spark, str(tmp_path))) == []
