"""Typed reads of the stored crawl tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads use the declared schema, so Catalyst can push filters and prune columns
into the scan and a file whose columns differ fails at read time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).search_pages``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def first_run(crawl_runs: DataFrame) -> tuple[int, object]:
    """The earliest crawl run and its start time, as driver-side parameters.

    Only one row of a small table reaches the driver; jobs then filter their
    page scans on the run id, which Parquet evaluates in the scan.
    """
    row = (
        crawl_runs.where(F.col("run_id").isNotNull())
        .orderBy("run_id")
        .select("run_id", "started_at")
        .first()
    )
    if row is None:
        raise ValueError("crawl_runs holds no run")
    return int(row["run_id"]), row["started_at"]


def run_start(crawl_runs: DataFrame, run_id: int):
    row = crawl_runs.where(F.col("run_id") == F.lit(run_id)).select("started_at").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in crawl_runs")
    return row["started_at"]
