"""Readers for the input tables, by folder and table name.

Each table is a Parquet file or folder named ``<name>.parquet`` under a base
folder. Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
INVOICE_RECORDS = "invoice_records"
FORECAST_REQUESTS = "forecast_requests"
LOG_LINES = "log_lines"

# Canonical invoice-line columns, in the order the loaders emit them.
INVOICE_COLUMNS = ("country", "customer_id", "day", "invoice", "month", "price",
                   "stream_id", "times_viewed", "year")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INVOICE_LINES)


def invoice_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INVOICE_RECORDS)


def forecast_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FORECAST_REQUESTS)


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOG_LINES)
