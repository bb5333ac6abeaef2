"""Landed telemetry tables, read as Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lampyris import schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, ``<folder>/<name>.parquet``, with its declared schema (no inference)."""
    return spark.read.schema(schema.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "devices")


def log_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_values")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests")


def daylight(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daylight")
