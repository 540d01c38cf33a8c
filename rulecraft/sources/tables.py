"""Readers for the Parquet input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulecraft.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def match_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_logs")


def team_pastes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_pastes")


def move_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "move_lines")


def sheet_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_entries")


def draft_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "draft_requests")


def draft_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "draft_replies")
