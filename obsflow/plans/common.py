"""Shared pieces of the query plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from obsflow.session import ensure_utc, fresh_path, read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name)


def run_namespace() -> str:
    """A namespace of its own for one run's tables."""
    return f"obsflow_{uuid.uuid4().hex[:10]}"


def run_root(spark: SparkSession, name: str) -> str:
    ensure_utc(spark)
    return fresh_path(spark, name)
