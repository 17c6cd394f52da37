"""Scans of the raw extracts, stored one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.schemas import RAW_SCHEMAS


def raw_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw extract with its declared schema.

    The scan is lazy; Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(base_dir, name))


def read_raw_tables(spark: SparkSession, base_dir: str,
                    names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    return {n: read_raw(spark, base_dir, n) for n in (names or tuple(RAW_SCHEMAS))}
