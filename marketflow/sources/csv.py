"""CSV import and export for free text.

Text fields are quoted and a quote inside text is doubled, so line breaks,
quotes, emoji and outer spaces survive a round trip.  Reading uses
multi-line parsing, which cannot split one file across tasks, so exports
are written as many files (one per task) to keep reads parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketflow.sources.schemas import RAW_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV dataset with every field quoted."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll="true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read headered CSV with a declared schema (or inferred types when no
    schema is given, at the cost of an extra pass)."""
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": str(multiline).lower()})
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def ingest_csv(spark: SparkSession, paths: dict[str, str],
               schemas: dict[str, StructType] | None = None,
               multiline: set[str] = frozenset()) -> dict[str, DataFrame]:
    """Load several CSV extracts by name; tables in ``multiline`` are read
    with multi-line parsing (for free text with embedded line breaks)."""
    schemas = schemas or {}
    return {name: read_csv(spark, p, schemas.get(name), name in multiline) for name, p in paths.items()}


def read_raw_csv(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The nine raw extracts from ``<base_dir>/<table>.csv``, with their declared
    types.  Any text may hold line breaks, so no file is split between tasks: large
    extracts should come as several files.  Empty text is read as NULL."""
    paths = {name: f"{base_dir.rstrip('/')}/{name}.csv" for name in RAW_SCHEMAS}
    return ingest_csv(spark, paths, RAW_SCHEMAS, multiline=set(RAW_SCHEMAS))
