"""Access to the corpus tables and to vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``source_dir``, by any path Spark can read."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text"):
    """The text as a column, with a missing text read as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read once by the driver and sent to the
    tasks.  ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def slices(batches, columns: list[str], text: str, chars: int = 3_000_000):
    """Regroup Arrow batches into lists of rows holding about ``chars``
    characters of text, so that a task's working memory does not depend on
    how many rows Spark puts in a batch.  Every text stays whole."""
    at, rows, held = columns.index(text), [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            for row in zip(*(part.column(c).to_pylist() for c in columns)):
                rows.append(row)
                held += len(row[at])
                if held >= chars:
                    yield rows
                    rows, held = [], 0
    if rows:
        yield rows
