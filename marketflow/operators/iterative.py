"""Helpers for iterative and multi-pass DataFrame algorithms.

``cut_lineage`` writes a DataFrame as a Parquet table under the shared work
folder (``spark.checkpoint.dir``) and continues from the stored table.  That
cuts the lineage, so neither plan size nor recovery cost grows with the
number of rounds, a lost executor only recomputes the current round, and
every later reader sees exactly the same rows.  Values that depend on the
physical layout (such as row positions) must be stored as columns before
the cut, as they are here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketflow.sources.store import new_run_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared work folder and continue from the stored copy."""
    path = new_run_dir(df.sparkSession, "marketflow/lineage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
