"""Reference SQL (DuckDB dialect) stating what each query returns.

``star_schema.sql`` defines the Silver and Gold tables as common table
expressions over the raw extracts, registered as views under their raw
names.  Each ``<query>.sql`` file is a final SELECT over those CTEs; the
tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """Text of one SQL file of this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    return read_sql("star_schema") + "\n" + read_sql(name)
