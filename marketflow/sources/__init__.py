"""Reading and writing tables: raw extracts, CSV files and layered stores."""

from marketflow.sources.schemas import RAW_SCHEMAS, RAW_TABLES, SILVER_NAMES
from marketflow.sources.raw import read_raw, read_raw_tables
from marketflow.sources.store import TableStore, work_root

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SILVER_NAMES",
    "read_raw",
    "read_raw_tables",
    "TableStore",
    "work_root",
]
