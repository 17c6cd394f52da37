"""Column -> Column helpers used across the layers.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from marketflow.functions.text import (
    ACCENTED_LETTERS,
    PLAIN_LETTERS,
    fold_accents,
    normalize_city,
    normalize_state,
    sentence_case,
    cut,
)
from marketflow.functions.temporal import parse_local_timestamp, calendar_days, elapsed_seconds
from marketflow.functions.numeric import to_cents, ratio, flag, complement_rate, exact_sum, exact_mean, mean_from
from marketflow.functions.geo import (
    STATE_NAMES,
    state_name,
    haversine_km,
    inside_box,
    BRAZIL_BOX,
)

__all__ = [
    "ACCENTED_LETTERS",
    "PLAIN_LETTERS",
    "fold_accents",
    "normalize_city",
    "normalize_state",
    "sentence_case",
    "cut",
    "parse_local_timestamp",
    "calendar_days", "elapsed_seconds",
    "to_cents",
    "ratio",
    "flag",
    "complement_rate",
    "exact_sum",
    "exact_mean",
    "mean_from",
    "STATE_NAMES",
    "state_name",
    "haversine_km",
    "inside_box",
    "BRAZIL_BOX",
]
