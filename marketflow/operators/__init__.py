"""DataFrame -> DataFrame building blocks.

Each operator is a composition of built-in Spark operations, chosen so that
it partitions on its key, aggregates map-side before any shuffle, and keeps
nothing whole on the driver or in a single task.
"""

from marketflow.operators.dedupe import dedupe_smallest, smallest_first, first_per_group, nulls_last
from marketflow.operators.keys import dense_key, numbered, rank_within
from marketflow.operators.pairs import pairs_within
from marketflow.operators.runs import runs

__all__ = ["dedupe_smallest", "smallest_first", "first_per_group", "nulls_last", "dense_key", "numbered",
           "rank_within", "pairs_within", "runs"]
