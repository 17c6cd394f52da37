"""Versioned tables on a plain file system.

Each commit writes a new version folder ``<path>/v=<n>[_b=<batch>]`` with
one sub-folder per part it changes, then a ``_COMMITTED`` marker that lists
those parts.  Readers only consider versions with the marker, so they never
see a partial commit, and the parts of one commit (a Silver table and the
results derived from it, say) change together.  A version may record the
id of the stream batch that produced it, so a batch replayed after a
failure is recognised and skipped.

A part is written either whole (``base``) or as a ``delta`` of rows merged
under the smallest-row rule by key.  Because that rule is commutative and
idempotent, a delta holds only the batch's own rows, and a reader merges
the latest base with the deltas after it; writes grow with the batch, not
with the table.  Every ``compact_every`` deltas the merged table is written
as a new base, which bounds the read-side merge.

One writer per table is assumed.  Readers can keep reading older versions
while a commit runs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import dedupe_smallest
from marketflow.sources.store import HadoopFS

MARKER = "_COMMITTED"


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.compact_every = compact_every
        self._fs = HadoopFS(spark)

    # ------------------------------------------------------------------ versions
    def _committed(self) -> list[tuple[int, int, str]]:
        out = []
        for name in self._fs.list_dirs(self.path):
            if name.startswith("v=") and self._fs.exists(f"{self.path}/{name}/{MARKER}"):
                parts = dict(p.split("=", 1) for p in name.split("_") if "=" in p)
                out.append((int(parts["v"]), int(parts.get("b", "-1")), name))
        return sorted(out)

    def _manifest(self, version_dir: str) -> dict:
        text = self._fs.read_text(f"{self.path}/{version_dir}/{MARKER}")
        return json.loads(text) if text.strip() else {"parts": {}}

    def latest(self) -> tuple[int, int, str] | None:
        c = self._committed()
        return c[-1] if c else None

    def last_batch(self) -> int:
        """Highest stream batch id committed so far (-1 when none)."""
        return max((b for _, b, _ in self._committed()), default=-1)

    def _chain(self, part: str) -> tuple[list[str], list[str] | None]:
        """Folders to read for ``part`` (latest base and the deltas after
        it) and the merge keys when deltas are involved."""
        paths, keys = [], None
        for _, _, name in reversed(self._committed()):
            info = self._manifest(name)["parts"].get(part)
            if info is None:
                continue
            paths.append(f"{self.path}/{name}/{part}")
            if info["kind"] == "base":
                break
            keys = info["keys"]
        return paths, keys

    # ------------------------------------------------------------------ reading and writing
    def read(self, part: str = "data") -> DataFrame | None:
        paths, keys = self._chain(part)
        if not paths:
            return None
        df = self.spark.read.format(self.fmt).load(paths)
        return dedupe_smallest(df, keys) if len(paths) > 1 else df

    def commit(self, full: Mapping[str, DataFrame] | None = None,
               deltas: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None, batch: int = -1) -> None:
        """Write ``full`` parts whole and ``deltas`` as merge deltas (or as
        a compacted base when enough deltas have piled up), then mark the
        version committed."""
        cur = self.latest()
        version = (cur[0] if cur else 0) + 1
        name = f"v={version:010d}" + (f"_b={batch:010d}" if batch >= 0 else "")
        manifest = {}
        for part, df in (full or {}).items():
            df.write.mode("overwrite").format(self.fmt).save(f"{self.path}/{name}/{part}")
            manifest[part] = {"kind": "base"}
        for part, (df, keys) in (deltas or {}).items():
            paths, _ = self._chain(part)
            if not paths or len(paths) >= self.compact_every:
                merged = merged_smallest(self.read(part), df, keys)
                merged.write.mode("overwrite").format(self.fmt).save(f"{self.path}/{name}/{part}")
                manifest[part] = {"kind": "base"}
            else:
                dedupe_smallest(df, keys).write.mode("overwrite").format(self.fmt).save(f"{self.path}/{name}/{part}")
                manifest[part] = {"kind": "delta", "keys": list(keys)}
        self._fs.write_text(f"{self.path}/{name}/{MARKER}", json.dumps({"parts": manifest}))


def merged_smallest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored and incoming rows compete per key under the smallest-row
    rule.  Merging the same rows again changes nothing, and the order of
    merges does not matter."""
    if current is None:
        return dedupe_smallest(incoming, keys)
    return dedupe_smallest(current.unionByName(incoming.select(*current.columns)), keys)


def replaced(current: DataFrame | None, affected: DataFrame, recomputed: DataFrame,
             keys: Sequence[str]) -> DataFrame:
    """Stored rows outside ``affected`` keys, plus the recomputed rows for
    them (an affected key with no recomputed row disappears)."""
    if current is None:
        return recomputed
    return current.join(affected.select(*keys), list(keys), "left_anti").unionByName(
        recomputed.select(*current.columns))


def merge_into(store: VersionedStore, incoming: DataFrame, keys: Sequence[str], batch: int = -1,
               part: str = "data") -> bool:
    """Merge ``incoming`` into one table of the store as a delta; False
    when ``batch`` was already applied."""
    if 0 <= batch <= store.last_batch():
        return False
    store.commit(deltas={part: (incoming, keys)}, batch=batch)
    return True
