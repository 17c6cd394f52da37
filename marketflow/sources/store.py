"""A layered table store on any Hadoop-compatible file system.

Tables live at ``<root>/<layer>/<name>`` as Parquet (or another format
Spark writes).  Writes replace the table and its schema, and report the row
count gathered during the write itself (``observe``), so the plan is not run
twice to count it.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and staging.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory) and makes sure ``DataFrame.checkpoint`` writes there too.
    Only a local-mode session with neither set gets a fresh folder of its
    own; a cluster without one is an error, because a machine-local folder
    is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used, under the shared work root."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


class HadoopFS:
    """Small file-system operations through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory())

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))
                      if s.isFile() and not s.getPath().getName().startswith("."))

    def write_text(self, p: str, text: str) -> None:
        """Write a small file.  A new file appears under its name only when it is
        complete, so a reader never finds it half written."""
        folder, _, name = p.rpartition("/")
        part = p if self.exists(p) else f"{folder}/.{name}.{uuid.uuid4().hex}"
        out = self._fs(part).create(self._path(part), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if part != p and not self.rename(part, p):
            raise OSError(f"cannot rename {part} to {p}")

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, p: str) -> bool:
        """Delete a folder that the caller's own run has made."""
        return bool(self._fs(p).delete(self._path(p), True))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))


@dataclass
class TableStore:
    """Tables under ``root``, one folder per layer and table."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: list[str] | None = None) -> int:
        """Replace a table and its schema; return the rows written."""
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(self.fmt)
        # Ids are random hexadecimal text, which zstd halves and the default codec leaves as it is.
        writer = writer.option("parquet.compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(layer, name))
        return int(obs.get["rows"])

    def write_many(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]], layer: str,
                   parallelism: int = 8) -> dict[str, int]:
        """Write independent tables as concurrent Spark jobs; row counts by
        name.  A value may be a function that plans the table, so that any
        planning work (such as a row count) also runs concurrently."""

        def one(name: str) -> int:
            df = tables[name]
            return self.write(df() if callable(df) else df, layer, name)

        if len(tables) <= 1 or parallelism <= 1:
            return {name: one(name) for name in tables}
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {name: pool.submit(one, name) for name in tables}
            return {name: f.result() for name, f in futures.items()}

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return HadoopFS(self.spark).exists(self.path(layer, name))

