"""A warehouse folder of Parquet tables: raw tables at the top, models under ``models/``.

Raw tables and models share names (``courses``, ``course_runs``, ``trainers``), so
they live in separate namespaces. Tables are replaced through a staging copy and
a rename, never overwritten in place: Spark would delete the files it is still
reading from. The previous version is moved to ``_retired/`` and kept.

Compaction deals a raw table out into folders by a hash of its first key column
(``key_bucket=3of16``) and notes under ``_keys/`` how many rows each has, which is
then its number of keys. Appended rows land in the folders of their keys. A folder
with more rows than noted needs compaction; all others stay as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursecat.schemas import ADDRESSES, ALL_TABLES, TableSpec

RAW = "raw"
MODELS = "models"

BUCKET = "key_bucket"
LEAST_BUCKETS = 16
ROWS_PER_BUCKET = 5_000_000


class Catalogue:
    """Tables under one root folder (local path or any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths -------------------------------------------------------------
    def path(self, name: str, namespace: str = RAW) -> str:
        base = self.root if namespace == RAW else f"{self.root}/{namespace}"
        return f"{base}/{name}.parquet"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, name: str, namespace: str = RAW) -> bool:
        fs, p = self._fs(self.path(name, namespace))
        return fs.exists(p)

    # ---- reads -------------------------------------------------------------
    def scan(self, name: str, columns: Sequence[str] | None = None,
             namespace: str = RAW, spec: TableSpec | None = None) -> DataFrame:
        """Read a table with its declared schema, whole or by column."""
        if name == ADDRESSES.name and namespace == RAW:
            df = self.addresses()
        elif spec is None and namespace == RAW and name in ALL_TABLES:
            df = self.spark.read.schema(ALL_TABLES[name].schema).parquet(self.path(name)).select(*ALL_TABLES[name].columns)
        elif spec is not None:
            df = self.spark.read.schema(spec.schema).parquet(self.path(name, namespace))
        else:
            df = self.spark.read.parquet(self.path(name, namespace))
        return df.select(*columns) if columns else df

    def addresses(self) -> DataFrame:
        """The postal-code lookup, accepting ``latitude`` or the misspelt ``latitutde``."""
        path = self.path(ADDRESSES.name)
        stored = set(self.spark.read.parquet(path).columns)
        lat = "latitutde" if "latitutde" in stored and "latitude" not in stored else "latitude"
        ddl = ADDRESSES.ddl.replace("latitude double", f"{lat} double")
        df = self.spark.read.schema(ddl).parquet(path)
        return df.withColumnRenamed(lat, "latitude") if lat != "latitude" else df

    def buckets(self, name: str) -> int:
        """The number of folders that a raw table is dealt out into, 0 before its first compaction."""
        fs, path = self._fs(self.path(name))
        if not fs.exists(path):
            return 0
        names = (entry.getPath().getName() for entry in fs.listStatus(path))
        return next((int(n.split("of")[1]) for n in names if n.startswith(f"{BUCKET}=")), 0)

    def scan_buckets(self, spec: TableSpec) -> DataFrame:
        """A compacted raw table with the folder of each row."""
        return self.spark.read.schema(f"{spec.ddl}, {BUCKET} string").parquet(self.path(spec.name))

    def stale_buckets(self, spec: TableSpec) -> tuple[list[str], int]:
        """The folders that may hold several rows of a key, and the rows of the whole table.

        Rows are counted from the files' footers and compared with the numbers of keys
        noted at the last compaction; no column is read.
        """
        rows = dict(self.scan_buckets(spec).groupBy(BUCKET).count().collect())
        noted: dict[str, int] = {}
        notes = f"{self.root}/_keys/{spec.name}.parquet"
        fs, path = self._fs(notes)
        if fs.exists(path):
            newest = self.spark.read.parquet(notes).groupBy(BUCKET).agg(F.max_by("key_count", "noted_ns"))
            noted = dict(newest.collect())
        return sorted(bucket for bucket, count in rows.items() if noted.get(bucket) != count), sum(rows.values())

    # ---- writes ------------------------------------------------------------
    def append(self, name: str, df: DataFrame, namespace: str = RAW) -> None:
        """Append rows to a table, in the table's declared column order and types."""
        spec = ALL_TABLES.get(name) if namespace == RAW else None
        if spec is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        count = self.buckets(name) if spec is not None else 0
        if count:
            self._dealt(df, spec, count).write.mode("append").partitionBy(BUCKET).parquet(self.path(name))
        else:
            df.write.mode("append").parquet(self.path(name, namespace))

    @staticmethod
    def _dealt(df: DataFrame, spec: TableSpec, count: int) -> DataFrame:
        """Rows with their folder, those of one folder together and sorted by key.

        A folder too large for one task is split; sorted files let readers skip row groups.
        """
        number = F.pmod(F.xxhash64(spec.key[0]), F.lit(count)).cast("string")
        return (df.withColumn(BUCKET, F.concat(number, F.lit(f"of{count}"))).hint("rebalance", BUCKET)
                .sortWithinPartitions(BUCKET, *spec.key))

    def replace(self, name: str, df: DataFrame, namespace: str = RAW) -> None:
        """Write ``df`` as the new version of a table through a staging copy, then swap.

        The old version stays readable until the new one is complete, so ``df``
        may be computed from the table it replaces. One writer per table at a time.
        """
        staging, label = self._stage(lambda path: df.write.mode("errorifexists").parquet(path), name, namespace)
        self._swap(staging, self.path(name, namespace), label)

    def replace_together(self, frames: dict[str, DataFrame], namespace: str) -> None:
        """Write all tables of a namespace, then put them in the place of its last version in one move."""
        def write(folder: str) -> None:
            for name, df in frames.items():
                df.write.parquet(f"{folder}/{name}.parquet")

        staging, label = self._stage(write, "tables", namespace)
        self._swap(staging, f"{self.root}/{namespace}", label)

    def replace_compacted(self, spec: TableSpec, df: DataFrame, rows: int | None = None) -> None:
        """Replace folders of a raw table by ``df``, which holds one row per key.

        With ``rows``, the size of the table, ``df`` is the whole table and is dealt out
        anew. Otherwise only the folders that ``df`` has rows of are swapped, one by one.
        Keys never cross folders, so a table is right between two swaps, too, and a job
        that stops there leaves only compaction to do.
        """
        count = self.buckets(spec.name) if rows is None else max(LEAST_BUCKETS, rows // ROWS_PER_BUCKET)
        dealt = self._dealt(df.select(*spec.columns), spec, count)
        staging, label = self._stage(lambda path: dealt.write.partitionBy(BUCKET).parquet(path), spec.name, RAW)
        counts = (self.spark.read.schema(f"{spec.ddl}, {BUCKET} string").parquet(staging)
                  .groupBy(BUCKET).count().withColumnRenamed("count", "key_count").collect())
        if rows is None:
            for bucket, _ in counts:
                folder = f"{BUCKET}={bucket}"
                self._swap(f"{staging}/{folder}", f"{self.path(spec.name)}/{folder}", f"{label}/{folder}")
        else:
            self._swap(staging, self.path(spec.name), label)
        if counts:
            (self.spark.createDataFrame(counts, f"{BUCKET} string, key_count bigint").coalesce(1)
             .withColumn("noted_ns", F.lit(time.time_ns())).write.mode("append").parquet(f"{self.root}/_keys/{spec.name}.parquet"))

    def _stage(self, write: Callable[[str], None], name: str, namespace: str) -> tuple[str, str]:
        """Write a new version beside the tables; returns its path and its label."""
        label = f"{namespace}-{name}-{uuid.uuid4().hex}.parquet"
        staging = f"{self.root}/_staging/{label}"
        fs, path = self._fs(staging)
        try:
            write(staging)
        except Exception:
            if fs.exists(path):
                fs.delete(path, True)
            raise
        return staging, label

    def _swap(self, staging: str, target: str, label: str) -> None:
        """Move what is at ``target`` to ``_retired/`` and the staged folder into its place."""
        fs, staged = self._fs(staging)
        _, current = self._fs(target)
        _, retired = self._fs(f"{self.root}/_retired/{label}")
        fs.mkdirs(current.getParent())
        moved_old = False
        if fs.exists(current):
            fs.mkdirs(retired.getParent())
            if not fs.rename(current, retired):
                raise OSError(f"could not retire {target}")
            moved_old = True
        if not fs.rename(staged, current):
            if moved_old:
                fs.rename(retired, current)
            raise OSError(f"could not move the new version of {target} into place")

    def count(self, name: str, namespace: str = RAW) -> int:
        return self.scan(name, namespace=namespace).count()
