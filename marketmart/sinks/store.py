"""A folder of versioned Parquet tables with atomic replacement.

Each table is a directory of versions, ``<root>/<table>/v<millis>-<id>/``.
A version counts once Spark's job commit has written its ``_SUCCESS``
marker, and readers take the newest committed version.  A failed or
interrupted write therefore never replaces the old contents, and a rerun
simply commits a newer version.  Files are listed through the Hadoop
FileSystem API, so the same code runs on HDFS, object stores or local disk.

An upsert commits a version that holds only the months it touches.  Readers
take the newest rebuild and, month by month, the newest upsert after it, so
rebuilds and upserts keep one table.  Nothing is deleted to make room for new
data.  Older versions are kept; their retention is left to the operator.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_SUCCESS = "_SUCCESS"
_PARTIAL = "-months"
#: Upserts over one rebuild after which the table is written whole again, so that its plan stays short.
MAX_UPSERTS = 50
MONTH_KEY = "month_key"


def month_of(date_key: str = "date_key") -> Column:
    """The month of a yyyymmdd key, as yyyymm."""
    return F.floor(F.col(date_key) / 100).cast("long")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is set as the
    checkpoint directory and used.  On a cluster that is an error: each
    executor would write to a disk the others cannot read.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="marketmart-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage_counted(df: DataFrame, label: str,
                        compression: str = "snappy") -> tuple[DataFrame, int]:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the plan once
    (an eager checkpoint runs it twice: once to count, once to save), and
    the row count comes from an observed metric of the same write.  The
    table lives in the cluster's shared folder, so it survives lost
    executors.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/marketmart-stage/{label}-{uuid.uuid4().hex[:12]}"
    observed = Observation(f"{label}_{uuid.uuid4().hex[:6]}")
    (df.observe(observed, F.count(F.lit(1)).alias("rows"))
     .write.option("compression", compression).parquet(path))
    return spark.read.schema(df.schema).parquet(path), int(observed.get["rows"])


def cut_lineage(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``cut_lineage_counted`` without the count."""
    return cut_lineage_counted(df, label, compression)[0]


def fresh_warehouse(spark: SparkSession, name: str) -> str:
    """A new warehouse folder under the shared folder, unique to this call."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@dataclass
class LoadResult:
    """Outcome of one table load."""

    table_name: str
    status: str
    rows: int
    rows_offered: int
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.table_name, self.status, self.rows, self.rows_offered, self.error)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    _watchers: dict[str, Callable[[str], None]] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @property
    def after_change(self) -> Callable[[str], None]:
        """Called with a table's name after each of its commits, by whichever store object of this process."""
        return self._watchers.get(self.root, lambda table: None)

    @after_change.setter
    def after_change(self, call: Callable[[str], None]) -> None:
        self._watchers[self.root] = call

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, p = self._fs(self.table_path(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v"):
                if fs.exists(self._Path(child, _SUCCESS)):
                    out.append(child.getName())
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _months(self, path: str) -> set[int]:
        """Months that an upsert's version holds, from its folder names."""
        fs, p = self._fs(path)
        names = [status.getPath().getName() for status in fs.listStatus(p)]
        return {int(n.partition("=")[2]) for n in names if n.startswith(f"{MONTH_KEY}=")}

    def read(self, name: str) -> DataFrame:
        """The table as last committed: the newest rebuild with later upserts over it."""
        versions = self.versions(name)
        whole = [v for v in versions if not v.endswith(_PARTIAL)]
        if not whole:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        base = self.spark.read.parquet(f"{self.table_path(name)}/{whole[-1]}")
        taken, parts = set(), []
        for version in reversed(versions[versions.index(whole[-1]) + 1:]):
            path = f"{self.table_path(name)}/{version}"
            months = self._months(path) - taken
            if months:
                parts.append(self.spark.read.schema(base.schema).parquet(
                    *[f"{path}/{MONTH_KEY}={month}" for month in sorted(months)]))
                taken |= months
        if taken:
            base = base.filter(~month_of().isin(sorted(taken)))
        for part in parts:
            base = base.unionByName(part)
        return base

    def _new_version(self, name: str) -> str:
        return f"{self.table_path(name)}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def replace(self, name: str, df: DataFrame, allow_empty: bool = False) -> LoadResult:
        """Replace a table with ``df`` as one unit.

        Without ``allow_empty`` an empty batch writes nothing ('skipped') and
        the old contents stay.  A batch that fails, while being computed or
        written, returns 'failure' with the whole error text instead of
        raising; the old contents stay.  Rows offered are counted while
        writing (an observed metric, not a second pass), rows written by
        reading the committed version back.
        """
        path = self._new_version(name)
        observed = Observation(f"offered_{name}_{uuid.uuid4().hex[:6]}")
        try:
            if not allow_empty and df.isEmpty():
                return LoadResult(name, "skipped", 0, 0)
            df.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            offered = int(observed.get["rows"])
            written = self.spark.read.schema(df.schema).parquet(path).count()
        except Exception as exc:  # the load reports its failure instead of raising
            self._remove_own(path)
            return LoadResult(name, "failure", 0, self._offered(df), f"{type(exc).__name__}: {exc}")
        self.after_change(name)
        return LoadResult(name, "success", written, offered)

    @staticmethod
    def _offered(df: DataFrame) -> int:
        """Rows of a batch whose write failed; 0 when they cannot be counted either."""
        try:
            return df.count()
        except Exception:  # the batch itself is what failed
            return 0

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a log table (one committed folder per append)."""
        df.write.parquet(self._new_version(name))

    def read_log(self, name: str) -> DataFrame:
        """All appended rows of a log table."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"log {name} is empty under {self.root}")
        paths = [f"{self.table_path(name)}/{v}" for v in versions]
        return self.spark.read.parquet(*paths)

    def upsert(self, name: str, updates: DataFrame,
               merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Merge ``updates`` into a table with a ``date_key``, writing only the
        months they touch.

        ``merge(old_rows, updates)`` must keep one row per key and be
        idempotent, so a batch replayed after a stop converges to the same
        table.  The updates are computed once, into the shared folder; their
        months (bounded by the calendar) are collected to prune the old rows.
        The merged months are committed as a version of their own, so a stop at
        any point leaves the table as it was.  After every MAX_UPSERTS upserts
        the table is rebuilt from its parts.  Returns the number of months.
        """
        if not self.exists(name):
            self.replace(name, updates.limit(0), allow_empty=True)
        updates = cut_lineage(updates, f"{name}-updates")
        months = [r[0] for r in updates.select(month_of()).distinct().collect()]
        if not months:
            return 0
        stored = self.read(name)
        merged = merge(stored.filter(month_of().isin(months)), updates).select(stored.columns)
        (merged.withColumn(MONTH_KEY, month_of()).repartition(MONTH_KEY)
         .write.partitionBy(MONTH_KEY).parquet(self._new_version(name) + _PARTIAL))
        self.after_change(name)
        latest = self.versions(name)[-MAX_UPSERTS:]
        if len(latest) == MAX_UPSERTS and all(v.endswith(_PARTIAL) for v in latest):
            self.replace(name, self.read(name), allow_empty=True)
        return len(months)

    def _remove_own(self, path: str) -> None:
        """Remove a version folder this store created in the current call."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)
