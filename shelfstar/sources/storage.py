"""Warehouse storage on any Hadoop-compatible file system.

Tables are folders of Parquet files that are only ever added to, never
rewritten in place:

* an *append* table holds one ``batch=<seq>-<label>`` folder per load;
* a partitioned append table can also *restate* partitions: a batch whose label
  starts with ``restated-`` stands for everything that earlier batches hold of
  its partitions, so stored rows change all together with one rename;
* a *replace* table holds one ``version=<seq>`` folder per run, and readers
  see only the newest one, so a new version replaces the table as a whole.

Every folder is first written under ``_pending/`` (hidden from Spark's file
listing by its leading underscore) and then published with a single
``rename``.  A job killed mid-write therefore leaves no partly visible rows,
and a restart can tell what was published by listing the table.  On HDFS and
local disks the rename is atomic; object stores without an atomic rename
need a table format with a transaction log instead.  Each table has one
writer at a time (batch numbers come from listing the published folders).
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstar.workspace import built_once

_BATCH_RE = re.compile(r"^batch=(\d+)-(.*)$")
_VERSION_RE = re.compile(r"^version=(\d+)$")
RESTATED = "restated-"
#: Largest input on disk whose rows are dealt out anew.
SPREAD_BYTES = 32 * 1024 * 1024
#: Folders that one task writes side by side; rows of further ones are sorted first.
OPEN_FOLDERS = 100

_lock = threading.Lock()
#: Each session's partitioned writes under way, and its own setting.
_writes: dict[SparkSession, tuple[int, str]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def files_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number, total size and latest change of the files under ``path``."""
    fs, hpath = _fs(spark, path)
    count = size = latest = 0
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next()
        count, size, latest = count + 1, size + file.getLen(), max(latest, file.getModificationTime())
    return count, size, latest


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    jvm = spark._jvm
    hdst = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(hdst.getParent())
    if not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not publish {src} as {dst}")


def has_parquet(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds at least one data file (recursively)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = str(it.next().getPath().getName())
        if name.endswith(".parquet"):
            return True
    return False


def spread_input(df: DataFrame, size: int) -> DataFrame:
    """Spread a small input, of ``size`` bytes on disk, that is read in fewer parts than the session can run at once.

    A small file has one or two row groups, which only as many tasks can read;
    a round-robin repartition once at the start lets every later step use the
    whole cluster.  A larger input stays as it is: Spark reads it in about as
    many parts as there are cores, and dealing out all its wide rows to gain
    the last part or two would shuffle and spill many times its size."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if size <= SPREAD_BYTES and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


@contextmanager
def unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Let partitioned writes keep their folders' files open, so that a task's rows need no sort, which would spill.

    Writes may run side by side; the session's own setting is back after the last one."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    with _lock:
        running, before = _writes.get(spark) or (0, spark.conf.get(setting))
        _writes[spark] = running + 1, before
        spark.conf.set(setting, OPEN_FOLDERS)
    try:
        yield
    finally:
        with _lock:
            running, before = _writes.pop(spark)
            if running > 1:
                _writes[spark] = running - 1, before
            else:
                spark.conf.set(setting, before)


class Table:
    """One warehouse table under ``root``."""

    #: Folders that this process has written, published or not.  Only these are ever removed.
    _own: set[str] = set()

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_cols: tuple[str, ...] = (), before_publish=None, provenance: StructType = StructType()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        # Stored with every row, but read only on request.
        self.provenance = provenance
        self.partition_cols = partition_cols
        # Called with (table root, label) just before a batch is published;
        # lets an operator pause or a test stop a load at that point.
        self.before_publish = before_publish

    # -- listing -----------------------------------------------------------
    def batches(self) -> list[tuple[int, str, str]]:
        """Published batches as (sequence, label, folder name), in order."""
        out = []
        for name in list_children(self.spark, self.root):
            m = _BATCH_RE.match(name)
            if m:
                out.append((int(m.group(1)), m.group(2), name))
        return sorted(out)

    def versions(self) -> list[tuple[int, str]]:
        out = []
        for name in list_children(self.spark, self.root):
            m = _VERSION_RE.match(name)
            if m:
                out.append((int(m.group(1)), name))
        return sorted(out)

    def exists(self) -> bool:
        """A table with no published rows counts as absent."""
        if self.batches():
            return any(has_parquet(self.spark, f"{self.root}/{n}") for _, _, n in self.batches())
        v = self.versions()
        return bool(v) and has_parquet(self.spark, f"{self.root}/{v[-1][1]}")

    # -- reading -----------------------------------------------------------
    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def _folders(self) -> list[str]:
        """Folders with all current rows, without the partitions that a later batch restates."""
        batches = self.batches()
        if not any(label.startswith(RESTATED) for _, label, _ in batches):
            return [name for _, _, name in batches]
        restated, out = set(), []
        for _, label, name in reversed(batches):
            parts = [part for part in list_children(self.spark, f"{self.root}/{name}") if "=" in part]
            out += [f"{name}/{part}" for part in parts if part not in restated]
            if label.startswith(RESTATED):
                restated |= set(parts)
        return out[::-1]

    def read(self) -> DataFrame:
        """All published rows with the declared columns, or an empty frame."""
        if self.batches():
            return self.read_partitions("true")
        versions = self.versions()
        if versions:
            path = f"{self.root}/{versions[-1][1]}"
            if not has_parquet(self.spark, path):
                return self._empty()
            read_schema = StructType(self.schema.fields + _string_fields(self.partition_cols))
            cols = [f.name for f in self.schema.fields]
            return self.spark.read.schema(read_schema).option("basePath", path).parquet(path).select(*cols)
        return self._empty()

    def read_partitions(self, where: str | Column, with_batch: bool = False, with_provenance: bool = False) -> DataFrame:
        """Rows of the partitions matching a predicate on partition columns.

        The predicate only names partition columns, so Spark prunes whole
        folders before reading a single file.  ``with_batch`` keeps the batch
        folder name and the partition columns, ``with_provenance`` where each
        row came from."""
        stored = self.schema.fields + (self.provenance.fields if with_provenance else [])
        folders = _string_fields(("batch",) + self.partition_cols)
        wanted = StructType(stored + (folders if with_batch else []))
        paths = [f"{self.root}/{name}" for name in self._folders() if has_parquet(self.spark, f"{self.root}/{name}")]
        if not paths:
            return self.spark.createDataFrame([], wanted)
        df = self.spark.read.schema(StructType(stored + folders)).option("basePath", self.root).parquet(*paths)
        return df.where(where).select(*wanted.names)

    def partition_values(self, column: str) -> list[str]:
        """Distinct values of a partition column, from folder names only."""
        values = set()
        for _, _, name in self.batches():
            for child in list_children(self.spark, f"{self.root}/{name}"):
                if child.startswith(column + "="):
                    values.add(child.split("=", 1)[1])
        return sorted(values)

    # -- writing -----------------------------------------------------------
    def _pending_path(self) -> str:
        return f"{self.root}/_pending/{uuid.uuid4().hex}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*_stored_columns(StructType(self.schema.fields + self.provenance.fields), self.partition_cols))

    def stage_write(self, df: DataFrame) -> str:
        """Write rows to a new pending folder and return it (nothing published)."""
        pending = self._pending_path()
        writer = self._conform(df).write.mode("errorifexists")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        self._own.add(pending)
        with unsorted_folders(df.sparkSession):
            writer.parquet(pending)
        return pending

    def stage_write_each(self, df: DataFrame, group: str) -> tuple[str, dict[str, str]]:
        """Write the rows of each value of the text column ``group`` to a folder of its own, nothing published.

        Returns the pending folder that holds them, and each value's folder, which can be published by itself."""
        pending = self._pending_path()
        columns = _stored_columns(StructType(self.schema.fields + self.provenance.fields), (group, *self.partition_cols))
        self._own.add(pending)
        with unsorted_folders(df.sparkSession):
            df.select(*columns).write.mode("errorifexists").partitionBy(group, *self.partition_cols).parquet(pending)
        folders = {name.removeprefix(f"{group}="): f"{pending}/{name}" for name in list_children(self.spark, pending) if name.startswith(f"{group}=")}
        self._own.update(folders.values())
        return pending, folders

    def read_pending(self, pending: str, group: str) -> DataFrame:
        """Rows of :meth:`stage_write_each` that are not published yet, with their ``group``."""
        schema = StructType(self.schema.fields + self.provenance.fields + _string_fields((group, *self.partition_cols)))
        return self.spark.read.schema(schema).parquet(pending)

    def publish_batch(self, pending: str, label: str) -> str:
        if self.before_publish is not None:
            self.before_publish(self.root, label)
        seq = (self.batches()[-1][0] + 1) if self.batches() else 1
        target = f"{self.root}/batch={seq:06d}-{label}"
        rename(self.spark, pending, target)
        return target

    def append(self, df: DataFrame, label: str) -> str:
        return self.publish_batch(self.stage_write(df), label)

    def replace(self, df: DataFrame) -> str:
        """Publish ``df`` as the table's new current version."""
        return self.publish_version(self.stage_write(df))

    def publish_version(self, pending: str) -> str:
        versions = self.versions()
        seq = versions[-1][0] + 1 if versions else 1
        target = f"{self.root}/version={seq:06d}"
        rename(self.spark, pending, target)
        self._own.discard(pending)
        self._own.add(target)
        return target

    def discard(self, pending: str) -> None:
        """Remove a folder that this process has written."""
        if pending not in self._own:
            raise ValueError(f"refusing to remove {pending}: not written by this process")
        fs, path = _fs(self.spark, pending)
        fs.delete(path, True)
        self._own.discard(pending)

    def expire(self) -> int:
        """Remove the versions that a newer one has replaced, and what stopped writes left; return how many.

        Copies that another process wrote stay, and so does the current version.
        Readers that began on a replaced version must be done."""
        old = [f"{self.root}/{name}" for _, name in self.versions()[:-1]]
        old += [f"{self.root}/_pending/{name}" for name in list_children(self.spark, f"{self.root}/_pending")]
        mine = [path for path in old if path in self._own]
        for path in mine:
            self.discard(path)
        return len(mine)


@built_once
def _stored_columns(schema: StructType, partition_cols: tuple[str, ...]) -> list[Column]:
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] + [F.col(c) for c in partition_cols]


def _string_fields(names):
    from pyspark.sql.types import StringType, StructField
    return [StructField(n, StringType(), True) for n in names]
