"""Versioned tables on plain files.

A table is a folder.  Every write goes to a new version folder ``<table>/data/<version>``; only
after that write has succeeded is a small commit marker published under ``<table>/_commits``
(written under a hidden name, then renamed into place).
Readers take the greatest committed version, so they see the old table or the new one, never a
mix, and a job never overwrites its own input.  An uncommitted version (a crashed write) is never
read.  Versions are ``<sequence>-<random>``: the sequence is one more than the latest committed
one, so a later commit sorts later; one writer per table is assumed.

Read errors are not swallowed: reading a table with no committed version raises unless the
caller names a seed DataFrame to start from.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingTableError(RuntimeError):
    """The table has no committed version."""


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", schema=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.schema = schema
        self._known: list[dict] | None = None

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def commits(self, refresh: bool = False) -> list[dict]:
        """Committed versions, oldest first (a listing of small marker files).

        The list is read once per object and extended by this object's own commits; pass
        ``refresh`` to see commits made elsewhere since.
        """
        if self._known is None or refresh:
            fs, folder = self._fs(self._commits)
            known = []
            if fs.exists(folder):
                for status in fs.listStatus(folder):
                    name = status.getPath().getName()
                    if name.endswith(".json") and not name.startswith("."):
                        known.append(self._read_marker(fs, status.getPath()))
            self._known = sorted(known, key=lambda r: r["version"])
        return list(self._known)

    def _read_marker(self, fs, path) -> dict:
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(path)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _publish(self, record: dict) -> None:
        """Write the commit marker under a hidden name, then rename it into place."""
        fs, final = self._fs(f"{self._commits}/{record['version']}.json")
        _, hidden = self._fs(f"{self._commits}/.{record['version']}.tmp")
        stream = fs.create(hidden, False)
        try:
            stream.write(json.dumps(record).encode("utf-8"))
        finally:
            stream.close()
        if not fs.rename(hidden, final):
            raise OSError(f"could not publish version {record['version']} of {self.path}")

    def latest_version(self) -> str | None:
        commits = self.commits()
        return commits[-1]["version"] if commits else None

    def version_path(self, version: str) -> str:
        return f"{self.path}/data/{version}"

    def read(self, version: str | None = None, seed: DataFrame | None = None) -> DataFrame:
        """The given or latest committed version; ``seed`` when none is committed yet."""
        version = version or self.latest_version()
        if version is None:
            if seed is not None:
                return seed
            raise MissingTableError(f"no committed version in {self.path}")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        if self.fmt == "csv":
            return reader.option("header", "true").csv(self.version_path(version))
        return reader.format(self.fmt).load(self.version_path(version))

    def write(self, df: DataFrame, note: str | None = None, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version and commit it; returns the version id."""
        commits = self.commits()
        sequence = int(commits[-1]["version"].split("-")[0]) + 1 if commits else 1
        version = f"{sequence:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.fmt == "csv":
            writer.option("header", "true").csv(self.version_path(version))
        else:
            writer.format(self.fmt).save(self.version_path(version))
        record = {"version": version, "note": note}
        self._publish(record)
        self._known = commits + [record]
        return version


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole records by key; records of other keys stay as they are."""
    keys = list(keys)
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def replace_groups(current: DataFrame, updates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Replace every group (e.g. a tenant) present in ``updates`` as a whole."""
    return upsert(current, updates, group_keys)


class ChangeTable(VersionedTable):
    """A keyed table whose versions store only the records that changed.

    A commit marker lists the version folders that make up the table; readers take each key's newest
    record from them.  A write costs the records it changes.  After ``most`` such versions the next
    write stores all records once, which bounds the folders a reader opens.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], most: int = 24):
        super().__init__(spark, path)
        self.keys, self.most = list(keys), most

    def _parts(self, version: str | None = None) -> list[str]:
        commits = [c for c in self.commits() if version in (None, c["version"])]
        return commits[-1]["parts"] if commits else []

    def read(self, version: str | None = None, seed: DataFrame | None = None,
             only: DataFrame | None = None) -> DataFrame:
        """The records of a version; with ``only``, just those whose keys (some or all) it holds."""
        parts = self._parts(version)
        if not parts:
            rows = super().read(version, seed)
            return rows if only is None else rows.join(only, only.columns, "left_semi").select(*rows.columns)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        rows = reader.parquet(*map(self.version_path, parts))
        self.schema = rows.schema  # saves a look into the files at the next read
        columns = rows.columns
        if len(parts) > 1:
            rows = rows.withColumn("_version", F.regexp_extract("_metadata.file_path", r"/data/([^/]+)/", 1))
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        if len(parts) > 1:
            record = F.struct(*[c for c in columns if c not in self.keys])
            rows = rows.groupBy(*self.keys).agg(F.max_by(record, "_version").alias("_record")).select(*self.keys, "_record.*")
        return rows.select(*columns)

    def write(self, changes: DataFrame, note: str | None = None) -> str:
        """Store new and changed records, one for each key, and commit."""
        if len(parts := self._parts()) > self.most:
            changes, parts = upsert(self.read(), changes, self.keys), []
        return self._commit(changes, parts, note)

    def _commit(self, rows: DataFrame, parts: list[str], note: str | None) -> str:
        """Store ``rows`` as a version that follows ``parts``."""
        commits = self.commits()
        sequence = int(commits[-1]["version"].split("-")[0]) + 1 if commits else 1
        version = f"{sequence:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(self.version_path(version))
        record = {"version": version, "note": note, "parts": [*parts, version]}
        self._publish(record)
        self._known = commits + [record]
        return version


class PartitionedTable(VersionedTable):
    """A versioned table whose versions share the partitions they do not change.

    Each commit marker carries a manifest from partition value to the version folder holding
    that partition's rows.  A write stores only the partitions it replaces; the others keep
    pointing at earlier folders, so a micro-batch costs the partitions it touches, not the
    table.  Dropping partitions (retention) only edits the manifest: no data is rewritten and
    no file is deleted.  Partition values are compared as text.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.partition_column = partition_column

    def manifest(self) -> dict[str, str] | None:
        commits = self.commits()
        return dict(commits[-1].get("parts") or {}) if commits else None

    def partitions(self) -> list[str]:
        return sorted(self.manifest() or {})

    def read(self, version: str | None = None, seed: DataFrame | None = None) -> DataFrame:
        manifest = self.manifest() if version is None else next(
            c.get("parts") or {} for c in self.commits() if c["version"] == version)
        if manifest is None:
            if seed is not None:
                return seed
            raise MissingTableError(f"no committed version in {self.path}")
        folders = sorted(set(manifest.values()))
        if not folders:
            if seed is not None:
                return seed.limit(0)
            raise MissingTableError(f"{self.path} has no partitions")
        rows = self.spark.read.parquet(*[self.version_path(f) for f in folders])
        owner = F.regexp_extract(F.col("_metadata.file_path"), r"/data/([^/]+)/", 1)
        keep = self.spark.createDataFrame(sorted(manifest.items()), "_part string, _owner string")
        tagged = rows.withColumn("_part", F.col(self.partition_column).cast("string")).withColumn("_owner", owner)
        # The manifest has one row per partition, so it is small enough to broadcast.
        return tagged.join(F.broadcast(keep), ["_part", "_owner"], "left_semi").drop("_part", "_owner")

    def write(self, df: DataFrame, note: str | None = None, drop: Sequence[str] = ()) -> str:
        """Replace the partitions present in ``df`` whole, drop the ``drop`` partitions, commit."""
        commits = self.commits()
        manifest = self.manifest() or {}
        sequence = int(commits[-1]["version"].split("-")[0]) + 1 if commits else 1
        version = f"{sequence:010d}-{uuid.uuid4().hex[:8]}"
        # Write first, then list the partitions from the written files (one column, no recompute).
        df.write.mode("errorifexists").parquet(self.version_path(version))
        written = self.spark.read.parquet(self.version_path(version)).select(
            F.col(self.partition_column).cast("string")).distinct()
        manifest.update({r[0]: version for r in written.collect()})
        for part in drop:
            manifest.pop(part, None)
        record = {"version": version, "note": note, "parts": manifest}
        self._publish(record)
        self._known = commits + [record]
        return version
