"""Parquet tables replaced all-or-nothing, by whole table or by partition.

Plain Parquet cannot replace data atomically, and overwriting a path that the same job
reads destroys its input. A table here is therefore a folder of immutable data folders
plus a small commit log:

    <root>/data/<write-id>/part=<value>/...parquet   written once, never modified
    <root>/_log/<version>.json                     which data folder serves each partition

A write lands its rows in a fresh data folder first. Only when that Spark job has
committed does the writer add the next log entry, written under a temporary name and
renamed into place. Readers use the newest entry, so a stop at any point leaves the
table at its previous or its new version, never in between, and an unfinished write
is simply a data folder no log entry names. Earlier versions stay readable.

Partitions are named by a value derived from the rows (a month for the raw and staging
layers), so a write that touches a few months rewrites only those and carries the
others forward by reference.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

PART = "part"
WHOLE = "all"
#: Partitions that a task writes side by side; only a task with more of them sorts its rows.
_OPEN_PARTITIONS = "64"


class CommitConflict(RuntimeError):
    """Another writer committed since the table was read; read again and retry."""


@contextmanager
def _unsorted_writes(spark: SparkSession):
    """Let tasks keep a file open for each partition instead of sorting their rows by partition."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, _OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class _Fs:
    """Minimal access to the Hadoop file system of a path (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, p: str) -> bool:
        return self.fs.exists(self._path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._path(p))]

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self._path(p))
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

    def write_text_atomic(self, p: str, text: str) -> None:
        """Write under a hidden temporary name, then rename; fails if ``p`` exists."""
        parent = p.rsplit("/", 1)[0]
        tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
        out = self.fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self.exists(p) or not self.fs.rename(self._path(tmp), self._path(p)):
            raise CommitConflict(f"{p} already exists")


class VersionedTable:
    """A Parquet table with an atomic commit log; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part_of: Column | None = None, inner: tuple[T.StructField, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.stored = T.StructType([*schema.fields, *inner])
        self.part_of = part_of
        self._fs = _Fs(spark, self.root)

    # -- commit log ---------------------------------------------------------------------
    def _log_dir(self) -> str:
        return f"{self.root}/_log"

    def versions(self) -> list[int]:
        names = self._fs.list_names(self._log_dir())
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith("."))

    def manifest(self, version: int | None = None) -> dict | None:
        versions = self.versions()
        if not versions:
            return None
        v = versions[-1] if version is None else version
        return json.loads(self._fs.read_text(f"{self._log_dir()}/{v:012d}.json"))

    def exists(self) -> bool:
        return bool(self.versions())

    def meta(self) -> dict:
        m = self.manifest()
        return {} if m is None else m.get("meta", {})

    # -- reading ------------------------------------------------------------------------
    def read(self, parts=None, version: int | None = None, inner: bool = False) -> DataFrame:
        """Rows of the current (or given) version, optionally only some partitions.

        ``inner`` adds the columns that the table keeps for its own upkeep.
        """
        schema = self.stored if inner else self.schema
        m = self.manifest(version)
        paths = [] if m is None else [p for k, p in sorted(m["parts"].items()) if parts is None or k in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in paths])

    def partitions(self) -> list[str]:
        m = self.manifest()
        return [] if m is None else sorted(m["parts"])

    # -- writing ------------------------------------------------------------------------
    def _land(self, df: DataFrame) -> dict[str, str]:
        """Write rows to a fresh data folder; return {partition value: relative path}."""
        from pyspark.sql import functions as F

        write_id = uuid.uuid4().hex
        rel = f"data/{write_id}"
        part = self.part_of if self.part_of is not None else F.lit(WHOLE)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.stored.fields[len(self.schema) :] if f.name not in df.columns]
        rows = df.select(*[c for c in self.stored.names if c in df.columns], *missing).withColumn(PART, part)
        # Rows are written where they are: moving them to their partition first would cost more than all else.
        with _unsorted_writes(df.sparkSession):
            rows.write.partitionBy(PART).parquet(f"{self.root}/{rel}")
        written = {}
        for name in self._fs.list_names(f"{self.root}/{rel}"):
            if name.startswith(f"{PART}="):
                written[name[len(PART) + 1 :]] = f"{rel}/{name}"
        return written

    def _commit(self, parts: dict[str, str], meta: dict | None, base: dict | None) -> int:
        version = (base["version"] + 1) if base else 0
        entry = {"version": version, "parts": parts, "meta": meta or {}}
        self._fs.write_text_atomic(f"{self._log_dir()}/{version:012d}.json", json.dumps(entry, sort_keys=True))
        return version

    def replace(self, df: DataFrame, meta: dict | None = None, before_commit=None) -> int:
        """Replace the whole table with ``df``.

        ``before_commit`` runs after the rows are landed and before the commit; tests use
        it to simulate a stop between the two.
        """
        base = self.manifest()
        landed = self._land(df)
        if before_commit is not None:
            before_commit()
        return self._commit(landed, meta, base)

    def replace_partitions(self, df: DataFrame, touched, meta: dict | None = None, before_commit=None, base: dict | None = None) -> int:
        """Replace the partitions in ``touched`` with the rows of ``df``; keep the rest.

        ``df`` must hold the complete new content of every touched partition. A touched
        partition for which ``df`` has no rows ends up empty. ``base`` is the manifest
        that ``df`` was worked out from (default: the current one); the commit raises
        ``CommitConflict`` if the table has moved on since.
        """
        base = self.manifest() if base is None else base
        landed = self._land(df)
        if before_commit is not None:
            before_commit()
        parts = dict(base["parts"]) if base else {}
        for key in touched:
            parts.pop(key, None)
        parts.update(landed)
        return self._commit(parts, meta, base)

    def follow(self, source: VersionedTable, build) -> list[str]:
        """Rebuild the partitions whose source partitions changed since the last call.

        ``build`` makes this table's rows from the source's rows; both tables must be
        partitioned alike. Returns the partitions rebuilt. The commit records what was read,
        so a stop at any point, or a change to old partitions, is made up for by the next call.
        """
        base, seen = self.manifest(), source.manifest()
        now = seen["parts"] if seen else {}
        before = ((base or {}).get("meta") or {}).get("built_from") or dict.fromkeys(base["parts"] if base else [])
        changed = sorted(k for k in {*now, *before} if k not in now or now[k] != before.get(k))
        if changed:
            rows = build(source.read(parts=changed, version=seen and seen["version"]))
            self.replace_partitions(rows, changed, {"built_from": now}, base=base)
        return changed

    def append(self, df: DataFrame, meta: dict | None = None) -> int:
        """Add rows as a new partition of an unpartitioned log table."""
        base = self.manifest()
        parts = dict(base["parts"]) if base else {}
        landed = self._land(df)
        for value, path in landed.items():
            parts[f"{value}-{path.split('/')[1]}"] = path
        return self._commit(parts, meta if meta is not None else (base or {}).get("meta"), base)

    def delete_own_folder(self, path: str) -> None:
        """Remove a scratch folder that the caller created earlier in the same run."""
        self._fs.fs.delete(self._fs._path(path), True)

    def commit_meta(self, meta: dict) -> int:
        """Record new metadata without changing any data."""
        base = self.manifest()
        return self._commit(dict(base["parts"]) if base else {}, meta, base)

    def unfinished_writes(self) -> list[str]:
        """Data folders that no log entry names: writes stopped before their commit."""
        named = set()
        for v in self.versions():
            named.update(p.split("/")[1] for p in self.manifest(v)["parts"].values())
        return [n for n in self._fs.list_names(f"{self.root}/data") if n not in named and not n.startswith(".")]
