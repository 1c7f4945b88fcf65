"""Loading landed files into the raw table.

``load_file`` loads one file: it must exist and pass acceptance, its parsed rows are
landed in a scratch copy that is dropped afterwards, and the upsert replaces only the
raw months the file touches, as one commit. ``load_pending`` applies every landed file
not yet loaded, in arrival order, computing all outcomes in one pass and committing the
raw table once; the raw table's load log names every file applied, so a rerun after a stop
continues with the others.
"""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorledger.functions.dates import parse_date
from floorledger.functions.numbers import parse_games, parse_money
from floorledger.operators.checks import RAW_CHECKS
from floorledger.operators.matching import rows_with, rows_without, shared_digests
from floorledger.operators.upsert import (
    final_rows,
    ordered_versions,
    per_file_inserts,
    replaced_and_written,
    running_totals,
    stored_keys_among,
    upsert,
)
from floorledger.plans.warehouse import LOAD_LOG_SCHEMA, Warehouse, raw_month
from floorledger.schema import NATURAL_KEY, RAW_COLUMNS, REQUIRED_COLUMNS
from floorledger.session import new_workspace
from floorledger.sources import feed
from floorledger.sources.tables import feed_files, feed_records, machine_days
from floorledger.sources.versioned import CommitConflict

LOAD_STATS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("csv_rows", "inserted", "updated", "total_in_table")]
)
REPLAY_SCHEMA = T.StructType([T.StructField("load_round", T.IntegerType())] + LOAD_STATS_SCHEMA.fields)


#: How often a load starts over when others keep committing first.
_ATTEMPTS = 5


class RejectedFile(ValueError):
    """A landed file failed acceptance; nothing was written."""


def order_key(arrived_at, file_id) -> list:
    """A landed file's place in the order of loading, as kept in commit metadata."""
    return [str(arrived_at), int(file_id)]


def seed_raw(wh: Warehouse, raw: DataFrame) -> None:
    """Create the raw table from existing raw rows (first use of a warehouse)."""
    if not wh.raw.exists():
        wh.raw.replace(raw.select(*RAW_COLUMNS), {"loaded_through": None})
        wh.raw.commit_meta({**wh.raw.meta(), "rows": wh.raw.read().count()})


def raw_row_count(wh: Warehouse, manifest: dict | None = None) -> int:
    """Rows in the raw table, kept in its commit metadata by every load."""
    rows = (wh.raw.meta() if manifest is None else manifest["meta"]).get("rows")
    return wh.raw.read().count() if rows is None else int(rows)


def _touched_months(rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in rows.select(raw_month().alias("m")).distinct().collect())


def _land_outcomes(wh: Warehouse, outcomes: DataFrame) -> str:
    """Write outcome rows to a folder of their own, named later by the raw commit."""
    path = f"_outcomes/{uuid.uuid4().hex}"
    outcomes.select(*LOAD_LOG_SCHEMA.fieldNames()).write.parquet(f"{wh.raw.root}/{path}")
    return path


def _commit_raw(wh: Warehouse, merged: DataFrame, months, outcome_path: str, base: dict | None, loads: list, rows: int, before_commit=None, failures: dict | None = None) -> None:
    """Replace the touched raw months and record the outcomes, in one commit.

    The outcome rows were written to a data folder of their own first; the raw commit
    names that folder, so outcomes become visible exactly when the rows do. ``base`` is the
    manifest the rows were worked out from and ``loads`` the order keys of the files applied;
    files that came after later ones are listed, so that staging can find their rows.
    """
    meta = dict((base or {}).get("meta") or {})
    through = meta.get("loaded_through")
    late = sorted(load for load in loads if through and load < through)
    meta["late_loads"] = list(meta.get("late_loads") or []) + late
    meta["loaded_through"] = max([*loads, *([through] if through else [])], default=None)
    meta["rows"] = int(rows)
    meta["outcomes"] = list(meta.get("outcomes") or []) + [outcome_path]
    meta.update(failures or {})
    wh.raw.replace_partitions(merged, months, meta, before_commit, base)


def keep_failure_counts(wh: Warehouse) -> None:
    """Count the raw table's check failures once; every load then keeps the counts current."""
    counts = wh.raw.read().agg(*[F.count_if(c.violation()) for c in RAW_CHECKS]).first()
    wh.raw.commit_meta({**wh.raw.meta(), "check_failures": list(counts), "check_changes": []})


def _failures_after(wh: Warehouse, base: dict | None, current: DataFrame, files: DataFrame, sent: DataFrame, overwrite: bool = False) -> dict:
    """New commit metadata on check failures, from the rows that ``files`` replace and write.

    Empty unless the table keeps its counts. One row per file and check is written beside the
    load's outcomes: failing rows removed and added, and the count after that file.
    """
    meta = (base or {}).get("meta") or {}
    if "check_failures" not in meta:
        return {}
    numbers = range(len(RAW_CHECKS))
    figures = {f"c{i}": RAW_CHECKS[i].violation().cast("bigint") for i in numbers}
    rows = replaced_and_written(current, sent, figures, overwrite)
    sums = [F.sum(F.coalesce(f"{side}.c{i}", F.lit(0))).alias(f"{side}_{i}") for i in numbers for side in ("replaced", "written")]
    per_file = files.select("file_id", "arrived_at").join(rows.groupBy("file_id").agg(*sums), "file_id", "left").fillna(0)
    per_file = running_totals(per_file.withColumns({f"net_{i}": F.col(f"written_{i}") - F.col(f"replaced_{i}") for i in numbers}), {f"after_{i}": f"net_{i}" for i in numbers})
    of_check = [
        F.struct(
            F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"), F.col(f"replaced_{i}").alias("removed"),
            F.col(f"written_{i}").alias("added"), (F.lit(meta["check_failures"][i]) + F.col(f"after_{i}")).cast("bigint").alias("failures"),
        )
        for i, c in enumerate(RAW_CHECKS)
    ]
    path = f"_check_changes/{uuid.uuid4().hex}"
    per_file.select("file_id", F.inline(F.array(*of_check))).write.parquet(f"{wh.raw.root}/{path}")
    net = wh.spark.read.parquet(f"{wh.raw.root}/{path}").groupBy("check_name", "column_name").agg(F.sum(F.col("added") - F.col("removed")))
    net = {(r[0], r[1]): r[2] for r in net.collect()}
    after = [n + net.get((c.check_name, c.column_name), 0) for n, c in zip(meta["check_failures"], RAW_CHECKS)]
    return {"check_failures": after, "check_changes": [*meta["check_changes"], path]}


def load_log(wh: Warehouse, paths: list[str] | None = None) -> DataFrame:
    """Outcome of every file load committed to the raw table, or of those in some of its outcome folders."""
    paths = wh.raw.meta().get("outcomes") or [] if paths is None else paths
    if not paths:
        return wh.spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return wh.spark.read.schema(LOAD_LOG_SCHEMA).parquet(*[f"{wh.raw.root}/{p}" for p in paths])


def retrying(load):
    """Run a load again from its reads when another one committed meanwhile."""

    @wraps(load)
    def run(*args, **kwargs):
        for _ in range(_ATTEMPTS - 1):
            try:
                return load(*args, **kwargs)
            except CommitConflict:
                continue
        return load(*args, **kwargs)

    return run


@retrying
def load_file(wh: Warehouse, files: DataFrame, records: DataFrame, file_id: int, load_time=None, before_commit=None) -> dict:
    """Load one landed file; returns csv_rows, inserted, updated and total_in_table.

    Raises ``RejectedFile`` (leaving the raw table unchanged) when the file fails
    acceptance, and ``KeyError`` when no such file exists. ``load_time`` defaults to the
    file's arrival time.
    """
    spark = wh.spark
    one = files.where(F.col("file_id") == F.lit(file_id))
    info = one.select("file_id", "file_name", "arrived_at").first()
    if info is None:
        raise KeyError(f"no landed file {file_id}")
    mine = records.where(F.col("file_id") == F.lit(file_id))
    verdict = feed.acceptance(one, mine).first()
    if not verdict["accepted"]:
        missing = feed.file_headers(one).first()["missing_columns"] if verdict["reason"] == "missing_columns" else []
        raise RejectedFile(f"file {file_id} rejected: {' '.join([verdict['reason'], *missing])}")
    stamp = info["arrived_at"] if load_time is None else load_time
    parsed = feed.parse_feed_records(one, mine).select(*REQUIRED_COLUMNS)
    batch_rows = parsed.withColumns({"ingested_at": F.lit(stamp).cast("timestamp_ntz"), "file_id": F.lit(file_id).cast("bigint")})

    scratch = f"{wh.root}/_scratch/load-{file_id}-{uuid.uuid4().hex}"
    batch_rows.write.parquet(scratch)
    try:
        batch = spark.read.parquet(scratch)
        shape = batch.agg(F.count(F.lit(1)).alias("n"), F.collect_set(raw_month()).alias("months")).first()
        csv_rows, months = int(shape["n"]), sorted(shape["months"])
        base = wh.raw.manifest()
        current = wh.raw.read(parts=months, version=base and base["version"], inner=True)
        inserted = csv_rows - stored_keys_among(current, batch).count()
        before = raw_row_count(wh, base)
        stats = {
            "csv_rows": csv_rows,
            "inserted": inserted,
            "updated": csv_rows - inserted,
            "total_in_table": before + inserted,
        }
        outcome = spark.createDataFrame(
            [(int(file_id), info["file_name"], info["arrived_at"], "loaded", None, csv_rows, inserted, csv_rows - inserted, before + inserted, None)],
            LOAD_LOG_SCHEMA,
        )
        path = _land_outcomes(wh, outcome)
        sent = batch.withColumn("arrived_at", F.col("ingested_at"))
        failures = _failures_after(wh, base, current, one, sent, overwrite=True)
        _commit_raw(wh, upsert(current, batch), months, path, base, [order_key(stamp, file_id)], before + inserted, before_commit, failures)
    finally:
        wh.raw.delete_own_folder(scratch)
    return stats


def pending_files(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Landed files without an outcome in the raw table's load log, whenever they arrived."""
    return files.join(load_log(wh).select("file_id"), "file_id", "left_anti").select(*files.columns)


def _without_stale(finals: DataFrame, current: DataFrame) -> DataFrame:
    """Rows to write, less those whose key already holds a row from a later load; file ids decide between equal times."""
    load = F.struct("ingested_at", "file_id")
    stored = current.select(*NATURAL_KEY, load.alias("stored_at"))
    newer = finals.select(*NATURAL_KEY, load.alias("sent_at")).join(stored, list(NATURAL_KEY)).where("stored_at > sent_at")
    return finals.join(newer.select(*NATURAL_KEY), list(NATURAL_KEY), "left_anti")


def plan_in_order(raw: DataFrame, files: DataFrame, verdicts: DataFrame, parsed: DataFrame, base_rows: int):
    """Outcome per file, and the final rows of every key sent, for files applied in order.

    ``verdicts`` is the acceptance of each file and ``parsed`` the parsed records of the
    accepted files (with file_id and arrived_at). ``raw`` must hold at least the stored
    rows of every key the files send, and ``base_rows`` is the raw row count before the
    first file. Outcomes carry the load-log columns; inserted, updated and
    total_in_table are NULL for rejected files.
    """
    versions = ordered_versions(raw, parsed.select("file_id", "arrived_at", *REQUIRED_COLUMNS))
    counts = per_file_inserts(versions)
    outcomes = feed.file_headers(files).select("file_id", "file_name", "arrived_at", "missing_columns").join(verdicts, "file_id")
    outcomes = outcomes.join(counts.select("file_id", "inserted"), "file_id", "left")
    loaded_ins = F.when(F.col("accepted"), F.coalesce("inserted", F.lit(0))).otherwise(F.lit(0))
    outcomes = running_totals(outcomes.withColumn("__ins", loaded_ins), {"__cum": "__ins"})
    outcomes = outcomes.select(
        "file_id",
        "file_name",
        "arrived_at",
        F.when(F.col("accepted"), "loaded").otherwise("rejected").alias("status"),
        "reason",
        F.col("data_rows").alias("csv_rows"),
        F.when(F.col("accepted"), F.col("__ins")).cast("bigint").alias("inserted"),
        F.when(F.col("accepted"), F.col("data_rows") - F.col("__ins")).cast("bigint").alias("updated"),
        F.when(F.col("accepted"), F.lit(base_rows) + F.col("__cum")).cast("bigint").alias("total_in_table"),
        F.when(F.col("reason") == "missing_columns", F.array_join("missing_columns", ",")).alias("missing_columns"),
    )
    return outcomes, final_rows(versions)


def judge_whole_files(files: DataFrame, records: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """A verdict on each file, and the parsed records of the accepted ones."""
    feed.acceptance(files, records).write.parquet(f"{scratch}/verdicts")
    verdicts = files.sparkSession.read.parquet(f"{scratch}/verdicts")
    accepted = verdicts.where("accepted").select("file_id")
    return verdicts, feed.parse_feed_records(files, records, keep_context=True).join(accepted, "file_id", "left_semi")


@retrying
def load_pending(wh: Warehouse, files: DataFrame, records: DataFrame, before_commit=None, judge=judge_whole_files) -> DataFrame:
    """Apply all landed files not yet applied, in arrival order, as one raw commit.

    A file may turn up after later ones: its rows then give way to rows that a later file
    has stored, so the table ends the same however the files were split into calls.

    ``judge`` tells which files and records to load. Its verdicts and records are computed once and pinned
    in a scratch copy (dropped at the end), so later steps do not parse again, and so are the
    stored rows of the keys sent, the only ones that are compared. Only the raw months that the
    files touch are read and rewritten. Returns the outcome of each file applied in this call.
    """
    spark = wh.spark
    todo = pending_files(wh, files)
    loads = [order_key(*r) for r in todo.select("arrived_at", "file_id").collect()]
    if not loads:
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    todo_records = records.join(todo.select("file_id"), "file_id", "left_semi")
    scratch = f"{wh.root}/_scratch/pending-{uuid.uuid4().hex}"
    try:
        verdicts, parsed = judge(todo, todo_records, scratch)
        parsed.select("file_id", "arrived_at", *REQUIRED_COLUMNS).withColumn("__month", raw_month()).write.parquet(
            f"{scratch}/parsed"
        )
        parsed = spark.read.parquet(f"{scratch}/parsed")
        months = sorted(r[0] for r in parsed.select("__month").distinct().collect())
        manifest = wh.raw.manifest()
        current = wh.raw.read(parts=months, version=manifest and manifest["version"], inner=True)
        base = raw_row_count(wh, manifest)
        digests = shared_digests(current, parsed, NATURAL_KEY, f"{scratch}/digests")
        rows_with(current, digests, NATURAL_KEY).write.parquet(f"{scratch}/stored")
        stored = spark.read.schema(current.schema).parquet(f"{scratch}/stored")
        outcomes, finals = plan_in_order(stored, todo, verdicts, parsed.drop("__month"), base)
        finals = _without_stale(finals, stored)
        kept = stored.join(finals.select(*NATURAL_KEY), list(NATURAL_KEY), "left_anti")
        merged = rows_without(current, digests, NATURAL_KEY).unionByName(kept).unionByName(finals)
        path = _land_outcomes(wh, outcomes)
        added = spark.read.parquet(f"{wh.raw.root}/{path}").agg(F.sum("inserted")).first()[0] or 0
        failures = _failures_after(wh, manifest, stored, todo, parsed)
        _commit_raw(wh, merged, months, path, manifest, loads, base + added, before_commit, failures)
    finally:
        wh.raw.delete_own_folder(scratch)
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(f"{wh.raw.root}/{path}")


# -- jobs over a data folder -------------------------------------------------------------

OUTCOME_COLUMNS = ("file_id", "status", "reason", "csv_rows", "inserted", "updated", "total_in_table")


def warehouse_from_folder(spark: SparkSession, folder: str, label: str, raw_namespace: str = "raw") -> Warehouse:
    """A new warehouse whose raw table starts as the folder's ``machine_days``."""
    wh = Warehouse(spark, new_workspace(spark, label), raw_namespace)
    seed_raw(wh, machine_days(spark, folder))
    return wh


def first_accepted_file(files: DataFrame, records: DataFrame) -> int:
    """The earliest landed file (by arrival, then id) that passes acceptance."""
    ok = feed.acceptance(files, records).where("accepted").select("file_id")
    row = files.join(ok, "file_id", "left_semi").orderBy("arrived_at", "file_id").select("file_id").first()
    if row is None:
        raise LookupError("no landed file passes acceptance")
    return int(row[0])


def load_feed_file(spark: SparkSession, folder: str, file_id: int | None = None, raw_namespace: str = "raw") -> DataFrame:
    """Load one landed file (by default the first acceptable one) and report load counts."""
    wh = warehouse_from_folder(spark, folder, "load_feed_file", raw_namespace)
    files, records = feed_files(spark, folder), feed_records(spark, folder)
    fid = first_accepted_file(files, records) if file_id is None else file_id
    stats = load_file(wh, files, records, fid)
    return spark.createDataFrame([stats], LOAD_STATS_SCHEMA)


def load_feed_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed file in arrival order and report each file's outcome."""
    wh = warehouse_from_folder(spark, folder, "load_feed_sequence")
    return load_pending(wh, feed_files(spark, folder), feed_records(spark, folder)).select(*OUTCOME_COLUMNS)


def raw_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after every landed file has been applied in arrival order."""
    wh = warehouse_from_folder(spark, folder, "raw_after_feed")
    load_pending(wh, feed_files(spark, folder), feed_records(spark, folder))
    return wh.raw.read()


def replay_feed_file(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Load one file twice; the second load, a second later, only refreshes load times."""
    wh = warehouse_from_folder(spark, folder, "replay_feed_file")
    files, records = feed_files(spark, folder), feed_records(spark, folder)
    fid = first_accepted_file(files, records) if file_id is None else file_id
    arrived = files.where(F.col("file_id") == fid).select("arrived_at").first()[0]
    first = load_file(wh, files, records, fid, arrived)
    second = load_file(wh, files, records, fid, arrived + timedelta(seconds=1))
    rows = [{"load_round": 1, **first}, {"load_round": 2, **second}]
    return spark.createDataFrame(rows, REPLAY_SCHEMA)


class _Stop(RuntimeError):
    """Raised to simulate a process stop at a chosen point of a write."""


def _stop():
    raise _Stop("simulated stop before commit")


def restart_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load files, stop inside a raw write, restart, and return the final raw table.

    The files landed in the first half of the arrival span are applied and committed;
    the rest are then applied with a stop after their rows are written but before the
    commit. A restart finds that unfinished write (a data folder no commit names),
    leaves it unused, and applies every file after the last committed one.
    """
    wh = warehouse_from_folder(spark, folder, "restart_interrupted_load")
    files, records = feed_files(spark, folder), feed_records(spark, folder)
    span = files.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    middle = span["lo"] + (span["hi"] - span["lo"]) / 2
    load_pending(wh, files.where(F.col("arrived_at") <= F.lit(middle)), records)
    try:
        load_pending(wh, files, records, before_commit=_stop)
    except _Stop:
        pass
    resume_loading(wh, files, records)
    return wh.raw.read()


def resume_loading(wh: Warehouse, files: DataFrame, records: DataFrame) -> dict:
    """Restart after a stop: report unfinished raw writes, then apply pending files."""
    unfinished = wh.raw.unfinished_writes()
    through = wh.raw.meta().get("loaded_through")
    load_pending(wh, files, records)
    return {"unfinished_writes": unfinished, "resumed_after": through}


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values before and after, for every key an accepted file overwrote.

    Versions of each key are the stored raw row (if any) followed by the records of
    accepted files in arrival order; each record's previous version is its ``lag`` in a
    window over the key. Only raw rows of keys that the files send join in, through a
    semi join whose build side is the small set of sent keys.
    """
    files, records = feed_files(spark, folder), feed_records(spark, folder)
    raw = machine_days(spark, folder)
    accepted = feed.acceptance(files, records).where("accepted").select("file_id")
    parsed = feed.parse_feed_records(files, records, keep_context=True).join(accepted, "file_id", "left_semi")
    sent = parsed.select("file_id", "arrived_at", *REQUIRED_COLUMNS)
    stored = raw.join(sent.select(*NATURAL_KEY).distinct(), list(NATURAL_KEY), "left_semi").select(
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"), *REQUIRED_COLUMNS
    )
    values = ("manufacturer", "turnover_sum", "gmp_sum", "games_played_sum")
    w = Window.partitionBy(*NATURAL_KEY).orderBy(F.col("arrived_at").asc_nulls_first(), F.col("file_id").asc_nulls_first())
    versions = sent.unionByName(stored).withColumn("__n", F.row_number().over(w))
    for v in values:
        versions = versions.withColumn(f"old_{v}", F.lag(v).over(w))
    changed = F.lit(False)
    for v in values:
        changed = changed | ~F.col(v).eqNullSafe(F.col(f"old_{v}"))
    out = versions.where(F.col("file_id").isNotNull() & (F.col("__n") > 1))
    return out.select(
        "file_id",
        *NATURAL_KEY,
        *[c for v in values for c in (F.col(f"old_{v}"), F.col(v).alias(f"new_{v}"))],
        changed.alias("changed"),
    )


def restatements_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and business day: rows added and replaced, and how the day's sums changed."""
    files, records = feed_files(spark, folder), feed_records(spark, folder)
    accepted = feed.acceptance(files, records).where("accepted").select("file_id")
    sent = feed.parse_feed_records(files, records, keep_context=True).join(accepted, "file_id", "left_semi")
    figures = {
        "turnover": F.coalesce(parse_money(F.col("turnover_sum")), F.lit(0)).cast("decimal(38,6)"),
        "revenue": F.coalesce(parse_money(F.col("gmp_sum")), F.lit(0)).cast("decimal(38,6)"),
        "games": F.coalesce(parse_games(F.col("games_played_sum")), F.lit(0).cast("bigint")),
    }
    rows = replaced_and_written(machine_days(spark, folder), sent, figures).withColumn("bus_date", parse_date(F.col("bus_date")))
    changes = [F.sum(F.col(f"written.{n}") - F.coalesce(f"replaced.{n}", F.lit(0))).cast("bigint" if n == "games" else "decimal(38,6)").alias(f"{n}_change") for n in figures]
    return rows.where("bus_date is not null").groupBy("file_id", "bus_date").agg(
        F.count_if(F.col("replaced").isNull()).alias("new_rows"), F.count("replaced").alias("replaced_rows"), *changes
    )


def raw_checks_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's check failures after each landed file, kept current from the rows it changed."""
    wh = warehouse_from_folder(spark, folder, "raw_checks_incremental")
    keep_failure_counts(wh)
    load_pending(wh, feed_files(spark, folder), feed_records(spark, folder))
    return check_history(wh)


def check_history(wh: Warehouse) -> DataFrame:
    """Failures of each raw check after each file loaded since the counts are kept."""
    schema = "file_id bigint, check_name string, column_name string, removed bigint, added bigint, failures bigint"
    paths = [f"{wh.raw.root}/{p}" for p in wh.raw.meta().get("check_changes") or []]
    history = wh.spark.read.schema(schema).parquet(*paths) if paths else wh.spark.createDataFrame([], schema)
    return history.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("ERROR"))
