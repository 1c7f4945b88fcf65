"""The gated flow for a whole backlog of landed files at once.

``gated.gated_run`` takes one file through loading, checks, staging and marts. Here the outcome of each
step is worked out for all files together, and every table is written once, so that the number of Spark
jobs doesn't depend on the number of files.

A row that a file sends stands in raw until the next file sends its key. What each file adds to and takes
from the failures of a check therefore adds up to the failures after any file. Files after which raw is
clean and every text parses update staging. A row is staged by the first update that still finds it in
raw, and stands in staging until a later update brings a row with its typed key, so the failures of
staging add up in the same way. Updates that leave staging clean rebuild the marts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.functions.numbers import parse_games, parse_money
from floorledger.operators.checks import RAW_CHECKS, STAGING_CHECKS
from floorledger.operators.matching import rows_with, shared_digests
from floorledger.operators.staging import is_unparsable, merge_delta, to_staging
from floorledger.operators.upsert import load_order, replaced_and_written, running_totals
from floorledger.plans.load import judge_whole_files, load_pending, order_key, pending_files, seed_raw
from floorledger.plans.stage import build_marts, stage_full_refresh, unstaged_rows
from floorledger.plans.warehouse import Warehouse, raw_month, staging_month
from floorledger.schema import NATURAL_KEY, REQUIRED_COLUMNS, STAGING_COLUMNS
from floorledger.session import new_workspace
from floorledger.sources.tables import feed_files, feed_records, machine_days

_KEY = list(NATURAL_KEY)


def _raw_flags() -> dict[str, Column]:
    return {f"raw_{i}": c.violation() for i, c in enumerate(RAW_CHECKS)} | {"unparsable": is_unparsable()}


def _staging_flags() -> dict[str, Column]:
    return {f"staging_{i}": c.violation() for i, c in enumerate(STAGING_CHECKS)}


def is_blocking() -> Column:
    """Whether a raw row stops the flow: a check of raw or staging ends in ERROR over it, or it doesn't parse."""
    below_zero = [F.coalesce(typed < 0, F.lit(False)) for typed in (parse_money(F.col("turnover_sum")), parse_games(F.col("games_played_sum")))]
    return F.greatest(*[c.violation() for c in RAW_CHECKS], is_unparsable(), *below_zero)


def _land(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbers(flags: dict[str, Column]) -> dict[str, Column]:
    return {name: flag.cast("bigint") for name, flag in flags.items()}


def _counts_after(flow: DataFrame, changes: DataFrame, key: str, table: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Add how many rows of a table have each flag after each file.

    ``changes`` holds by how much the counts change, ``table`` the rows before the first file.
    """
    before = table.agg(*[F.count_if(flag) for flag in flags.values()]).first()
    totals = running_totals(flow.join(changes, key, "left").fillna(0, list(flags)), {f"{name}_after": name for name in flags})
    return totals.select(*flow.columns, *[(F.col(f"{name}_after") + n).alias(name) for name, n in zip(flags, before)])


def _raw_outcomes(wh: Warehouse, verdicts: DataFrame, sent: DataFrame, scratch: str) -> DataFrame:
    """Per file: failing raw checks, whether some text doesn't parse, and the number of staging updates so far."""
    flags = _raw_flags()
    months = [r[0] for r in sent.select(raw_month()).distinct().collect()]
    stored = wh.raw.read(parts=months)
    stored = rows_with(stored, shared_digests(stored, sent, NATURAL_KEY, scratch), NATURAL_KEY)
    rows = replaced_and_written(stored, sent, _numbers(flags))
    changes = rows.groupBy("file_id").agg(*[F.sum(F.col(f"written.{f}") - F.coalesce(f"replaced.{f}", F.lit(0))).alias(f) for f in flags])
    flow = _counts_after(verdicts, changes, "file_id", wh.raw.read(), flags)
    errors = sum((F.col(f"raw_{i}") > 0).cast("int") for i in range(len(RAW_CHECKS)))
    flow = flow.select(*verdicts.columns, errors.alias("raw_errors"), (F.col("unparsable") > 0).alias("unparsable"))
    updates = F.col("accepted") & (F.col("raw_errors") == 0) & ~F.col("unparsable")
    return running_totals(flow.withColumn("updates", updates.cast("int")), {"update": "updates"})


def _staged_rows(flow: DataFrame, sent: DataFrame) -> DataFrame:
    """The typed rows that some update brings to staging, with the number of that update."""
    first = flow.select("file_id", (F.col("update") - F.col("updates") + 1).alias("update"))
    by_key = Window.partitionBy(*_KEY).orderBy(load_order())
    rows = sent.join(first, "file_id").withColumn("next_update", F.lead("update").over(by_key))
    last = flow.agg(F.max("update")).first()[0] or 0
    rows = rows.where((F.col("update") <= last) & (F.col("next_update").isNull() | (F.col("next_update") > F.col("update"))))
    return to_staging(rows.withColumn("ingested_at", F.col("arrived_at")), strict=False, beside=(F.col("update"),))


def _staging_outcomes(wh: Warehouse, flow: DataFrame, staged: DataFrame, scratch: str) -> DataFrame:
    """Per file that updates staging: the failing and the warning staging checks."""
    flags = _staging_flags()
    months = [r[0] for r in staged.select(staging_month()).distinct().collect()]
    sums = [F.sum(flag).alias(name) for name, flag in _numbers(flags).items()]
    stored = wh.staging.read(parts=months)
    stored = rows_with(stored, shared_digests(stored, staged, NATURAL_KEY, scratch), NATURAL_KEY)
    stored = stored.join(staged.select(*_KEY).distinct(), _KEY, "left_semi").withColumn("update", F.lit(0).cast("long"))
    versions = stored.unionByName(staged, allowMissingColumns=True).groupBy(*_KEY, "update").agg(*sums)
    in_order = Window.partitionBy(*_KEY).orderBy("update")
    net = [(F.col(f) - F.coalesce(F.lag(f).over(in_order), F.lit(0))).alias(f) for f in flags]
    changes = versions.select("update", *net).where("update > 0").groupBy("update").agg(*[F.sum(f).alias(f) for f in flags])
    counts = _counts_after(flow.where("updates = 1"), changes, "update", wh.staging.read(), flags)
    by_severity = {severity: [F.col(f"staging_{i}") > 0 for i, c in enumerate(STAGING_CHECKS) if c.severity == severity] for severity in ("error", "warn")}
    return counts.select("file_id", *[sum(f.cast("int") for f in failing).alias(f"staging_{severity}s") for severity, failing in by_severity.items()])


def _steps(flow: DataFrame) -> DataFrame:
    """One row per file and step. Marts have one row a key and no NULL in it, as staging has none, so their checks pass."""
    none, zero = F.lit(None).cast("int"), F.lit(0)
    loaded, clean, staged = F.col("accepted"), F.col("raw_errors") == 0, F.col("updates") == 1
    built = staged & (F.col("staging_errors") == 0)
    checked = F.when(F.col("staging_errors") > 0, "ERROR").when(F.col("staging_warns") > 0, "WARN").otherwise("PASS")
    steps = [
        ("load", F.lit(True), F.when(loaded, "OK").otherwise("ERROR"), none, none),
        ("raw_checks", loaded, F.when(clean, "PASS").otherwise("ERROR"), F.col("raw_errors"), zero),
        ("staging", loaded & clean, F.when(staged, "OK").otherwise("ERROR"), none, none),
        ("staging_checks", staged, checked, F.col("staging_errors"), F.col("staging_warns")),
        ("marts", built, F.lit("OK"), none, none),
        ("mart_checks", built, F.lit("PASS"), zero, zero),
    ]
    rows = [
        F.struct(
            F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.when(runs, status).otherwise("SKIPPED").alias("status"),
            F.when(runs, errors).alias("errors"), F.when(runs, warnings).alias("warnings"),
        )
        for i, (step, runs, status, errors, warnings) in enumerate(steps, 1)
    ]
    return flow.select("file_id", F.inline(F.array(*rows)))


def _as_of(staged: DataFrame, update: int) -> DataFrame:
    """Of the rows brought to staging, those that stand there after an update."""
    known = staged.where(F.col("update") <= update).withColumn("latest", F.max("update").over(Window.partitionBy(*_KEY)))
    return known.where("update = latest").select(*STAGING_COLUMNS)


def run_backlog(wh: Warehouse, files: DataFrame, records: DataFrame) -> DataFrame:
    """Run the gated flow for all files not yet loaded; returns one row per file and step.

    Rows and tables are those that ``gated.gated_run`` gives and leaves, called for each file in order of
    arrival. Staging must be up to date with raw, and the files must be later than all loaded ones;
    otherwise a ``ValueError`` is raised and nothing is changed.
    """
    spark = wh.spark
    todo = pending_files(wh, files)
    through = wh.raw.meta().get("loaded_through")
    arrivals = sorted(order_key(*r) for r in todo.select("arrived_at", "file_id").collect())
    if not unstaged_rows(wh).isEmpty() or (arrivals and through and arrivals[0] < through):
        raise ValueError("raw holds rows that are not staged, or some files are older than loaded ones: run these first")
    scratch = f"{wh.root}/_scratch/backlog-{uuid.uuid4().hex}"
    try:
        verdicts, parsed = judge_whole_files(todo, records.join(todo.select("file_id"), "file_id", "left_semi"), scratch)
        sent = _land(parsed.select("file_id", "arrived_at", *REQUIRED_COLUMNS), f"{scratch}/sent")
        flow = _land(_raw_outcomes(wh, todo.select("file_id", "arrived_at").join(verdicts.select("file_id", "accepted"), "file_id"), sent, f"{scratch}/sent_keys"), f"{scratch}/flow")
        staged = _land(_staged_rows(flow, sent), f"{scratch}/staged")
        flow = _land(flow.join(_staging_outcomes(wh, flow, staged, f"{scratch}/staged_keys"), "file_id", "left"), f"{scratch}/outcomes")
        wh.gate_log.append(_steps(flow))

        clean = F.when(F.col("staging_errors") == 0, F.col("update"))
        last, rebuilt, staged_through = flow.where("updates = 1").agg(F.max("update"), F.max(clean), F.max(load_order())).first()
        load_pending(wh, todo, records, judge=lambda *_: (verdicts, sent))
        if last:
            before = wh.staging.read()
            months = [r[0] for r in staged.select(staging_month()).distinct().collect()]
            merged = merge_delta(wh.staging.read(parts=months), _as_of(staged, last), f"{scratch}/last")
            wh.staging.replace_partitions(merged, months, {**wh.staging.meta(), "staged_through": order_key(*staged_through)})
            if rebuilt:
                build_marts(wh, wh.staging.read() if rebuilt == last else merge_delta(before, _as_of(staged, rebuilt), f"{scratch}/rebuilt"))
    finally:
        wh.raw.delete_own_folder(scratch)
    return wh.gate_log.read().join(todo.select("file_id"), "file_id", "left_semi")


def start_without_blocking_rows(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A warehouse built from the folder's machine_days, less the rows that stop the flow, which are set aside."""
    wh = Warehouse(spark, new_workspace(spark, label))
    days = machine_days(spark, folder)
    wh.blocking.replace(days.where(is_blocking()))
    seed_raw(wh, days.where(~is_blocking()))
    stage_full_refresh(wh)
    build_marts(wh)
    return wh


def gated_run_sequence_batched(spark: SparkSession, folder: str) -> DataFrame:
    """The gated flow's status per landed file and step, worked out for all files together."""
    wh = start_without_blocking_rows(spark, folder, "gated_run_sequence_batched")
    return run_backlog(wh, feed_files(spark, folder), feed_records(spark, folder))
