"""Marts kept current from what loads change, with a record of every mart row that a load touched.

For each mart row the warehouse keeps its sums, how many values went into each, and its number of raw
rows. A load takes the rows it replaced from these totals and adds those it wrote. Distinct counts can
shrink too: rows are also counted per venue and day, and a day stops being active when its last row goes.

Totals remember the version of the raw table they were made from. Files loaded since then are found in
the load log, so an update that stopped is made up for by the next one. Raw rows with a date or number
that doesn't parse count in no mart until a load corrects them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.operators.matching import rows_with, shared_digests
from floorledger.operators.staging import is_unparsable, to_staging
from floorledger.operators.upsert import load_order
from floorledger.plans.load import load_log, load_pending, warehouse_from_folder
from floorledger.plans.warehouse import MART_SCHEMAS, Warehouse, raw_month
from floorledger.schema import NATURAL_KEY, REQUIRED_COLUMNS
from floorledger.sources import feed
from floorledger.sources.tables import feed_files, feed_records

_GROUPS = ("venue_code", "egm_description", "manufacturer", "bus_date")
_MEASURES = {"turnover": "turnover_sum", "revenue": "gmp_sum", "games": "games_played_sum"}
_TOTALS = ("n_rows", *_MEASURES, *[f"{m}_count" for m in _MEASURES], "active")
_DAYS = "venue_days"
_KINDS = {"venue_turnover": ("venue_code",), "egm_revenue_by_venue": _GROUPS[:3], "daily_summary": ("bus_date",), _DAYS: ("venue_code", "bus_date")}
#: Values of each mart by the names of its columns.
_COLUMNS = {
    "venue_turnover": {"total_turnover": "turnover", "total_games_played": "games", "days_active": "active"},
    "egm_revenue_by_venue": {"total_revenue": "revenue", "total_turnover": "turnover", "total_games_played": "games"},
    "daily_summary": {"daily_turnover": "turnover", "daily_revenue": "revenue", "daily_games_played": "games", "venues_reporting": "active"},
}


def _same_group(one: DataFrame, other: DataFrame) -> Column:
    same = one["mart"] == other["mart"]
    for c in _GROUPS:
        same = same & one[c].eqNullSafe(other[c])
    return same


def _sum_up(rows: DataFrame, kinds, *by: str) -> DataFrame:
    """Totals of typed rows for each kind of group; the column ``sign`` is -1 for rows that are taken away."""
    groups = [F.struct(F.lit(k).alias("mart"), *[(F.col(c) if c in _KINDS[k] else F.lit(None).cast("date" if c == "bus_date" else "string")).alias(c) for c in _GROUPS]) for k in kinds]
    counted = {"n_rows": F.col("sign")} | {m: F.coalesce(F.col(c), F.lit(0)) * F.col("sign") for m, c in _MEASURES.items()}
    counted |= {f"{m}_count": F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0) for m, c in _MEASURES.items()}
    # Groups hold many rows each, so tasks sum them up before anything is moved.
    counted = rows.select(*by, F.explode(F.array(*groups)).alias("g"), *[c.alias(t) for t, c in counted.items()], F.lit(0).alias("active"))
    return _by_group(counted.select(*by, "g.*", *_TOTALS), *by)


def _by_group(rows: DataFrame, *by: str) -> DataFrame:
    types = {t: "decimal(38,6)" if t in ("turnover", "revenue") else "bigint" for t in _TOTALS}
    return rows.groupBy("mart", *_GROUPS, *by).agg(*[F.sum(t).cast(types[t]).alias(t) for t in _TOTALS])


def _active(days: DataFrame, change: Column, *by: str) -> DataFrame:
    """What venue days that start or stop being active add to a venue's and a day's distinct counts."""
    none = [F.lit(0).alias(t) for t in _TOTALS[:-1]]
    blank = {c: F.lit(None).cast("date" if c == "bus_date" else "string") for c in _GROUPS}
    of = lambda mart: days.select(*by, F.lit(mart).alias("mart"), *[(F.col(c) if c in _KINDS[mart] else blank[c]).alias(c) for c in _GROUPS], *none, change.cast("bigint").alias("active"))
    return of("venue_turnover").unionByName(of("daily_summary")).where("active <> 0")


def start_totals(wh: Warehouse) -> None:
    """Sum up the raw table once; ``update_marts`` then keeps totals and marts current."""
    manifest = wh.raw.manifest()
    rows = to_staging(wh.raw.read(version=manifest["version"]).where(~is_unparsable()), strict=False).withColumn("sign", F.lit(1))
    totals = _sum_up(rows, _KINDS)
    days = _sum_up(rows, [_DAYS])
    wh.mart_totals.replace(_by_group(totals.unionByName(_active(days, F.lit(1)))), {"raw_version": manifest["version"]})
    _write_marts(wh, list(_COLUMNS))


def _write_marts(wh: Warehouse, names: list[str]) -> None:
    for name in names:
        values = [_value(total, F.col(total), F.col(f"{total}_count") if total != "active" else None).alias(c) for c, total in _COLUMNS[name].items()]
        rows = wh.mart_totals.read(parts=[name]).select(*_KINDS[name], *values)
        wh.marts[name].replace(rows.select(*MART_SCHEMAS[name].names))


def _value(total: str, amount: Column, count: Column | None) -> Column:
    """A sum is NULL unless some value went into it."""
    return amount if total == "active" else F.when(count > 0, amount)


def _running(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Totals of each changed group before and after each file."""
    stored = wh.mart_totals.read()
    touched = changes.select("mart", *_GROUPS).distinct()
    stored = stored.join(touched, _same_group(stored, touched), "left_semi")
    in_order = Window.partitionBy("mart", *_GROUPS).orderBy(F.col("arrived_at").asc_nulls_first(), F.col("file_id").asc_nulls_first())
    rows = stored.unionByName(changes, allowMissingColumns=True)
    after = F.struct(*[F.sum(t).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(t) for t in _TOTALS])
    rows = rows.select("file_id", "arrived_at", "mart", *_GROUPS, after.alias("after"))
    return rows.withColumn("before", F.lag("after").over(in_order)).where("file_id is not null")


def _written_and_replaced(before: DataFrame, sent: DataFrame, scratch: str) -> DataFrame:
    """Typed rows that each file adds (sign 1) and takes away (sign -1); ``before`` is raw before the first file."""
    key = list(NATURAL_KEY)
    load = F.struct(F.col("ingested_at").alias("arrived_at"), "file_id")
    before = rows_with(before, shared_digests(before, sent, NATURAL_KEY, scratch), NATURAL_KEY)
    stored = before.join(sent.select(*key).distinct(), key, "left_semi").withColumn("stored_at", load).drop("ingested_at", "file_id")
    versions = sent.unionByName(stored, allowMissingColumns=True)
    by_key = Window.partitionBy(*key)
    stored_at = F.max("stored_at").over(by_key)
    versions = versions.withColumn("stored_at", stored_at).where(F.col("arrived_at").isNull() | F.col("stored_at").isNull() | (load_order() >= F.col("stored_at")))
    versions = versions.withColumns({"ingested_at": F.col("arrived_at"), "usable": ~is_unparsable()})
    typed = to_staging(versions, strict=False, beside=("file_id", "arrived_at", "usable", F.struct(*key).alias("raw_key")))
    row = F.when(F.col("usable"), F.struct(*_GROUPS, *_MEASURES.values()))
    in_order = Window.partitionBy("raw_key").orderBy(F.col("arrived_at").asc_nulls_first(), F.col("file_id").asc_nulls_first())
    pairs = typed.select("file_id", "arrived_at", row.alias("written"), F.lag(row).over(in_order).alias("replaced")).where("file_id is not null")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("written").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("row")))
    return pairs.select("file_id", "arrived_at", F.inline(signed)).where("row is not null").select("file_id", "arrived_at", "sign", "row.*")


def update_marts(wh: Warehouse, files: DataFrame, records: DataFrame) -> DataFrame:
    """Bring totals and marts up to raw; returns the mart rows that each file loaded since created, changed or removed."""
    base = wh.mart_totals.meta()
    raw = wh.raw.manifest()
    seen = set(wh.raw.manifest(base["raw_version"])["meta"].get("outcomes") or [])
    loaded = load_log(wh, [p for p in raw["meta"].get("outcomes") or [] if p not in seen]).where("status = 'loaded'").select("file_id")
    by = ("file_id", "arrived_at")
    sent = feed.parse_feed_records(files.join(loaded, "file_id", "left_semi"), records.join(loaded, "file_id", "left_semi"), keep_context=True)
    sent = sent.select(*by, *REQUIRED_COLUMNS)
    months = [r[0] for r in sent.select(raw_month()).distinct().collect()]
    landed = f"{wh.mart_totals.root}/_changes/{raw['version']:012d}"
    scratch = f"{wh.root}/_scratch/marts-{uuid.uuid4().hex}"
    try:
        rows = _written_and_replaced(wh.raw.read(parts=months, version=base["raw_version"], inner=True), sent, scratch)
        days = _running(wh, _sum_up(rows, [_DAYS], *by))
        is_active = lambda side: F.coalesce((F.col(f"{side}.n_rows") > 0).cast("int"), F.lit(0))
        changes = _sum_up(rows, _KINDS, *by).unionByName(_active(days, is_active("after") - is_active("before"), *by))
        _running(wh, _by_group(changes, *by)).write.mode("overwrite").parquet(landed)
    finally:
        wh.mart_totals.delete_own_folder(scratch)
    running = wh.spark.read.parquet(landed)

    stored = wh.mart_totals.read()
    last = running.groupBy("mart", *_GROUPS).agg(F.max_by("after", load_order()).alias("after")).select("mart", *_GROUPS, "after.*")
    kept = stored.join(last, _same_group(stored, last), "left_anti")
    wh.mart_totals.replace(kept.unionByName(last.where("n_rows > 0")), {"raw_version": raw["version"]})
    _write_marts(wh, list(_COLUMNS))
    return _described(running.where(F.col("mart") != _DAYS))


def _described(running: DataFrame) -> DataFrame:
    """Each change of a mart row with its kind and the values after it; unchanged rows are left out."""
    totals = (*_MEASURES, "active")
    has = {t: F.col("mart").isin([m for m, columns in _COLUMNS.items() if t in columns.values()]) for t in totals}
    value = lambda side, t: F.when(has[t], _value(t, F.col(f"{side}.{t}"), None if t == "active" else F.col(f"{side}.{t}_count")))
    existed, exists = (F.coalesce(F.col(f"{side}.n_rows") > 0, F.lit(False)) for side in ("before", "after"))
    differs = F.greatest(*[~value("before", t).eqNullSafe(value("after", t)) for t in totals])
    change = F.when(exists & ~existed, "created").when(existed & ~exists, "removed").when(exists & differs, "changed")
    values = [F.when(exists, value("after", t)).alias(t) for t in totals]
    return running.select("file_id", "mart", *_GROUPS, change.alias("change"), *values).where("change is not null")


def marts_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The mart rows that each landed file created, changed or removed."""
    wh = warehouse_from_folder(spark, folder, "marts_from_changes")
    start_totals(wh)
    files, records = feed_files(spark, folder), feed_records(spark, folder)
    load_pending(wh, files, records)
    return update_marts(wh, files, records)
