"""Mixing sources to target weights by capped water-filling.

A budget of words is shared among sources in proportion to their weights. No source may be
repeated more than a maximum number of epochs, so sources that reach that limit are clamped
and what they leave over is shared again among the others by weight, until none is above its
limit. Every document is then taken as often as its source is repeated in whole, and a seeded
order of the source's documents decides which are taken once more to fill the fraction; the
last of those contributes only the words still missing.

A null text has no words. A null source is a source like any other, ordered last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.llm.tables import keep, read
from floorledger.llm.words import WORD

#: Documents of a source are ordered in so many slots, so that no task orders a whole source.
_SLOTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: float) -> DataFrame:
    """Words to take of each source, from columns source and source_size, one row per source.

    ``weights`` repeat over the sources in order; ``budget`` is a multiple of all words.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "place")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    limited = (
        sizes.withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(max_epochs))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # Sources fill up in the order of full_at; the level that fits is the first at which the next one isn't full.
    left = F.sum("source_size").over(everywhere) * float(budget) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = limited.withColumn("level", left / sharing)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere)
    return levels.select("source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, max_epochs: float = 2, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``key``, source, size, source_size, target and taken words of each row of ``docs``.

    ``key`` names a column that tells rows apart where doc_id may be null or repeated.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    sized = docs.select(*dict.fromkeys(("doc_id", key)), "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    sized = keep(sized.withColumn("draw", order).withColumn("slot", F.pmod("draw", F.lit(_SLOTS))), "sized")

    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sources, weights, budget, max_epochs).withColumnRenamed("source", "of_source")
    before = F.sum("slot_size").over(Window.partitionBy("source").orderBy("slot")) - F.col("slot_size")
    slots = slots.select(F.col("source").alias("in_source"), F.col("slot").alias("in_slot"), before.alias("before"))

    in_slot = Window.partitionBy("source", "slot").orderBy("draw", "doc_id", key).rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("earlier", F.coalesce(F.sum("size").over(in_slot), F.lit(0)))
    placed = placed.join(slots, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slot") == F.col("in_slot")))
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    missing = F.round(F.col("target") - whole * F.col("source_size")).cast("long") - F.col("before") - F.col("earlier")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least("size", missing))
    return placed.select(key, "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each: sources weigh 3, 1 and 2 in turn, up to two epochs."""
    docs = read(spark, folder, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
