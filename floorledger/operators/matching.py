"""Finding the few rows of a large table that have one of many keys, or that another table lacks.

Joining whole rows sends the whole table over the network to find those few. Digests of the keys,
8 bytes each, are compared first instead, and rows are told apart by the shared digests where they
are stored. Different keys may have one digest, so the rows found still have to be compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many shared digests are sent to every task; with more, the planner chooses the join.
_BROADCAST_DIGESTS = 4_000_000
#: Groups of rows whose sums of digests are compared between two tables.
_GROUPS = 1 << 20


def shared_digests(table: DataFrame, others: DataFrame, key: tuple[str, ...], scratch: str) -> DataFrame:
    """Digests of the keys that both tables have (NULL equals NULL), kept in the new folder ``scratch``."""
    digest = F.xxhash64(*key).alias("digest")
    table.select(digest).join(others.select(digest).distinct(), "digest", "left_semi").distinct().write.parquet(scratch)
    return _kept(table, scratch)


def repeated_digests(table: DataFrame, key: tuple[str, ...], scratch: str) -> DataFrame:
    """Digests of the keys that several rows of a table have, kept in the new folder ``scratch``."""
    table.groupBy(F.xxhash64(*key).alias("digest")).count().where("count > 1").select("digest").write.parquet(scratch)
    return _kept(table, scratch)


def _kept(table: DataFrame, scratch: str) -> DataFrame:
    digests = table.sparkSession.read.schema("digest bigint").parquet(scratch)
    return F.broadcast(digests) if digests.count() <= _BROADCAST_DIGESTS else digests


def rows_with(table: DataFrame, digests: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return table.join(digests, F.xxhash64(*[table[c] for c in key]) == digests["digest"], "left_semi")


def rows_without(table: DataFrame, digests: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return table.join(digests, F.xxhash64(*[table[c] for c in key]) == digests["digest"], "left_anti")


def surplus_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that one of two tables holds more often than the other, once per surplus copy, with its name as ``side``.

    Rows are grouped by their digest, and only groups whose digests add up differently are compared by row.
    """
    (name, one), (other_name, other) = tables.items()
    columns = one.columns
    rows = one.withColumn("__sign", F.lit(1)).unionByName(other.withColumn("__sign", F.lit(-1)))
    # Digests pass over NULL, so where it stands is added.
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    rows = rows.withColumn("__group", F.pmod(F.xxhash64(*values), F.lit(_GROUPS)).cast("int"))
    digest = F.xxhash64(F.lit("row"), *values).cast("decimal(20,0)")
    sums = rows.groupBy("__group").agg(F.sum("__sign").alias("__n"), F.sum(F.when(F.col("__sign") > 0, digest).otherwise(-digest)).alias("__digests"))
    differing = sums.where("__n <> 0 or __digests <> 0").select("__group")
    counts = rows.join(F.broadcast(differing), "__group", "left_semi").groupBy(*columns).agg(F.sum("__sign").alias("__n")).where("__n <> 0")
    side = F.when(F.col("__n") > 0, name).otherwise(other_name)
    return counts.select(F.explode(F.array_repeat(side, F.abs("__n").cast("int"))).alias("side"), *columns)
