"""Where bad rows come from: the few value combinations that hold an outstanding share of a problem.

A combination can't hold more bad rows than any of its values does alone. So the values that hold
enough of a problem are found first, at most a handful per column; all others are put together
as one. The table then shrinks to few distinct rows, and every combination is summed up from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULL, _OTHER = -1, 0


def outstanding_patterns(rows: DataFrame, problems: dict[str, Column], columns: tuple[str, ...], barred: dict[str, str], part: int = 5, times: int = 5) -> DataFrame:
    """Smallest patterns of exact values that explain each problem.

    A pattern explains a problem if it matches at least 1/``part`` of the problem's rows, and the
    problem is at least ``times`` as frequent among all rows it matches as in the whole table. NULL is
    a value. ``barred`` names a column for problems that it can't explain. Patterns that contain a
    smaller explaining one are left out.

    Returns problem, pattern (names of the fixed columns), the columns, problem_rows and matched_rows.
    """
    names = list(problems)
    texts = {c: F.col(c).cast("string") for c in columns}
    flags = [F.coalesce(condition, F.lit(False)).alias(f"is_{i}") for i, condition in enumerate(problems.values())]
    flagged = rows.select(*[t.alias(f"v_{i}") for i, t in enumerate(texts.values())], *flags)
    found = flagged.agg(F.count("*").alias("n"), *[F.count_if(f"is_{p}").alias(f"n_{p}") for p in range(len(names))]).first()
    totals = [found[f"n_{p}"] for p in range(len(names))]

    # At most `part` values per column and problem hold so many rows each.
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"v_{i}").alias("value")) for i in range(len(columns))])).alias("at")
    bad = flagged.where(F.greatest(F.lit(False), F.lit(False), *[F.col(f"is_{p}") for p in range(len(names))]))
    held = bad.select(values, *[f"is_{p}" for p in range(len(names))]).groupBy("at").agg(*[F.count_if(f"is_{p}").alias(f"n_{p}") for p in range(len(names))])
    enough = F.lit(False)
    for p, total in enumerate(totals):
        enough = enough | ((F.col(f"n_{p}") > 0) & (F.col(f"n_{p}") * part >= total))
    frequent: list[list[str]] = [[] for _ in columns]
    nulls = [False] * len(columns)
    for column, value in held.where(enough).select("at.column", "at.value").orderBy("column", "value").collect():
        if value is None:
            nulls[column] = True
        else:
            frequent[column].append(value)

    known = [F.array(*map(F.lit, f)).cast("array<string>") for f in frequent]
    codes = [
        F.when(F.col(f"v_{i}").isNull(), F.lit(_NULL if nulls[i] else _OTHER)).otherwise(F.array_position(known[i], F.col(f"v_{i}"))).cast("int").alias(f"c_{i}")
        for i in range(len(columns))
    ]
    small = flagged.select(*codes, *[f"is_{p}" for p in range(len(names))]).groupBy(*[f"c_{i}" for i in range(len(columns))])
    small = small.agg(F.count("*").alias("n"), *[F.count_if(f"is_{p}").alias(f"n_{p}") for p in range(len(names))])
    cube = small.cube(*[f"c_{i}" for i in range(len(columns))]).agg(F.sum("n").alias("matched_rows"), *[F.sum(f"n_{p}").alias(f"n_{p}") for p in range(len(names))])
    fixed = [F.col(f"c_{i}").isNotNull() for i in range(len(columns))]
    cube = cube.where(~F.coalesce(F.array_contains(F.array(*[F.coalesce(f"c_{i}", F.lit(_NULL)) for i in range(len(columns))]), _OTHER), F.lit(False)))
    judged = F.explode(F.array(*[
        F.struct(F.lit(name).alias("problem"), F.col(f"n_{p}").alias("problem_rows"), F.lit(totals[p]).cast("bigint").alias("total"), F.lit(barred.get(name)).cast("string").alias("barred"))
        for p, name in enumerate(names)
    ]))
    wide = lambda c: c.cast("decimal(19,0)")
    explaining = cube.withColumn("judged", judged).select("*", "judged.*").where("problem_rows > 0").where(
        (F.col("problem_rows") * part >= F.col("total"))
        & (wide(F.col("problem_rows")) * wide(F.lit(found.n)) >= wide(F.col("matched_rows")) * wide(F.col("total") * times))
    )
    for i, column in enumerate(columns):
        explaining = explaining.where(~(F.coalesce(F.col("barred") == column, F.lit(False)) & fixed[i]))

    # At most `part` patterns per problem and set of columns are left, so all of a problem's fit in one row.
    pattern = F.array(*[F.col(f"c_{i}") for i in range(len(columns))])
    explaining = explaining.where(F.greatest(*fixed)).withColumn("codes", pattern)
    every = explaining.groupBy("problem").agg(F.collect_list("codes").alias("every"))
    within = lambda other: F.forall(F.zip_with(other, "codes", lambda a, b: F.coalesce(a == b, a.isNull())), lambda same: same)
    least = explaining.join(every, "problem").where(~F.exists("every", lambda other: within(other) & (other != F.col("codes"))))
    value = lambda i: F.when(F.col(f"c_{i}") > 0, F.get(known[i], F.col(f"c_{i}") - 1))
    return least.select(
        "problem", F.concat_ws(",", *[F.when(fixed[i], F.lit(c)) for i, c in enumerate(columns)]).alias("pattern"),
        *[value(i).cast(rows.schema[c].dataType).alias(c) for i, c in enumerate(columns)], "problem_rows", "matched_rows",
    )
