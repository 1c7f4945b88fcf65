"""Similarity join of short texts: pairs that a few single-character edits tell apart.

Each text is cut into one part more than there are edits. Of two texts that differ by so few edits, the
longer one then holds some part of the shorter one unchanged, moved by no more places than there are
edits. Only texts that share such a part are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_texts(texts: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (longer, shorter, distance) of different values of ``text`` at most so many edits apart.

    An edit inserts, deletes or replaces one code point. Of two texts of one length, the greater is ``longer``.
    """
    texts = texts.where("text is not null").select("text").distinct().withColumn("size", F.length("text"))
    parts = edits + 1
    start, end = F.expr(f"place * size div {parts}"), F.expr(f"(place + 1) * size div {parts}")
    places = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("place")
    cut = texts.select(F.col("text").alias("shorter"), "size", places)
    cut = cut.select("shorter", "size", "place", F.substring("shorter", start + 1, end - start).alias("part"))

    moves = F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("move")
    fewer = F.explode(F.sequence(F.lit(0), F.least(F.lit(edits), F.col("size")))).alias("fewer")
    held = texts.select(F.col("text").alias("longer"), F.col("size").alias("length"), fewer)
    held = held.select("longer", "length", (F.col("length") - F.col("fewer")).alias("size"), places).select("*", moves)
    held = held.withColumn("at", start + F.col("move")).where((F.col("at") >= 0) & (F.col("at") + end - start <= F.col("length")))
    held = held.select("longer", "length", "size", "place", F.substring("longer", F.col("at").cast("int") + 1, end - start).alias("part")).distinct()

    pairs = held.join(cut, ["size", "place", "part"]).where("length > size or longer > shorter").select("longer", "shorter").distinct()
    return pairs.withColumn("distance", F.levenshtein("longer", "shorter", edits)).where("distance > 0")
