"""Near-duplicate vectors by NN-descent.

A first neighbour graph comes from random hyperplane trees: vectors on the same side of all planes
are compared with each other, and crowded places get more planes until a group fits a block.
NN-descent then refines the graph: each vector invites its neighbours and those it is a neighbour
of, and all invited are compared, so that neighbours of neighbours become neighbours. Every round
keeps the closest few of each vector.

Rounds go on until recall is high enough by two measures. Some vectors are compared with all
others, and their links must have been found. Where links are rare that says little, so for
vectors without a link the chance that the trees would have shown one, had it been there, is
worked out from the number of planes around them. If either stays too low, an error is raised.

Links are pairs with a cosine at or above the threshold. A list full of links is saturated: the
vector may have more links than the list holds, also to other components. Lists therefore leave
out partners in the vector's own component, and the search is repeated with new trees until no
list is saturated. At last the members of each component are compared in blocks, which counts
links without writing pairs down.

Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing and stay
alone, as do vectors of another length than most. Cosines are worked out in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.llm.components import connected_components
from floorledger.llm.tables import keep, read

_BLOCK = 256
#: Crowded groups get so many planes at a time, up to so many times. What then still shares a side is so close that it
#: is linked throughout, and any block of it shows that.
_MORE_PLANES = 2
_TIMES = 14
#: Vectors compared with all others: at first, and at most while they have fewer links than are needed to judge.
_AUDITED = 200
_MOST_AUDITED = 3200
_ENOUGH_LINKS = 200


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one per row, from their binary form."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _valid(vectors: DataFrame) -> DataFrame:
    """id and unit vector (little-endian doubles) of those vectors that can have links."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = [], []
            for i, v in zip(batch.column(0), batch.column(1)):
                x = v.values.to_numpy(zero_copy_only=False).astype(float) if v.is_valid else np.zeros(0)
                top = np.abs(x).max() if len(x) else 0.0
                if i.is_valid and np.isfinite(top) and top > 0:
                    x = x / top  # first, so that squares neither overflow nor vanish
                    ids.append(i.as_py())
                    units.append((x / np.sqrt(x @ x)).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["id", "unit"])

    units = keep(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(scale, "id long, unit binary").dropDuplicates(["id"]), "units")
    usual = units.groupBy(F.octet_length("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return units.where(F.octet_length("unit") == (usual["size"] if usual else 0))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Runs of equal values in column 0 of sorted batches, several runs at a time: starts, ends, rows."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        whole = table.to_batches()[0] if len(table) else batch
        keys = whole.column(0).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(edges):
            starts = np.concatenate([[0], edges[:-1]])
            yield starts, edges, whole
            whole = whole.slice(edges[-1])
        rest = [whole]
    if rest and rest[0].num_rows:
        yield np.array([0]), np.array([rest[0].num_rows]), rest[0]


def _compare(invited: DataFrame, lists: int) -> DataFrame:
    """Compare all rows (group, id, component, unit) of each group; keep each id's closest in other components."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for starts, ends, rows in _groups(batches):
            ids, components, units, found = rows.column(1).to_numpy(), rows.column(2).to_numpy(), _matrix(rows.column(3)), []
            for a, b in zip(starts, ends):
                if b - a > 1:
                    cosines = units[a:b] @ units[a:b].T
                    cosines[components[a:b, None] == components[None, a:b]] = -2
                    size = min(lists, b - a - 1)
                    near = np.argpartition(-cosines, size - 1, axis=1)[:, :size]
                    close = np.take_along_axis(cosines, near, 1)
                    mine, theirs, close = np.repeat(ids[a:b], size), ids[a:b][near].ravel(), close.ravel()
                    found.append((mine[close > 0], theirs[close > 0], close[close > 0]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "cosine"])

    # Large groups are cut into blocks along a hash, so that one group never fills a task.
    sizes = invited.groupBy("group").count().where(F.col("count") > _BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / _BLOCK), F.lit(1))
    dealt = invited.join(keep(sizes, "large"), "group", "left").select(F.xxhash64("group", F.pmod(F.xxhash64("id", "group"), blocks)).alias("group"), "id", "component", "unit")
    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(join, "a long, b long, cosine double")


def _closest(edges: DataFrame, lists: int) -> DataFrame:
    best = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= lists)


def _trees(members: DataFrame, planes: int, trees: int, turn: int) -> DataFrame:
    """For every tree and id its group, those on the same side of all planes, and the number of planes."""
    most = planes + _MORE_PLANES * _TIMES

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                for tree in range(turn * trees, (turn + 1) * trees):
                    normals = np.random.default_rng(tree).normal(size=(x.shape[1], most))
                    sides = (x @ normals > 0) @ (1 << np.arange(most))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), tree)), batch.column(0), pa.array(sides)], ["tree", "id", "sides"])

    group = F.expr("xxhash64(tree, planes, sides & (shiftleft(1L, planes) - 1))").alias("group")
    placed = keep(members.select("id", "unit").mapInArrow(place, "tree long, id long, sides long"), "sides")
    steps = F.sequence(F.lit(planes), F.lit(most - _MORE_PLANES), F.lit(_MORE_PLANES))
    levels = placed.withColumn("planes", F.explode(steps)).select("tree", "id", group)
    crowded = keep(levels.groupBy("group").count().where(F.col("count") > _BLOCK).select("group"), "crowded")
    deeper = levels.join(crowded, "group").groupBy("tree", "id").agg((F.count("*") * _MORE_PLANES).alias("more"))
    depth = (F.lit(planes) + F.coalesce("more", F.lit(0))).cast("int")
    return placed.join(deeper, ["tree", "id"], "left").withColumn("planes", depth).select(group, "id", "planes")


def _invited(graph: DataFrame, members: DataFrame) -> DataFrame:
    """For each vector a group of itself, its neighbours and those that list it."""
    guests = graph.select(F.col("a").alias("group"), F.col("b").alias("id"))
    guests = guests.union(graph.select("b", "a")).union(members.select("id", "id")).distinct()
    return guests.join(members, "id").select("group", "id", "component", "unit")


def _audit(units: DataFrame, threshold: float, total: int) -> DataFrame:
    """All links of some vectors, which are compared with every other; more of them where links are rare."""
    size = _AUDITED
    while True:
        links = keep(_all_links(units, threshold, size), "audited")
        if size >= min(total, _MOST_AUDITED) or links.count() >= _ENOUGH_LINKS:
            return links
        size *= 4


def _all_links(units: DataFrame, threshold: float, size: int) -> DataFrame:
    some = units.orderBy(F.xxhash64("id")).limit(size).collect()
    ids, chosen = np.array([r.id for r in some], np.int64), np.array([np.frombuffer(r.unit, "<f8") for r in some])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                theirs, mine = np.nonzero(_matrix(batch.column(1)) @ chosen.T >= threshold)
                other = batch.column(0).to_numpy()[theirs]
                yield pa.RecordBatch.from_arrays([pa.array(x[ids[mine] != other]) for x in (ids[mine], other)], ["a", "b"])

    return units.mapInArrow(compare, "a long, b long")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """id and number of links within its component, from columns component, id and unit.

    Components are cut into blocks, and each pair of blocks is one group.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for starts, ends, rows in _groups(batches):
            ids, units, first = rows.column(1).to_numpy(), _matrix(rows.column(2)), rows.column(3).to_numpy(zero_copy_only=False)
            n = np.zeros(len(ids), np.int64)
            for a, b in zip(starts, ends):
                left, right = np.flatnonzero(first[a:b]) + a, np.flatnonzero(~first[a:b]) + a
                if len(right):
                    links = units[left] @ units[right].T >= threshold
                    n[left], n[right] = links.sum(axis=1), links.sum(axis=0)
                else:
                    n[left] = (units[left] @ units[left].T >= threshold).sum(axis=1) - (np.einsum("ij,ij->i", units[left], units[left]) >= threshold)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], ["id", "n"])

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    placed = members.join(keep(sizes, "sizes"), "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    grouped = placed.select(pair.alias("group"), "id", "unit", (F.col("block") <= F.col("other")).alias("first"))
    counted = grouped.repartition("group").sortWithinPartitions("group").mapInArrow(count, "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n_links"))


def link_vectors(vectors: DataFrame, threshold: float = 0.9, lists: int = 10, trees: int = 8, recall: float = 0.99, max_rounds: int = 40) -> DataFrame:
    """vec_id, n_links and component_id of every row with columns vec_id and embedding.

    Raises RuntimeError if ``max_rounds`` rounds don't reach the ``recall`` of links.
    """
    units = _valid(vectors)
    total = units.count()
    sought = _audit(units, threshold, total)
    expected = sought.count()
    planes = (total // _BLOCK).bit_length()
    same_side = 1 - float(np.arccos(threshold)) / np.pi  # of one plane, for two vectors that just link
    members, links, missed = units.select("id", F.col("id").alias("component"), "unit"), None, None
    for turn in range(max_rounds):
        placed = keep(_trees(units, planes, trees, turn), "placed")
        planted = placed.join(members, "id").select("group", "id", "component", "unit")
        graph = keep(_closest(_compare(planted, lists), lists), "graph")
        graph = keep(_closest(_compare(_invited(graph, members), lists).union(graph.select("a", "b", "cosine")), lists), "graph")
        found = graph.where(F.col("cosine") >= threshold)
        components = connected_components(found.select("a", "b") if links is None else found.select("a", "b").union(links))
        links = components.select("id", "component")
        ends = [components.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")) for side in ("a", "b")]
        seen = sought.join(ends[0], "a").join(ends[1], "b").where("of_a = of_b").count()

        chances = placed.select("id", F.log1p(-F.pow(F.lit(same_side), "planes")).alias("missed"))
        missed = keep((chances if missed is None else chances.union(missed)).groupBy("id").agg(F.sum("missed").alias("missed")), "missed")
        unseen = missed.join(components, "id", "left_anti").agg(F.avg(F.exp("missed"))).first()[0] or 0.0
        if seen >= recall * expected and unseen <= 1 - recall and found.where(F.col("place") == lists).isEmpty():
            break
        members = units.join(components, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "unit")
    else:
        raise RuntimeError(f"links not found well enough in {max_rounds} rounds: {seen} of {expected} audited ones, {unseen:.1%} of lone ones would be missed")
    counts = _count_links(components.join(units, "id").select("component", "id", "unit"), threshold)
    found = components.join(counts, "id").select("id", "component", "n_links")
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    return every.join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and whether to keep it, for every embedding."""
    linked = link_vectors(read(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
