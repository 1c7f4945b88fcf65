"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the set of its runs of five words. Hashed darts are thrown into each element's
region, as wide as its weight: the darts of an element have increasing ranks and each aims at
one coordinate of the signature. A document keeps the earliest dart of every coordinate, so two
documents agree in a coordinate with the probability of their (weighted) Jaccard similarity,
and only about ``k log k`` darts are looked at, however long the text.

Documents with the same words in the same order form one group from the start. The first of
each group is put into a bucket for each band of its signature. Every bucket has a center, the
member that meets most others in all its buckets, which is the original or an early copy of a
family of copies. All members are compared with their center by their whole sets. Members like
it are settled; each of the others is compared with all members around the same center. So work
grows with the number of members times that of outliers, not with the square of a family, and
no two members of a bucket that are alike end up in different classes. Outliers pass over
members of another size and those whose sketch, two bits of each of 64 coordinates, lies five
standard deviations below what the threshold gives. Two documents at a similarity of 0.8 share
no band in fewer than one of 10,000 cases.

A text of one to four words is one element; texts without words, null ones included, are
copies of each other. Rows with a null doc_id get no class. Rows that share a doc_id share
its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.components import connected_components
from floorledger.llm.tables import keep, read
from floorledger.llm.words import Words, mix, shingles, split_words

SHINGLE = 5
BANDS = 18
ROWS = 4
#: Coordinates of a sketch, which fills two 64-bit numbers.
SKETCHED = 64
#: Outliers that one task compares with the members around their center.
OUTLIERS_AT_ONCE = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def dart_signatures(elements: np.ndarray, owners: np.ndarray, sets: int, k: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``sets`` weighted sets, one per row; a set without elements keeps zeros.

    ``elements`` are 64-bit hashes, ``owners`` the set of each. Repeated elements of a set
    count once unless ``weights`` are given, which must then be one per distinct element.
    """
    weights = np.ones(len(elements)) if weights is None else weights
    strips = np.ceil(weights).astype(np.int64)  # a region is cut into strips of width 1
    index = np.repeat(np.arange(len(elements)), strips)
    strip = np.arange(len(index)) - np.repeat(np.cumsum(strips) - strips, strips)
    seeds = mix(elements[index] + strip.astype(np.uint64) * _STEP)
    owner, room = owners[index], weights[index] - strip
    size = np.bincount(owner, minlength=sets)
    out, rank_of = np.zeros(sets * k, np.uint64), np.full(sets * k, np.inf)
    reach = k * (np.log(k) + 2.5) / np.maximum(size, 1)
    wanted = size > 0
    while wanted.any():
        live = np.flatnonzero(wanted[owner])
        rank, turn, thrown = np.zeros(len(live)), np.zeros(1, np.uint64), []
        while len(live):
            turn += _STEP
            dart = mix(seeds[live] + turn)
            rank = rank - np.log1p(-(dart >> np.uint64(11)).astype(float) / (1 << 53))
            near = rank <= reach[owner[live]]
            live, rank, dart = live[near], rank[near], dart[near]
            aim = mix(dart + _STEP)
            hit = (aim >> np.uint64(32)).astype(float) / (1 << 32) < room[live]
            place = owner[live] * k + (aim & np.uint64(0xFFFFFFFF)).astype(np.int64) % k
            thrown.append((place[hit], rank[hit], dart[hit]))
        place, rank, dart = map(np.concatenate, zip(*thrown))
        last = np.argsort(-rank, kind="stable")  # of several darts in one place the earliest is written last
        out[place[last]], rank_of[place[last]] = dart[last], rank[last]
        wanted = wanted & np.isinf(rank_of.reshape(sets, k)).any(axis=1)
        reach = reach * 2
    return out.reshape(sets, k)


def _elements(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Runs of five words, and the text of each; all words of a shorter text are one run."""
    owners, offsets = words.owners, words.offsets
    runs = shingles(words.hashes, SHINGLE)
    whole = owners[: len(runs)] == owners[SHINGLE - 1 :] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    tiny = np.array([shingles(words.hashes[offsets[i] : offsets[i + 1]], int(words.counts[i]))[0] for i in short], np.uint64)
    return np.concatenate([runs[whole], tiny]), np.concatenate([owners[: len(runs)][whole], short])


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the word sequence, a hash for each band (none without words), and the sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                elements, owners = _elements(words)
                signature = dart_signatures(elements, owners, len(words.counts), BANDS * ROWS)
                low, high = (np.packbits((signature[:, :SKETCHED] & np.uint64(bit)) > 0, axis=1).view(np.int64).ravel() for bit in (1, 2))
                signature = signature.reshape(-1, BANDS, ROWS)
                bands = np.arange(BANDS, dtype=np.uint64) * _STEP
                for row in range(ROWS):
                    bands = mix(bands + signature[:, :, row])
                offsets = words.offsets
                content = [xxhash.xxh3_128_digest(words.hashes[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                some = words.counts > 0
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32), bands[some].view(np.int64).ravel())
                ids = batch.column(0).slice(words.first, len(words.counts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(content, pa.binary()), lists, pa.array(low), pa.array(high)], ["doc_id", "content", "bands", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, content binary, bands array<long>, low long, high long")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the set of its elements, as 32-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                elements, owners = _elements(words)
                both = np.unique((owners.astype(np.uint64) << np.uint64(32)) | (elements >> np.uint64(32)))
                sizes = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(words.counts))
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), both.astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(words.counts)), lists], ["id", "elements"])

    return docs.select("doc_id", "text").mapInArrow(collect, "id long, elements array<int>")


def _alike(a: str, b: str, threshold: float) -> Column:
    """Whether two sets have at least the given Jaccard similarity; sizes are looked at first."""
    size_a, size_b = F.size(a), F.size(b)
    least_common = threshold / (1 + threshold) * (size_a + size_b) - 1e-6  # counts are whole, so rounding errors don't matter
    return (F.least(size_a, size_b) >= least_common) & (F.size(F.array_intersect(a, b)) >= least_common)


def _sketches_alike(threshold: float) -> Column:
    """Whether the sketches of two members leave the threshold possible."""
    agree = threshold + (1 - threshold) / 4
    least = SKETCHED * agree - 5 * (SKETCHED * agree * (1 - agree)) ** 0.5
    differing = F.col("low_a").bitwiseXOR(F.col("low_b")).bitwiseOR(F.col("high_a").bitwiseXOR(F.col("high_b")))
    return SKETCHED - F.bit_count(differing) >= least


def _around_centers(first: DataFrame) -> DataFrame:
    """center and id of all that share a bucket with its center."""
    in_bucket = first.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = keep(in_bucket.join(shared, "bucket"), "members")
    met = keep(members.join(members.groupBy("id").agg(F.sum("size").alias("met")), "id"), "met")
    top = F.max(F.struct("met", (-F.col("id")).alias("less"))).alias("top")
    centers = met.groupBy("bucket").agg(top).select("bucket", (-F.col("top.less")).alias("center"))
    return members.join(centers, "bucket").where("id <> center").select("center", "id").distinct()


def _links(first: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs a, b of similar documents that connect all similar ones."""
    around = keep(_around_centers(first), "around")
    wanted = around.select(F.explode(F.array("center", "id")).alias("doc_id")).distinct()
    # Texts are shuffled at every size, so that cost stays in proportion to the input.
    sets = _shingle_sets(docs.hint("merge").join(wanted, "doc_id", "left_semi")).dropDuplicates(["id"])
    sketches = first.select(F.col("first").alias("id"), "low", "high")
    sets = keep(sets.join(sketches, "id"), "shingles")

    of_center = sets.select(F.col("id").alias("center"), F.col("elements").alias("of_center"))
    compared = around.join(sets, "id").join(of_center, "center")
    compared = keep(compared.select("center", "id", _alike("elements", "of_center", threshold).alias("settled")), "compared")

    # Outliers around one center are dealt out in parts, each of which meets all members.
    parts = compared.where("not settled").groupBy("center").agg(F.ceil(F.count("*") / OUTLIERS_AT_ONCE).alias("parts"))
    around = keep(compared.join(parts, "center"), "unsettled")
    columns = ["id", "elements", "low", "high"]
    outliers = around.where("not settled").join(sets, "id").withColumn("part", F.pmod(F.hash("id"), "parts"))
    outliers = outliers.select("center", "part", *[F.col(c).alias(f"{c}_a") for c in columns])
    others = around.join(sets, "id").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    others = others.select(F.col("center").alias("center_b"), F.col("part").alias("part_b"), "settled", *[F.col(c).alias(f"{c}_b") for c in columns])
    together = (F.col("center") == F.col("center_b")) & (F.col("part") == F.col("part_b"))
    once = F.col("settled") | (F.col("id_a") < F.col("id_b"))
    near = together & once & _sketches_alike(threshold) & _alike("elements_a", "elements_b", threshold)
    # A fixed number of partitions: the planner would join them by their few bytes, not by their work.
    tasks = int(compared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outliers, others = outliers.repartition(tasks, "center", "part"), others.repartition(tasks, "center_b", "part_b")
    beside = outliers.join(others, near).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    return compared.where("settled").select(F.col("center").alias("a"), F.col("id").alias("b")).union(beside)


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, of every row with columns doc_id and text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = keep(_signatures(docs), "signatures")
    any_of = [F.first(c).alias(c) for c in ("bands", "low", "high")]  # the same in all rows of a group
    first = keep(signed.groupBy("content").agg(F.min("doc_id").alias("first"), *any_of), "groups")
    classes = connected_components(keep(_links(first, docs, threshold), "similar"))

    groups = first.join(classes, F.col("first") == F.col("id"), "left").select("content", F.coalesce("component", "first").alias("class_id"))
    return signed.select("doc_id", "content").join(groups, "content").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and whether it is the one to keep."""
    classes = near_duplicates(read(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
