"""Prepare a corpus for training: clean, deduplicate, mask, mix and encode documents.

Each stage takes the session, the documents that the stage before it kept, and the data folder.
``run`` writes every stage's result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm import bpe, minhash, mixing, pii, toxicity
from floorledger.llm.tables import keep, read

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score is at least TOXIC."""
    lexicon = toxicity.learn(toxicity.labelled_documents(docs, read(spark, folder, "labels")))
    return toxicity.score_texts(docs, lexicon).where(F.col("score") < TOXIC).select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add the column ``row_key``, which tells rows apart also where doc_id is null or repeated; written, so that it stays."""
    return keep(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: that with the lowest doc_id, if any has one."""
    rows = with_row_keys(docs)
    classes = minhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = rows.select("row_key", "doc_id").join(classes, "row_key").groupBy("class_id").agg(F.min_by("row_key", order).alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by the name of its kind, and count characters again."""
    masked = docs.withColumn("text", pii.mask(F.col("text"), pii.train(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources take up their shares of the mix.

    A document that the mix takes in part is kept whole.
    """
    rows = with_row_keys(docs)
    taken = mixing.mix_sources(rows, key="row_key").where("taken > 0").select("row_key", F.ceil(F.col("taken") / F.col("size")).alias("row_copies"))
    repeated = rows.join(taken, "row_key")
    return repeated.withColumn("row_copy", F.explode(F.sequence(F.lit(1).cast("long"), "row_copies"))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document as little-endian unsigned 32-bit integers, and their number."""
    encoded = docs.select(F.col("doc_id"), bpe.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
