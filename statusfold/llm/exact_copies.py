"""Exact deduplication by a tree merge of sorted digest runs.

Every partition first reduces its documents to one run: a row per distinct text
with the smallest document id and the number of copies. Runs are then merged in
rounds, ``FAN_IN`` runs at a time; each merge sorts the rows of its runs by digest
and keeps the smallest id. A text copied into a third of all documents is one row per
run after the first step, so no merge sees a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusfold.session import checkpointed

RUNS = 16
FAN_IN = 4
#: Copies of one text are looked up in this many parts.
SALTS = 16
#: SHA-256 identifies a text; length and a second hash verify the match at every merge.
DIGEST = ["sha", "n_bytes", "check"]


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    flat = docs.select(
        F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("flat"),
        F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"),
    )
    return flat.select(
        "doc_id", "run", F.unhex(F.sha2("flat", 256)).alias("sha"),
        F.octet_length("flat").alias("n_bytes"), F.xxhash64("flat").alias("check"),
    )


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge groups of ``fan_in`` sorted runs; of equal digests the smallest id stays."""
    merged = Window.partitionBy("run", *DIGEST)
    return (
        runs.withColumn("run", F.floor(F.col("run") / fan_in))
        .withColumn("place", F.row_number().over(merged.orderBy(F.col("keep_id").asc_nulls_last())))
        .withColumn("copies", F.sum("copies").over(merged))
        .filter("place = 1").drop("place")
    )


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match after each white-space run became one space. NULL and
    empty texts are one group. The smallest id of a group stays; a NULL id stays only where
    its group has no other. Rows that repeat an id share its decision. Other columns are not
    read; an empty table gives an empty result.
    """
    digests = checkpointed(_digests(docs, id_column, text_column))
    runs = digests.groupBy("run", *DIGEST).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    left = RUNS
    while left > 1:
        runs = merge_runs(runs)
        left = -(-left // FAN_IN)
    groups = runs.filter("copies > 1").select(
        *DIGEST, "keep_id", "copies", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    salted = digests.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(groups, [*DIGEST, "salt"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id").eqNullSafe(F.col("doc_id")) | F.col("copies").isNull(), F.lit(False)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text another document with a smaller id holds."""
    dropped = exact_groups(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy groups of the ``documents`` table."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
