"""Mixing text sources to target weights with a cap on repetition.

Targets come from capped water-filling: every source gets words in proportion to its
weight, sources that would repeat more than ``max_epochs`` times are held at that cap,
and the excess goes to the others by weight. Sources sorted by cap per weight reach their
cap in that order, so running sums give the final level without any loop.

Documents are then taken whole: each as many times as the target holds full passes over its
source, and once more for a seeded sample that fills the remainder. The sample takes long
documents first and lets short ones close the gap, so a source ends within about half a
short document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusfold.session import checkpointed

MAX_EPOCHS = 3
SEED = 20_240_601
#: A source's documents are dealt over this many slots, so running sums of a large source spread out.
SLOTS = 1024


def word_count(text: Column) -> Column:
    """Number of words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(weights: DataFrame, budget: Column, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): capped water-filling of ``budget``.

    Sources without words or with a weight of zero, below zero or NULL get nothing.
    """
    everything = Window.partitionBy()
    usable = (F.col("source_size") > 0) & (F.col("weight") > 0)
    share = F.when(usable, F.col("weight")).otherwise(F.lit(0.0)).cast("double")
    cap = F.when(usable, F.col("source_size") * max_epochs).otherwise(F.lit(0.0)).cast("double")
    rows = weights.withColumns({"_share": share, "_cap": cap, "_budget": budget.cast("double")})
    order = Window.orderBy(F.expr("_share = 0"), F.expr("_cap / nullif(_share, 0)"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn(
        "_level",
        (F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / F.nullif(F.sum("_share").over(onward), F.lit(0.0)),
    )
    free = F.max(F.when(F.col("_cap") > F.col("_share") * F.col("_level"), F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(F.col("_share") * free, F.col("_cap")))
    return rows.withColumn("target", target).drop("_share", "_cap", "_budget", "_level")


def _seeded_sample(docs: DataFrame, wanted: str, seed: int) -> DataFrame:
    """Flag as ``extra`` a seeded sample of each source whose words come to ``wanted``.

    Documents stand in the order of a seeded hash; those whose middle word lies before the
    wanted total are taken. Running sums are built from slot totals and sums within a slot.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    dealt = docs.withColumn("_place", place).withColumn("_slot", F.shiftrightunsigned("_place", 54))
    slots = dealt.groupBy("source", "_slot").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(
        F.col("source").alias("_source"), F.col("_slot").alias("_at"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("source", "_slot").orderBy("_place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    middle = F.col("_offset") + F.sum("size").over(within) - F.col("size") / 2
    return (
        dealt.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_at")))
        .withColumn("extra", (middle < F.col(wanted)) & (F.col("size") > 0))
        .drop("_place", "_slot", "_source", "_at", "_offset")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, size).

    ``weights`` holds one row per source (source, weight). Returns doc_id, source, size,
    source_size, target, copies and taken. The mix is as large as all documents together.
    NULL is a source like any other; sources missing from ``weights`` are not taken. Empty
    documents have no words and are taken zero words at a time. The same seed gives the same mix.
    """
    docs = checkpointed(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).alias("size")))
    sizes = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg("size").alias("_mean")
    )
    weights = weights.select(F.col("source").alias("_for"), "weight")
    sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("_for")), "left").drop("_for")
    targets = source_targets(sizes, F.sum("source_size").over(Window.partitionBy()), max_epochs)
    targets = checkpointed(targets.select(
        F.col("source").alias("_from"), "source_size", "target", "_mean",
        F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))).alias("passes"),
    ))
    rows = docs.join(targets, F.col("source").eqNullSafe(F.col("_from"))).drop("_from")
    rest = F.when(F.col("passes") < max_epochs, F.col("target") - F.col("passes") * F.col("source_size"))
    rows = rows.withColumn("_rest", F.coalesce(rest, F.lit(0.0)))
    long_docs = rows.filter("size > _mean")
    long_sizes = long_docs.groupBy(F.col("source").alias("_from")).agg(F.sum("size").alias("_long"))
    long_docs = long_docs.join(long_sizes, F.col("source").eqNullSafe(F.col("_from"))).drop("_from")
    wanted_long = F.col("_rest") * F.col("_long") / F.col("source_size")
    long_docs = checkpointed(_seeded_sample(long_docs.withColumn("_wanted", wanted_long), "_wanted", seed).drop("_long"))
    filled = long_docs.filter("extra").groupBy(F.col("source").alias("_from")).agg(F.sum("size").alias("_filled"))
    short_docs = rows.filter("size <= _mean").join(filled, F.col("source").eqNullSafe(F.col("_from")), "left")
    wanted_short = F.col("_rest") - F.coalesce("_filled", F.lit(0))
    short_docs = short_docs.drop("_from").withColumn("_wanted", wanted_short)
    short_docs = _seeded_sample(short_docs, "_wanted", seed).drop("_filled")
    copies = (F.col("passes") + F.col("extra").cast("int")).cast("int")
    return long_docs.unionByName(short_docs).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code-point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().withColumn(
        "weight", (F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1).cast("double")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = _sized(spark.read.parquet(f"{folder}/documents.parquet"))
    mix = mix_sources(docs, cycling_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row once per copy, numbered in ``epoch`` (``mix_epoch`` where that name is taken).

    Texts that are NULL or have no words carry no weight and stay out unless their source is taken whole. Rows that
    share an id, and all rows without one, are taken equally often.
    """
    sized = _sized(docs)
    mix = mix_sources(sized, cycling_weights(sized)).filter("copies > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(
        F.max("copies").alias("_copies")
    )
    number = "mix_epoch" if "epoch" in docs.columns else "epoch"
    return docs.join(mix, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).withColumn(
        number, F.explode(F.sequence(F.lit(1), F.col("_copies")))
    ).drop("_taken_id", "_copies")
