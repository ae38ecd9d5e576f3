"""Finding licence notices: Dice coefficient over word bigrams against licence templates.

Notices are looked for at every place of a text, within a line or over several. For each template the stretch of words
with the highest score counts, whatever its length. Two stretches of a and b bigrams can reach a Dice score d only when a
lies between b*d/(2-d) and b*(2-d)/d, so only places with enough of a template's bigrams close together are scored.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

THRESHOLD = 0.8
#: Public licence notices: (licence, text).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("all-rights-reserved", "All rights reserved"),
)


def full_texts() -> list[tuple[str, str]]:
    """Complete licence texts: (licence, text)."""
    folder = resources.files("statusfold.llm").joinpath("license_texts")
    files = sorted(folder.iterdir(), key=lambda one: one.name)
    return [(one.name.removesuffix(".txt"), one.read_text(encoding="utf-8")) for one in files if one.name.endswith(".txt")]


def plain(text: Column) -> Column:
    """Lower-case text in which line breaks stay and other ASCII white space and signs are one space."""
    return F.regexp_replace(F.lower(text), r"[\x00-\x09\x0B-/:-`{-\x7F]+", " ")


def bigrams(texts: DataFrame, *keys: str) -> DataFrame:
    """A row for each two neighbouring words of ``text``: ``keys``, place, pair (a hash), line and end_line."""
    words = lambda line, number: F.transform(
        F.filter(F.split(line, " "), lambda word: word != ""), lambda word: F.struct(word.alias("word"), (number + 1).alias("line"))
    )
    # Words leave the text in a generator, so that the pairs do not repeat the work above them.
    found = texts.select(*keys, F.explode(F.array(F.flatten(F.transform(F.split(plain(F.col("text")), "\n"), words)))).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda word, after: F.struct(
        F.when(after.isNotNull(), F.xxhash64(word["word"], after["word"])).alias("pair"),
        word["line"].alias("line"), after["line"].alias("end_line"),
    ))
    return found.select(*keys, F.posexplode(pairs).alias("place", "two")).filter("two.pair IS NOT NULL").select(*keys, "place", "two.*")


def best_stretch(hits: Column, start: Column, number: Column, size: Column, most: Column) -> Column:
    """The highest score of a stretch that begins at hit ``start``, with the line it ends on; the shortest of equal ones.

    Only the ``most`` hits after the start can belong to it, so a long text costs no more for each hit than a short one.
    """
    def longer(state: Column, hit: Column) -> Column:
        shared = state["shared"] + (hit["before"] < start["place"]).cast("int")
        dice = 2 * shared / (hit["place"] - start["place"] + 1 + size)
        now = F.struct(dice.alias("dice"), (-hit["place"]).alias("place"), hit["end_line"].alias("end_line"))
        return F.struct(shared.alias("shared"), F.greatest(state["best"], now).alias("best"))

    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("place"), F.lit(0).alias("end_line"))
    state = F.struct(F.lit(0).alias("shared"), none.alias("best"))
    return F.aggregate(F.slice(hits, number + 1, most), state, longer)["best"]


def find_licenses(docs: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): doc_id, license, line, dice.

    ``templates`` has columns license and text. Case, signs and white space do not count. One row per document and
    licence with the best notice's line, counted from 1, the first of equal ones; line 0 stands for a notice over
    several lines. A repeated bigram matches as often as the template holds it. Documents without a notice,
    NULL and empty texts give no row. Rows that repeat an id count as one document.
    """
    known = bigrams(templates.withColumn("template", F.monotonically_increasing_id()), "template", "license")
    known = known.groupBy("template", "license", "pair").agg(F.count("*").cast("int").alias("uses"))
    known = known.withColumn("size", F.sum("uses").over(Window.partitionBy("template")).cast("int"))

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    hits = bigrams(rows, "doc_id", "row").join(F.broadcast(known), "pair").repartition("row")
    # A bigram counts as often as its template holds it: not while that many earlier ones lie in the stretch.
    notice = ["row", "doc_id", "template", "license", "size"]
    places = hits.groupBy(*notice, "pair", "uses").agg(F.array_sort(F.collect_list(F.struct("place", "line", "end_line"))).alias("places"))
    earlier = lambda number: F.when(number >= F.col("uses"), F.get("places", number - F.col("uses"))["place"])
    places = places.select(*notice, F.transform("places", lambda one, number: F.struct(
        one["place"].alias("place"), F.coalesce(earlier(number), F.lit(-1)).alias("before"),
        one["line"].alias("line"), one["end_line"].alias("end_line"),
    )).alias("places"))
    least = F.greatest(F.lit(1), F.ceil(F.col("size") * threshold / (2 - threshold) - 1e-9).cast("int"))
    most = F.floor(F.col("size") * (2 - threshold) / threshold + 1e-9).cast("int")
    gathered = places.groupBy(*notice).agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("hits")).filter(F.size("hits") >= least)
    def notice_at(start: Column, number: Column) -> Column:
        best = best_stretch(F.col("hits"), start, number, F.col("size"), most)
        near = F.get("hits", number + least - 1)["place"] - start["place"] < most
        return F.when(near, F.struct(best["dice"].alias("dice"), start["line"].alias("line"), best["end_line"].alias("end_line")))

    def ranked(one: Column) -> Column:
        line = F.when(one["line"] == one["end_line"], one["line"]).otherwise(0)
        return F.struct(one["dice"].alias("dice"), (line > 0).alias("whole"), (-line).alias("line"))

    scored = gathered.select("doc_id", "license", F.transform("hits", notice_at).alias("found"))
    first = F.array_max(F.transform(F.filter("found", lambda one: one["dice"] >= threshold), ranked)).alias("first")
    return scored.select("doc_id", "license", first).groupBy("doc_id", "license").agg(F.max("first").alias("first")).filter("first IS NOT NULL").select(
        "doc_id", "license", (-F.col("first.line")).alias("line"), F.col("first.dice").alias("dice")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of the ``documents`` table."""
    templates = spark.createDataFrame([*TEMPLATES, *full_texts()], "license string, text string")
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"), templates)
