"""Allowing and blocking page URLs by rules and by trust that travels over the host graph.

Rules name a host and a path prefix and hold for the host's subdomains. Pages that no rule
fits are judged by their host: trust starts at hosts whose pages rules allow and follows
links (personalised PageRank); distrust starts at hosts whose pages rules block and runs against
the links, since pages that link to blocked hosts are suspect. A host's parent domain counts as
linked with it both ways.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statusfold.session import checkpointed

#: (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
#: Rounds between two checkpoints of the scores, and the summed change between them at which they count as settled.
CUT_EVERY, SETTLED = 4, 1e-3
#: A host is blocked when its distrust is over this multiple of its trust.
TOLERANCE = 1.0


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for NULL and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    after = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (
        _lower_ascii(F.regexp_extract(after, r"^[^/?#]*", 0)),
        F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1),
    )


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as struct (length, rule, verdict), NULL when none fits."""
    fitting = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(prefix),
            F.struct(
                F.lit(len(name + prefix)).alias("length"), F.lit(name + prefix).alias("rule"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for verdict, name, prefix in rules
    ]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges (src, dst, links) between different hosts, from page links and parent domains.

    ``pages`` has columns host and html. Links without a host stay on their own host and
    make no edge. A parent domain counts only with pages of its own: unrelated sites share suffixes such as ``uk.com``.
    """
    links = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?([^"'\s>]*//[^"'\s>]+)"""), 1)
    target = F.regexp_replace(F.col("link"), r"^//", "http://")
    linked = (
        pages.select("host", F.explode(F.array_distinct(links)).alias("link"))
        .select(F.col("host").alias("src"), split_url(target)[0].alias("dst"))
        .groupBy("src", "dst").agg(F.count("*").alias("links"))
    )
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    hosts = pages.select("host", parent.alias("parent")).distinct()
    families = hosts.filter("parent != ''").join(hosts.select(F.col("host").alias("parent")), "parent")
    up = families.select(F.col("host").alias("src"), F.col("parent").alias("dst"), F.lit(1).cast("long").alias("links"))
    down = up.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    return (
        linked.unionByName(up).unionByName(down).filter("src != dst AND src != '' AND dst != ''")
        .groupBy("src", "dst").agg(F.sum("links").alias("links"))
    )


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRank of trust and of distrust: rows (host, trust, distrust).

    ``seeds`` has host, allowed and blocked (numbers of pages). Scores move until they settle. Hosts that neither seed
    reaches are missing from the result.
    """
    ways = edges.select(F.lit("trust").alias("kind"), "src", "dst", "links").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    )
    total = ways.groupBy("kind", "src").agg(F.sum("links").alias("total"))
    steps = checkpointed(ways.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("links") / F.col("total")).alias("share")))
    start = seeds.select(
        "host", F.explode(F.map_from_arrays(
            F.array(F.lit("trust"), F.lit("distrust")), F.array("allowed", "blocked"))).alias("kind", "pages"),
    ).filter("pages > 0 AND host != ''")
    sums = start.agg(F.sum("pages")).first()[0] or 1
    start = checkpointed(start.select("kind", "host", (F.col("pages") / sums).alias("start")))
    home = start.select("kind", "host", ((1 - damping) * F.col("start")).alias("score"))
    score, change = start.withColumnRenamed("start", "score"), 1.0
    while change > settled:
        before = score
        for _ in range(CUT_EVERY):
            moved = score.withColumnRenamed("host", "src").join(steps, ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")
            )
            score = moved.unionByName(home).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = checkpointed(score)
        # Each round keeps at most ``damping`` of the change before it, so this ends.
        both = score.unionByName(before.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("change"))
        change = both.agg(F.sum(F.abs("change"))).first()[0] or 0.0
    one = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return score.groupBy("host").agg(one("trust"), one("distrust"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, tolerance: float = TOLERANCE
) -> DataFrame:
    """One row per page (page_id, url, html): page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides; else a host is blocked when its distrust is over
    ``tolerance`` times its trust. Hosts without any evidence, and pages without a host, are
    allowed. Repeated pages are judged alike.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("fit.verdict")
    seeds = parsed.groupBy("host").agg(
        F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("blocked")
    )
    scores = propagate(checkpointed(host_edges(parsed)), seeds)
    judged = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return parsed.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(verdict, judged).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every URL of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
