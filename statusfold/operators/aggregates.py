"""Order-preserving folds of long fact tables into one row per key.

Status registries are long tables; the published checklists want one row
per taxon with the codes and remarks of each status family joined in
source order (column ``ord``). :func:`fold_ordered` does that for any number
of families in a single aggregation, so several families share one shuffle.

The fold always has two levels. Rows are first folded per key and range of ``ord``, then the
partial results are joined in range order. A key that holds a large share of all
rows is so folded by many tasks, and no task collects more than one range of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusfold import config
from statusfold.functions.text import sql_string
from statusfold.session import int_setting


@dataclass(frozen=True)
class Part:
    """One folded output column.

    ``family`` names the row condition (a key of ``families``) that selects
    the rows taking part. ``value`` is the text of one row. With ``null_as``
    set, a NULL value is written as that token; with ``null_as=None`` NULL
    values are skipped. ``distinct`` keeps the first occurrence of each value
    (NULL being a value of its own). ``empty`` is written when the family has
    rows but none of them gives an item; a family without rows gives NULL.
    """

    name: str
    family: str
    value: Column
    sep: str = ", "
    null_as: str | None = config.MISSING_CODE
    distinct: bool = False
    empty: str | None = ""
    flag: bool = False


def codes(name: str, family: str, value: Column, sep: str = ", ", distinct: bool = False) -> Part:
    """Codes in source order, NULL written as ``NA``, repeats kept unless ``distinct``."""
    return Part(name, family, value, sep, config.MISSING_CODE, distinct)


def remarks(name: str, family: str, value: Column, sep: str = ", ", distinct: bool = False) -> Part:
    """Remarks other than NULL and ``''`` in source order; ``''`` when none is left."""
    return Part(name, family, F.nullif(value, F.lit("")), sep, None, distinct, "")


def flag(name: str, family: str, value: str) -> Part:
    """The constant ``value`` for keys that have rows of ``family``, NULL otherwise."""
    return Part(name, family, F.lit(value), flag=True)


def _ordered_text(value: str, order: str, sep: str) -> Column:
    return F.expr(f"listagg(`{value}`, {sql_string(sep)}) WITHIN GROUP (ORDER BY `{order}`)")


def _in_a_family(count: int) -> Column:
    found = F.lit(False)
    for i in range(count):
        found = found | F.col(f"_f{i}")
    return found


def fold_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    families: Mapping[str, Column | None],
    parts: Sequence[Part],
    counts: Mapping[str, str] | None = None,
    lists: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fold ``df`` into one row per distinct ``keys`` (NULL a key of its own).

    ``families`` maps a family name to its row condition (None: every row).
    ``counts`` maps an output column to a family whose rows it counts. ``lists`` maps an output
    column to values that are carried along as an array, NULL ones left out; rows with such a value need no family.
    """
    keys = list(keys)
    counts, lists = dict(counts or {}), dict(lists or {})
    fam_names = list(families)
    staged_cols = [F.col(k) for k in keys] + [F.col(order).alias("_ord")]
    for i, name in enumerate(fam_names):
        cond = families[name]
        staged_cols.append((F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))).alias(f"_f{i}"))
    fam_index = {name: i for i, name in enumerate(fam_names)}
    for j, part in enumerate(parts):
        if not part.flag:
            staged_cols.append(part.value.alias(f"_v{j}"))
    staged_cols += [value.alias(f"_l{k}") for k, value in enumerate(lists.values())]
    staged = df.select(*staged_cols)
    # Rows of no family would create groups with nothing in them.
    wanted = _in_a_family(len(fam_names))
    for k in range(len(lists)):
        wanted = wanted | F.col(f"_l{k}").isNotNull()
    staged = staged.where(wanted)

    bucket_rows = int_setting(df.sparkSession, config.BUCKET_ROWS_KEY, config.DEFAULT_BUCKET_ROWS)
    # A text order (department names) has few values for each key and needs no ranges.
    numbered = isinstance(df.schema[order].dataType, T.NumericType)
    bucket = F.floor(F.col("_ord") / F.lit(bucket_rows)).cast("long") if numbered else F.lit(0).cast("long")
    # One array of rows in source order serves all parts.
    carried = ["_ord", *(c for c in staged.columns if c[:2] in ("_f", "_v"))]
    aggs = [F.array_sort(F.collect_list(F.when(_in_a_family(len(fam_names)), F.struct(*carried)))).alias("_rows")]
    aggs += [F.collect_list(f"_l{k}").alias(f"_l{k}") for k in range(len(lists))]
    ranges = staged.groupBy(*keys, bucket.alias("_bucket")).agg(*aggs)

    def partial_items(j: int, part: Part) -> Column:
        member, value = f"_f{fam_index[part.family]}", f"_v{j}"
        keep = lambda row: row[member] if part.null_as is not None else row[member] & row[value].isNotNull()
        items = F.transform(F.filter("_rows", keep), lambda row: row[value])
        if part.distinct:
            return F.array_distinct(items)
        text = F.array_join(items, part.sep) if part.null_as is None else F.array_join(items, part.sep, part.null_as)
        return F.when(F.size(items) > 0, text)

    def rows_of(i: int) -> Column:
        return F.size(F.filter("_rows", lambda row: row[f"_f{i}"]))

    partial = ranges.select(
        *keys, "_bucket", *(f"_l{k}" for k in range(len(lists))),
        *(rows_of(i).alias(f"_n{i}") for i in range(len(fam_names))),
        *(partial_items(j, part).alias(f"_p{j}") for j, part in enumerate(parts) if not part.flag),
    )
    merge = [F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(fam_names))]
    for j, part in enumerate(parts):
        if part.flag:
            continue
        if part.distinct:
            in_order = F.expr(f"transform(array_sort(collect_list(struct(_bucket AS o, `_p{j}` AS v))), x -> x.v)")
            merge.append(F.array_distinct(F.flatten(in_order)).alias(f"_p{j}"))
        else:
            merge.append(_ordered_text(f"_p{j}", "_bucket", part.sep).alias(f"_p{j}"))
    merge += [F.flatten(F.collect_list(f"_l{k}")).alias(f"_l{k}") for k in range(len(lists))]
    folded = partial.groupBy(*keys).agg(*merge)

    out = [F.col(k) for k in keys]
    for j, part in enumerate(parts):
        present = F.col(f"_n{fam_index[part.family]}") > 0
        if part.flag:
            out.append(F.when(present, part.value).alias(part.name))
            continue
        text = F.col(f"_p{j}")
        if part.distinct:
            text = (
                F.array_join(text, part.sep)
                if part.null_as is None
                else F.array_join(text, part.sep, part.null_as)
            )
        if part.empty is not None:
            text = F.coalesce(text, F.lit(part.empty))
        out.append(F.when(present, text).alias(part.name))
    for name, family in counts.items():
        out.append(F.col(f"_n{fam_index[family]}").cast("bigint").alias(name))
    out += [F.col(f"_l{k}").alias(name) for k, name in enumerate(lists)]
    return folded.select(*out)


def concat_codes(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ", order: str = "ord") -> DataFrame:
    """One row per ``keys`` with ``col`` joined in source order, repeats kept, NULL written ``NA``."""
    return fold_ordered(df, keys, order, {"rows": None}, [codes(col, "rows", F.col(col), sep)])


def concat_distinct_codes(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ", order: str = "ord") -> DataFrame:
    """As :func:`concat_codes`, keeping the first occurrence of each code."""
    return fold_ordered(df, keys, order, {"rows": None}, [codes(col, "rows", F.col(col), sep, distinct=True)])


def concat_remarks(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ", order: str = "ord") -> DataFrame:
    """One row per ``keys`` with the non-blank ``col`` values joined in source order; ``''`` when none."""
    return fold_ordered(df, keys, order, {"rows": None}, [remarks(col, "rows", F.col(col), sep)])


def concat_distinct_remarks(
    df: DataFrame, keys: Sequence[str], col: str, sep: str = " ; ", order: str = "ord"
) -> DataFrame:
    """As :func:`concat_remarks`, keeping the first occurrence of each remark."""
    return fold_ordered(df, keys, order, {"rows": None}, [remarks(col, "rows", F.col(col), sep, distinct=True)])


def presence_flag(df: DataFrame, keys: Sequence[str], name: str, value: str = config.ZNIEFF_FLAG) -> DataFrame:
    """One row per ``keys`` present in ``df``, flagged with the constant ``value``; there is no "no" value."""
    return df.select(*keys).distinct().withColumn(name, F.lit(value))


def distinct_values(value: Column, sep: str = " | ") -> Column:
    """Aggregate: the distinct non-NULL texts of a group in code-point order, joined; NULL when none."""
    found = F.array_sort(F.collect_set(value.cast("string")))
    return F.when(F.size(found) > 0, F.array_join(found, sep))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; a column missing from a frame is NULL there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
