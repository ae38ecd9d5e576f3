"""Column-level text helpers, all built from Spark's own SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Surrounding white space removed by the registry readers and the key parser.
_EDGE_SPACE = r"^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$"


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_as_null(col: Column) -> Column:
    """``''`` becomes NULL; every other value, the text ``NA`` included, is kept."""
    return F.nullif(col, F.lit(""))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn ``''`` into NULL in every text column; other columns are untouched."""
    return df.select(
        *[
            blank_as_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def whole_number(col: Column) -> Column:
    """Read typed text as a 64-bit whole number.

    Surrounding white space is ignored and a decimal point or exponent is
    accepted, so ``' 12 '``, ``'12.0'`` and ``'1.2e+01'`` all give 12. NULL,
    ``''``, text that is no number and numbers with a fraction give NULL.
    The text is parsed as an exact decimal, so large ids keep every digit.
    """
    exact = strip_space(col).try_cast(T.DecimalType(38, 18))
    whole = F.when(exact == F.floor(exact), exact)
    return whole.try_cast(T.LongType())


def label_value(label: Column, value: Column) -> Column:
    """``<label> : <value>``, the form of a department fragment."""
    return F.concat(label, F.lit(" : "), value)
