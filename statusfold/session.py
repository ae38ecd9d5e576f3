"""Small helpers around the Spark session: settings and the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Read an integer session setting, falling back to ``default`` when unset."""
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, else one in the warehouse."""
    if not spark.sparkContext.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, safe against lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
