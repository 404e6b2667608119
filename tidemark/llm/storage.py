"""Reading the corpus tables, and intermediate tables in the shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and continue from the copy.

    The copy is compressed, is read by column, survives lost executors, and has a size that
    Spark knows when it chooses a join.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/llm-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
