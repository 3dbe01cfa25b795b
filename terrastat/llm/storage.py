"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrastat.session import fresh_subdir


def landed(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written as Parquet below the shared folder and read back, with its path.

    Later steps then start from files that survive a lost executor instead of
    computing the lineage again.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that ``landed`` wrote, once nothing reads it any more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
