"""Helpers that the operators of this subpackage share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor rereads the table. Unlike a checkpoint
    the table is compressed and later steps read only the columns they need.
    Nothing reads the shuffle files of the write again, so they go at its end.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, label) with label 0 or 1, one row per id, about ``most`` rows at most.

    Larger tables are thinned by a hash of the id, so the sample is the same
    in every run. Of ids with contradicting labels the larger label counts.
    """
    clean = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    share = min(1.0, most / max(1, labels.count()))
    if share < 1.0:
        clean = clean.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return clean
