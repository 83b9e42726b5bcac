"""What the corpus operators share: the documents table, ASCII folding, hash folds, saved stages."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import scratch_path

BUCKET_BYTES = 256 << 20
MOST_BUCKETS = 100_000  # Spark's own limit


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def lower_ascii(text: str | Column) -> Column:
    """Lower-case A-Z and leave every other character alone; NULL becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def fold(key: str | Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of the key's text form, modulo `folds`."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the shared checkpoint folder as Parquet and read it back.

    Later steps start from the files, so a lost executor repeats none of the work before them.
    Texts are saved several times on their way, so the files are packed tighter than usual.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_in_buckets(df: DataFrame, key: str, name: str, size: int) -> DataFrame:
    """Save rows partitioned by `key` in buckets of it, enough for `size` bytes of input at `BUCKET_BYTES` each.

    Later joins and groupings on the key read the buckets as they are, without
    a shuffle. Buckets need a catalog table while the files are written and
    opened; it is dropped again at once, and the files stay.
    """
    spark = df.sparkSession
    table, setting = f"{name}_{uuid.uuid4().hex}", "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    buckets = min(max(int(usual), size // BUCKET_BYTES), MOST_BUCKETS)
    try:
        spark.conf.set(setting, str(buckets))  # so that the rows arrive in as many partitions as there are buckets
        df.write.bucketBy(buckets, key).option("path", scratch_path(spark, name)).saveAsTable(table)
    finally:
        spark.conf.set(setting, usual)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows
