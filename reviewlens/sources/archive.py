"""Year-partitioned archives.

`write.partitionBy("year")` gives one folder per year plus the default
partition for an unknown (NULL) year, so a later read filtered on one year
prunes to that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_by_year(df: DataFrame, path: str, fmt: str = "parquet", replace: str = "all") -> None:
    """Write `df` partitioned by its `year` column.

    The rebalance hint brings each year's rows together and then splits large
    years and joins small ones by their measured size, so tasks and files keep
    one size however much data a year has. replace="all" replaces the whole
    archive (a rerun after a stop leaves no stale output);
    replace="partitions" replaces only the years being written.
    """
    mode = "static" if replace == "all" else "dynamic"
    (
        df.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("year")
        .format(fmt)
        .save(path)
    )


def read_year(spark: SparkSession, path: str, year: int | None, fmt: str = "parquet") -> DataFrame:
    """Read back one year of an archive (NULL for the unknown-year partition)."""
    df = spark.read.format(fmt).load(path)
    cond = F.col("year").isNull() if year is None else (F.col("year") == F.lit(year))
    return df.where(cond)
