"""Tab-separated text outputs and the saved basket lines.

Text results are one `line` column written with `DataFrame.write.text`; every
value is rendered by a Spark expression, so nothing is formatted on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import DECIMAL_PATTERN


def tsv_line(*cols: Column | str) -> Column:
    """Columns joined by tabs; a NULL value becomes an empty field so columns never shift."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)


def mdy_text(c: Column | str) -> Column:
    """A date as zero-padded MM/dd/yyyy text."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "MM/dd/yyyy")


def write_lines(lines: DataFrame, path: str, line_col: str = "line", single_file: bool = False) -> None:
    """Write one text line per row, replacing earlier output at `path`."""
    out = lines.select(F.col(line_col).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines back as a `line` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def basket_lines(baskets: DataFrame, user: str = "user_id") -> DataFrame:
    """`user<TAB>biz,stars biz,stars` per basket; stars as the shortest round-trip decimal."""
    entries = F.transform("items", lambda e: F.concat(e["business_id"], F.lit(","), e["stars"].cast("string")))
    return baskets.select(F.concat(F.col(user), F.lit("\t"), F.array_join(entries, " ")).alias("line"))


def basket_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse basket lines into (owner, pos, business_id, stars) rows.

    The line is split at its first tab; entries that do not split at a comma
    into exactly two parts, or whose stars is not a number, are skipped.
    `owner` identifies the line (user id plus a hash of the line).
    """
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    user = F.when(tab > 0, F.substring_index(line, "\t", 1)).otherwise(line)
    rest = F.when(tab > 0, F.expr(f"substr({line_col}, instr({line_col}, '\\t') + 1)")).otherwise(F.lit(""))
    parsed = lines.select(
        F.struct(user.alias("user_id"), F.xxhash64(line).alias("line_hash")).alias("owner"),
        F.posexplode(F.split(rest, " ")).alias("pos", "entry"),
    )
    parts = F.split(F.col("entry"), ",", -1)
    stars_text = F.trim(parts.getItem(1))
    return (
        parsed.where(F.size(parts) == 2)
        .select(
            "owner",
            "pos",
            parts.getItem(0).alias("business_id"),
            F.when(stars_text.rlike(DECIMAL_PATTERN), stars_text.try_cast("double")).alias("stars"),
        )
        .where(F.col("stars").isNotNull())
    )
