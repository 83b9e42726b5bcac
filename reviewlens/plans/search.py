"""Full-text index of the reviews: building it, writing it in word order, and looking up phrases."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.plans import inputs
from reviewlens.plans.sql_common import CURRENT_REVIEWS

INDEX = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("review_id", T.StringType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())), T.StructField("n_words", T.IntegerType()),
])


def text_words(text: str):
    """The runs of letters of a text, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.lower)


def word_places(words: Column) -> Column:
    """(word, positions) of every distinct word of an array, positions counted from 1.

    The words are sorted with their places, so that those of one word stand
    together; `starts` holds where each word begins there, and the end.
    """
    def cut(placed: Column, starts: Column) -> Column:
        return F.transform(F.slice(starts, 1, F.size(starts) - 1), lambda start, k: F.struct(
            F.get(placed, start)["word"].alias("word"),
            F.transform(F.sequence(start, F.get(starts, k + 1) - 1), lambda i: F.get(placed, i)["at"]).alias("positions")))

    def group(placed: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(placed)), lambda i: (i == 0) | (i == F.size(placed)) | (
            F.get(placed, i)["word"] != F.get(placed, i - 1)["word"]))
        return once(starts, lambda found: cut(placed, found))

    placed = F.sort_array(F.transform(words, lambda word, i: F.struct(word.alias("word"), (i + 1).alias("at"))))
    return F.when(F.size(words) > 0, once(placed, group))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed a single time per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def review_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word and review: all positions of the word, counted from 1, and the review's number of words.

    A review's words are grouped within its row, so no row per occurrence is sorted or shuffled.
    """
    words = inputs.current(spark, base_dir).select("review_id", text_words("text").alias("words"))
    return words.select("review_id", F.size("words").alias("n_words"), F.inline(word_places(F.col("words")))).select(
        "word", "review_id", "positions", "n_words")


def write_index(index: DataFrame, path: str) -> None:
    """Save the index sorted by word, so that Parquet's statistics rule out most files and row groups for a word."""
    (index.repartitionByRange("word", "review_id").sortWithinPartitions("word", "review_id")
     .write.mode("overwrite").option("parquet.block.size", str(16 << 20)).parquet(path))


def find_phrase(spark: SparkSession, path: str, phrase: str) -> DataFrame:
    """(review_id, n_found): reviews in which the words of `phrase` stand one after another, and how often."""
    words = [r["w"] for r in spark.createDataFrame([(phrase,)], "p string").select(F.explode(text_words("p")).alias("w")).collect()]
    if not words:
        raise ValueError("a phrase needs at least one word")
    index = spark.read.schema(INDEX).parquet(path)
    # Where the phrase would have to begin for each of its words to be in place.
    offsets = spark.createDataFrame(list(enumerate(words)), "offset int, word string")
    begins = index.where(F.col("word").isin(words)).join(F.broadcast(offsets), "word").select(
        "review_id", "offset", F.explode("positions").alias("at")).withColumn("at", F.col("at") - F.col("offset"))
    whole = begins.groupBy("review_id", "at").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(words))
    return whole.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_found"))


REVIEW_SEARCH_INDEX_SQL = f"""WITH {CURRENT_REVIEWS},
words AS (
    SELECT review_id, list_transform(regexp_extract_all(text, '\\p{{L}}+'), lambda w: lower(w)) AS words FROM current_reviews
),
placed AS (
    SELECT review_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
)
SELECT word, review_id, list(CAST(place AS INTEGER) ORDER BY place) AS positions, CAST(any_value(n_words) AS INTEGER) AS n_words
FROM placed GROUP BY word, review_id"""
