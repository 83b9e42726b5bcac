"""Opinion-word scoring of review texts.

A text's tokens are looked up in the lexicon inside the row, so scoring is a
projection with no shuffle and no exploded token rows, in batch and in streams.
The lexicon reaches the tasks as the result of a scalar subquery, which runs
with the query: one hash table of at most `MOST_WORDS` words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import tokens

# A lexicon is a vocabulary of opinion words and does not grow with the reviews.
MOST_WORDS = 250_000
SLOTS = 1024


def _slot(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(SLOTS))


def lexicon_table(lexicon: DataFrame) -> Column:
    """The lexicon (one row per word) as one value: `SLOTS` maps of word to polarity, placed by the word's hash.

    A query that scores with more than `MOST_WORDS` words fails.
    """
    entries = F.collect_list(F.struct("word", "polarity"))
    slots = lexicon.groupBy(_slot(F.col("word")).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.map_from_entries(entries).alias("words"))
    table = slots.agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("slot", "words"))).alias("slots"))
    too_many = F.raise_error(F.lit(f"an opinion lexicon may have at most {MOST_WORDS} words"))
    bounded = table.select(F.when(F.col("n") > MOST_WORDS, too_many).otherwise(F.col("slots")).alias("slots"))
    return bounded.select(F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.try_element_at("slots", i))).scalar()


def with_sentiment(df: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Add n_tokens, n_positive, n_negative and sentiment = (pos - neg) / n_tokens.

    sentiment is NULL for texts without tokens. A token is positive if it is a
    positive word, else negative if it is a negative one; repeats count.
    """
    # The table is named once and used once, so the optimizer moves it into the lookup instead of copying it per row.
    polarities = F.transform(tokens(text), lambda t: F.get("_lexicon", _slot(t))[t])
    scored = df.withColumn("_lexicon", lexicon_table(lexicon)).withColumn("_polarities", polarities).drop("_lexicon")
    n = F.size("_polarities")
    positive, negative = (F.size(F.filter("_polarities", test)) for test in (lambda p: p > 0, lambda p: p < 0))
    return scored.withColumns({
        "n_tokens": n, "n_positive": positive, "n_negative": negative,
        "sentiment": F.when(n > 0, (positive - negative) / n),
    }).drop("_polarities")
