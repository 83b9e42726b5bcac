"""Small documents tables for the tests, built from invented words."""

from __future__ import annotations

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("body", T.LongType()), T.StructField("length", T.StringType()),
])


def words(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    spell = random.Random(0)
    known = ["".join(spell.choice("abcdefghiklmnorstu") for _ in range(spell.randint(2, 9))) for _ in range(vocabulary)]
    return " ".join(rng.choice(known) for _ in range(n))


def table(spark, texts):
    """Documents 0, 1, ... with extra columns whose names the operators also use inside."""
    rows = [(i, t, "en" if i % 2 else None, None, None, "k", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Missing, empty, blank, very short, symbol-only, repetitive, non-ASCII and long texts.
ODD = [None, "", "   \n\t", "a", "?!", "ab " * 3000, "Ünï çødé   text 漢字", words(1, 40), words(1, 40).upper(), None, "x" * 5000]
