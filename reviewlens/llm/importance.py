"""Resampling of a corpus towards a target collection by importance weights.

Both collections are described by how often their n-grams fall into hashed
buckets. A bucket's gain says how much likelier the target is to use it, and a
document's weight is the mean gain of its n-grams. Adding Gumbel noise to the
weights and keeping the highest draws documents without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, saved

# Whatever is neither a digit, a lower-case letter nor outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_ngrams(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text and, for n = 1 to `longest`, (text index, bucket) of every run of n words.

    Words are numbered by their place in a dictionary; the numbers shifted
    against each other form n-grams, and only distinct n-grams are hashed.
    """
    lowered = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.split_pattern_regex(lowered, BETWEEN_WORDS)
    flat, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(flat, "")  # texts may begin or end between words
    encoded = flat.filter(filled).dictionary_encode()
    owner = owner.filter(filled).to_numpy()
    words = [w.encode() for w in encoded.dictionary.to_pylist()]
    numbers = encoded.indices.to_numpy().astype(np.int64)
    grams, ids, found = words, numbers, []
    for n in range(1, longest + 1):
        if n > 1:
            inside = owner[n - 1:] == owner[:len(owner) - n + 1]
            both = np.where(inside, ids[:-1] * len(words) + numbers[n - 1:], -1)
            distinct, ids = np.unique(both, return_inverse=True)
            grams = [b"" if d < 0 else grams[d // len(words)] + b" " + words[d % len(words)] for d in distinct.tolist()]
        else:
            inside = np.ones(len(owner), bool)
        hashed = np.fromiter((crc32(g) % buckets for g in grams), np.int64, len(grams))
        found.append((owner[:len(ids)][inside], hashed[ids[inside]]))
    return np.bincount(owner, minlength=len(texts)), found


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. The driver receives one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hashed in hashed_ngrams(batch.column(0), longest, buckets)[1]:
                total += np.bincount(hashed, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    each = docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    for row in each.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share of the target to its share of the source, smoothed by one."""
    buckets, of_source, of_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_source + buckets) / ((s + 1) * (of_target + buckets))))
                     for s, t in zip(map(float, source), map(float, target))], np.int64)


def mean_gain(text: str | Column, gains: np.ndarray, longest: int) -> Column:
    """Struct (n_words, n_features, weight): a text's words, n-grams and their mean gain, rounded down (0 without any)."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        words, grams = hashed_ngrams(texts, longest, len(gains))
        features, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for owner, hashed in grams:
            if len(owner):  # the n-grams of a text lie side by side
                first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                total[owner[first]] += np.add.reduceat(gains[hashed], first)
                features += np.bincount(owner, minlength=len(texts))
        weight = total // np.maximum(features, 1)
        return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (words, features, weight)],
                                          names=["n_words", "n_features", "weight"])

    return weigh.asNondeterministic()(text)  # so that the optimizer never computes it twice


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends only on the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, text: str = "text", doc_id: str = "doc_id",
             target_text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    Features are all runs of 1 to `longest` words. `percent` of the documents
    with at least `least_words` words are drawn, those with the highest score;
    rank numbers them from 1 and is NULL for the rest. Ties go to the smaller
    doc_id (NULL first), and rows that repeat a doc_id are drawn separately. NULL texts have no words.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    weighed = docs.select(F.col(doc_id).alias("doc_id"), mean_gain(F.col(text).cast("string"), gains, longest).alias("w"))
    scored = weighed.select("doc_id", (F.col("w.n_words") >= least_words).alias("eligible"), "w.n_features", "w.weight",
                            (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score"))
    # Sorted over all tasks, a row's rank is its place in its part plus the rows of the parts before.
    row = F.monotonically_increasing_id()
    placed = saved(
        saved(scored, "scores").orderBy(F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
        .select("*", F.shiftright(row, 33).cast("int").alias("part"), row.bitwiseAND((1 << 33) - 1).alias("place")), "ranks")
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible")).toPandas()
    sizes = sizes.sort_values("part")
    before = placed.sparkSession.createDataFrame(
        list(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist())), "part int, before long")
    drawn = int(sizes["eligible"].sum()) * percent // 100
    rank = F.col("before") + F.col("place") + 1
    return placed.join(F.broadcast(before), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts word by word."""
    return resample(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
