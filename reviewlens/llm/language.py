"""Language identification: each document is a mixture of languages, fitted by expectation-maximisation.

Every language is a distribution over hashed byte trigrams, learned from
labelled documents. For a document, EM estimates the proportion of each
language that best explains its trigrams; a further language is accepted only
while the likelihood it adds exceeds a BIC penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import fold, read_documents

BUCKET_BITS = 16
UNDETERMINED = "und"
WITH_DIGITS = re.compile(rb"(?<![!-~])[!-/:-~]*+[0-9][!-~]*+")
PREDICTION = "lang_pred string, score double, languages array<string>, shares array<double>"


def trigrams(data: bytes) -> np.ndarray:
    """Hashed bucket of every byte trigram."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return codes >> np.uint32(32 - BUCKET_BITS)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Trigram probabilities per language, from every labelled row with a text.

    Tasks send one partial count per language, bucket and Arrow batch. The
    driver receives at most languages x 65,536 sums, whatever the corpus size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for name, doc in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = doc.lower().encode()
                if len(data) > 2:
                    here = np.bincount(trigrams(data), minlength=1 << BUCKET_BITS)
                    sums[name] = sums[name] + here if name in sums else here
            for name, total in sums.items():
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                    names=["lang", "bucket", "n"])

    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sums = (usable.mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sums["lang"].unique())
    counts = np.full((len(names), 1 << BUCKET_BITS), smoothing)
    counts[np.searchsorted(names, sums["lang"]) if names else [], sums["bucket"]] += sums["n"]
    return names, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(likelihood: np.ndarray, n: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, float]:
    """EM over the rows (languages) of `likelihood`: their proportions and the log-likelihood."""
    share = np.full(len(likelihood), 1 / len(likelihood), np.float32)
    total = n.sum()
    for _ in range(rounds):
        explained = share @ likelihood
        new = share * (likelihood @ (n / explained)) / total
        moved, share = np.abs(new - share).max(), new
        if moved < 0.002:
            break
    return share, float(n @ np.log(share @ likelihood))


def infer(data: bytes, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and shares of the languages chosen for one text, largest share first."""
    buckets, n = np.unique(trigrams(data), return_counts=True)
    likelihood, n = profiles[:, buckets], n.astype(np.float32)
    order = np.argsort(-mixture(likelihood, n)[0], kind="stable")
    # A character takes part in three trigrams, so likelihoods count it three times.
    penalty = 3 * 0.5 * np.log(n.sum())
    chosen, share, best = order[:1], np.ones(1), float(n @ np.log(likelihood[order[0]]))
    for k in range(2, len(order) + 1):
        wider, reached = mixture(likelihood[order[:k]], n)
        if reached - best <= penalty:
            break
        chosen, share, best = order[:k], wider, reached
    rank = np.argsort(-share, kind="stable")
    return chosen[rank], share[rank] / share.sum()


def is_unknown(data: bytes, profiles: np.ndarray) -> bool:
    """Whether evenly spread trigrams explain more of the text than any of the languages in `profiles`.

    Numbers, addresses and keys belong to no language and do not count.
    """
    data = WITH_DIGITS.sub(b" ", data)
    if len(data.strip()) < 3:
        return False
    buckets, n = np.unique(trigrams(data), return_counts=True)
    background = np.full((1, len(buckets)), 1 / profiles.shape[1], np.float32)
    share, _ = mixture(np.concatenate([profiles[:, buckets], background]), n.astype(np.float32))
    return bool(share[-1] > share[:-1].max())


def predict_language(text: str | Column, names: list[str], profiles: np.ndarray, reject_unknown: bool = False) -> Column:
    """Struct column: the main language, its share as score, and all languages found with their shares.

    NULL texts, texts without a letter, and every text when no language was
    learned get `und` with score 0. Texts under three bytes get the first
    language with an even share. With `reject_unknown`, texts in no learned
    language get `und` too; otherwise they get the nearest one.
    """
    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc in texts:
            if not names or doc is None or not any(map(str.isalpha, doc)):
                rows.append((UNDETERMINED, 0.0, [], []))
                continue
            data = doc.lower().encode()
            if len(data) < 3:
                rows.append((names[0], 1 / len(names), names, [1 / len(names)] * len(names)))
                continue
            if reject_unknown and is_unknown(data, profiles):
                rows.append((UNDETERMINED, 0.0, [], []))
                continue
            chosen, share = infer(data, profiles)
            rows.append((names[chosen[0]], min(1.0, float(share[0])), [names[i] for i in chosen], share.tolist()))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "shares"])

    return predict(text)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of documents that are not held out."""
    docs = read_documents(spark, base_dir)
    held_out = fold("doc_id", 3) == 1
    names, profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       predict_language("text", names, profiles).alias("p")).select("doc_id", "held_out", "p.*")


def keep_identified(docs: DataFrame, names: list[str], profiles: np.ndarray, min_score: float = 0.3) -> DataFrame:
    """Rows whose text has an identified main language; all columns stay as they are."""
    found = predict_language(F.col("text"), names, profiles, reject_unknown=True)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
