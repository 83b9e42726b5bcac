"""Periodic runs: stretches of words that repeat the same few words over and over.

Two words `lag` apart lie on a diagonal of the text compared with itself, and a
run of period p is a long stretch of equal words on diagonal p. Runs are found
by seeds: the shortest overlap that a run of the periods p to 2p - 1 guarantees
is the length of the word windows indexed for them. Each window is paired with
its next occurrence in the document, which inside a run is exactly one period
away, so the pairs stay as few as the words. A pair is extended both ways along
its diagonal unless an earlier extension there has covered it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are searched together up to about this many characters.
TOGETHER = 4_000_000
RUN = "struct<start:long,length:long,period:long>"


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers for windows made of two halves: equal where both halves are, 0 for windows that occur only once."""
    names = np.zeros(len(left), np.int64)
    at = np.flatnonzero((left > 0) & (right > 0))
    if len(at):
        both = left[at] * (int(right.max()) + 1) + right[at]
        _, number, times = np.unique(both, return_inverse=True, return_counts=True)
        names[at] = np.where(times[number] > 1, number + 1, 0)
    return names


def window_names(words: np.ndarray, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
    """(p, names of the windows of overlap * p words) for p = 1, 2, 4, ... while any window occurs twice.

    Windows of doubling length are joined from two halves, the others from two that overlap.
    """
    doubled, width, p = words, 1, 1
    while True:
        wanted = overlap * p
        while 2 * width <= wanted:
            doubled = joined_names(doubled[:-width], doubled[width:])
            width *= 2
        shift = wanted - width
        names = joined_names(doubled[:-shift], doubled[shift:]) if shift else doubled
        if not names.any():
            return
        yield p, names
        p *= 2


def equal_from(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of `a` and `b` are equal."""
    done, step, end = 0, 32, min(len(a), len(b))
    while done < end:
        differ = np.flatnonzero(a[done:min(done + step, end)] != b[done:min(done + step, end)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return end


def find_runs(words: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs with at least `least` words and `times` periods, by start and period.

    `words` are positive numbers, equal only for equal words of one document.
    A window of at least 2p - 2 words cannot recur within a run sooner than
    after its period, hence `times` of at least 3.
    """
    runs = []
    for p, names in window_names(words, times - 1):
        seen = np.flatnonzero(names)
        seen = seen[np.argsort(names[seen], kind="stable")]
        lag = np.diff(seen)
        pair = (names[seen[1:]] == names[seen[:-1]]) & (lag >= p) & (lag < 2 * p)
        at, lag = seen[:-1][pair], lag[pair]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        # Neighbours on one diagonal belong to one stretch: its first pair stands for all.
        first = np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0)) if len(at) else np.zeros(0, bool)
        covered: dict[int, int] = {}
        for i, q in zip(at[first].tolist(), lag[first].tolist()):
            if i < covered.get(q, 0):
                continue
            start = i - equal_from(words[:i][::-1], words[:i + q][::-1])
            end = i + q + equal_from(words[i:], words[i + q:])
            covered[q] = end - q
            if end - start >= max(least, times * q):
                runs.append((start, end - start, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_texts(texts: list[str | None], least: int, times: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs, and its words without those that only repeat a run's first period."""
    numbers = count(1).__next__
    documents = [(text or "").encode().split() for text in texts]
    coded = []
    for words in documents:
        known: dict[bytes, int] = defaultdict(numbers)
        coded.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    starts = np.cumsum([0, *map(len, coded)])
    runs = find_runs(np.concatenate(coded), least, times)
    owner = np.searchsorted(starts, [r[0] for r in runs], side="right") - 1
    found = defaultdict(list)
    for document, (start, length, period) in zip(owner.tolist(), runs):
        found[document].append((start - int(starts[document]), length, period))
    for i, words in enumerate(documents):
        if i in found:
            keep = np.ones(len(words), bool)
            for start, length, period in found[i]:
                keep[start + period:start + length] = False
            words = [words[k] for k in np.flatnonzero(keep)]
        yield found.get(i, []), b" ".join(words).decode()


def periodic_runs(text: str | Column, least: int = 6, times: int = 4) -> Column:
    """Struct (runs, collapsed) of a text.

    runs: (start, length, period) of every stretch of at least `least` words
    and `times` smallest periods that cannot be extended. collapsed: the words
    joined by single spaces, without those that lie in a run after its first
    period. Words are separated by ASCII white space; NULL has none.
    """
    if times < 3:
        raise ValueError("a run needs at least three periods")

    @F.pandas_udf(f"runs array<{RUN}>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple[list, str]] = []
        held: list[str | None] = []
        size = 0
        for item in texts:
            held.append(item)
            size += len(item or "")
            if size >= TOGETHER:
                rows += collapse_texts(held, least, times)
                held, size = [], 0
        if held:
            rows += collapse_texts(held, least, times)
        runs = [[dict(zip(("start", "length", "period"), r)) for r in found] for found, _ in rows]
        return pd.DataFrame({"runs": runs, "collapsed": [c for _, c in rows]})

    return search.asNondeterministic()(text)  # so that the optimizer never computes it twice


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, runs, collapsed (see `periodic_runs`). Repeated and NULL ids stay as they are."""
    return docs.select(F.col(doc_id).alias("doc_id"), periodic_runs(F.col(text), least, times).alias("found")).select(
        "doc_id", "found.*")


def run_summary(docs: DataFrame) -> DataFrame:
    """What is periodic in every document.

    doc_id, n_runs; start, length, period and exponent_milli (1000 * length / period) of the
    longest run, NULL without one; digests of all runs and of the collapsed text.
    """
    by_length = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", by_length)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
