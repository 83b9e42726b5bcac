"""Removal of long byte strings that occur more than once in a corpus.

Passages that may repeat are sorted as a collection of suffixes, column by
column: every round takes one byte more from each passage, re-sorts the
collection's Burrows-Wheeler order by that byte and updates the common prefix
of neighbours. A window is repeated if it shares its full width with a neighbour.

The text is cut so that this works in parts of bounded size. Every window is
assigned to the smallest hash of its 64-byte strings, its anchor. Equal
windows have equal anchors at the same place, so only passages that share an
anchor are sorted together, aligned at it. Where more passages share an anchor
than one sort takes, they are split by the bytes around it first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, saved, saved_in_buckets

ANCHOR = 64
CHUNK = 1 << 20
AT_ONCE = 16_000  # passages sorted at once
MIX = np.uint64(0x9E3779B97F4A7C15)
FILL = 255  # no UTF-8 text contains this byte


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if width > reach else values


def anchored_runs(data: bytes, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, first window, windows, place of the anchor) of all runs of windows with one anchor."""
    for begin in range(0, len(data) - width + 1, CHUNK - width):
        part = np.frombuffer(data[begin:begin + CHUNK - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        if len(part) < width:
            break
        for step in (1, 2, 4, 8, 16, 32):
            part = part[:-step] * np.uint64(pow(int(MIX), step, 2**64)) + part[step:]
        part = (part ^ part >> np.uint64(32)) * MIX
        # The place in the low bits makes the leftmost of equal hashes the anchor.
        part = part & ~np.uint64(CHUNK - 1) | np.arange(len(part), dtype=np.uint64)
        least = sliding_minimum(part, width - ANCHOR + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        count = np.diff(first, append=len(least))
        value = least[first]
        place = (value & np.uint64(CHUNK - 1)).astype(np.int64) - first
        yield (value >> np.uint64(20)).astype(np.int64), first + begin, count, place


def repeated_windows(passages: np.ndarray, width: int) -> np.ndarray:
    """For passages aligned in the rows of a matrix: which windows, by start column, equal that of another row."""
    columns = np.ascontiguousarray(passages.T)
    order, common = np.arange(len(passages)), np.zeros(len(passages), np.int32)
    found = np.zeros((len(columns) - width + 1, len(passages)), bool)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        by = np.argsort(symbols, kind="stable")
        bounds = np.flatnonzero(np.diff(symbols[by])) + 1
        longer = np.zeros_like(common)
        for a, b in zip([0, *bounds.tolist()], [*bounds.tolist(), len(by)]):
            if b - a > 1:  # neighbours under this symbol: one byte more than the least common prefix between them
                at = by[a:b]
                longer[a + 1:b] = np.minimum.reduceat(common[:at[-1] + 1], at[:-1] + 1) + 1
        order, common = order[by], longer
        if column < len(found):
            full = common >= width
            found[column, order[full | np.append(full[1:], False)]] = True
    return found.T


def intervals(flags: np.ndarray) -> list[list[int]]:
    """[first, end) of every run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2).tolist()


RUNS = "text_id binary, anchor long, digest binary, first long, windows int, place int"
FOUND = "anchor long, digest binary, spans array<array<int>>"


def find_runs(texts: DataFrame, width: int) -> DataFrame:
    """Runs of windows per distinct text, with a digest of the bytes they cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for text_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for anchor, first, count, place in anchored_runs(data, width):
                    columns[0] += [text_id] * len(first)
                    columns[2] += [xxhash.xxh3_128_digest(data[a:a + n + width - 1])
                                   for a, n in zip(first.tolist(), count.tolist())]
                    for k, values in ((1, anchor), (3, first), (4, count), (5, place)):
                        columns[k].append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), joined(columns[1], np.int64), pa.array(columns[2], pa.binary()),
                 *(joined(columns[k], t) for k, t in ((3, np.int64), (4, np.int32), (5, np.int32)))],
                names=["text_id", "anchor", "digest", "first", "windows", "place"])

    def joined(parts: list[np.ndarray], kind: type) -> pa.Array:
        return pa.array(np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind))

    return texts.select("text_id", "body").mapInArrow(cut, RUNS)


def sort_passages(passages: DataFrame, width: int, starts: int) -> DataFrame:
    """Repeated windows of passages (anchor, digest, windows, left, data), as spans counted from the passage's first.

    `left` is the column of the first window, among `starts` columns in which windows start.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def result(rows: list[dict]) -> Iterator[pa.RecordBatch]:
            matrix = np.full((len(rows), starts + width - 1), FILL, np.uint8)
            for k, row in enumerate(rows):
                matrix[k, row["left"]:row["left"] + len(row["data"])] = np.frombuffer(row["data"], np.uint8)
            flags = repeated_windows(matrix, width)
            spans = [intervals(f[r["left"]:][:r["windows"]]) for f, r in zip(flags, rows)]
            out = [{"anchor": r["anchor"], "digest": r["digest"], "spans": s} for r, s in zip(rows, spans) if s]
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("anchor", pa.int64()), ("digest", pa.binary()), ("spans", pa.list_(pa.list_(pa.int32())))]))

        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                held += batch.slice(start, AT_ONCE).to_pylist()
                cut = len(held)
                while cut and held[cut - 1]["anchor"] == held[-1]["anchor"]:
                    cut -= 1
                if cut >= AT_ONCE // 2:
                    yield from result(held[:cut])
                    held = held[cut:]
        if held:
            yield from result(held)

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, FOUND)


def in_shared_groups(passages: DataFrame) -> DataFrame:
    """The passages whose anchor has others too, with their number as `group`."""
    groups = passages.groupBy("anchor").agg(F.count(F.lit(1)).alias("group")).where("group > 1")
    return passages.join(groups, "anchor")


def split_passages(passages: DataFrame, width: int, starts: int) -> DataFrame:
    """Cuts passages in two by the column in which their windows start, `starts` columns each.

    All windows of a half have some bytes in common, more than the whole had.
    The hash of these bytes becomes the anchor, so only equal ones meet again.
    """
    first, end = F.greatest("left", F.col("half") * starts), F.least(F.expr("left + windows"), (F.col("half") + 1) * starts)
    cut = (passages.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
           .select(F.struct("anchor", "digest").alias("whole"), "anchor", "half", "data", (first - F.col("left")).alias("at"),
                   (end - first).alias("windows"), (first - F.col("half") * starts).alias("left"))
           .where("windows > 0").withColumn("data", F.expr(f"substring(data, at + 1, windows + {width - 1})")))
    common = F.expr(f"substring(data, {starts} - left, {width - starts + 1})")
    digest = F.unhex(F.md5(F.concat(F.col("left").cast("string").cast("binary"), F.lit(b" "), "data")))
    return cut.select("whole", "at", F.xxhash64("anchor", "half", common).alias("anchor"), digest.alias("digest"),
                      "windows", "left", "data")


def repeats_among(passages: DataFrame, width: int, starts: int, most: int = AT_ONCE) -> DataFrame:
    """(anchor, digest, spans) of different passages that share anchors; groups of more than `most` are split.

    A split ends at the latest when one column is left: then all passages of an anchor are the same window.
    """
    found = sort_passages(passages.where(F.col("group") <= most), width, starts)
    large = passages.where(F.col("group") > most)
    if large.isEmpty():
        return found
    starts = (starts + 1) // 2
    pieces = saved(split_passages(large, width, starts), "pieces")
    different = pieces.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("windows", "left", "data")))
    different = saved(different, "different-pieces")
    again = different.where("n > 1").select("anchor", "digest", F.array(F.array(F.lit(0), F.col("windows"))).alias("spans"))
    again = again.unionByName(repeats_among(saved(in_shared_groups(different), "shared-pieces"), width, starts, most))
    moved = F.transform("spans", lambda s: F.transform(s, lambda edge: edge + F.col("at")))
    return found.unionByName(
        pieces.select("whole", "at", "anchor", "digest").join(again, ["anchor", "digest"])
        .groupBy("whole").agg(F.flatten(F.collect_list(moved)).alias("spans")).select("whole.*", "spans"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(text_id, body, copies), stored in buckets of text_id so that later joins leave the texts in place."""
    size = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    copies = docs.groupBy("text_id").agg(F.first("body").alias("body"), F.count(F.lit(1)).alias("copies"))
    return saved_in_buckets(copies, "text_id", "distinct_texts", size)


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """(text_id, spans): starts [first, end) of windows that some other place of the corpus repeats."""
    runs = saved(find_runs(texts, width), "runs")
    passages = runs.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_id", "first", "windows", "place")).alias("one"))
    passages = saved(passages, "passages")
    cut = F.expr(f"substring(body, int(first) + 1, windows + {width - 1})")
    left = F.lit(width - ANCHOR) - F.col("place")
    different = saved(
        in_shared_groups(passages).select("anchor", "digest", "group", "one.*").join(texts, "text_id")
        .select("anchor", "digest", "group", "windows", left.alias("left"), cut.alias("data")), "different-passages")
    whole = passages.where("n > 1").select("anchor", "digest", F.array(F.array(F.lit(0), F.col("one.windows"))).alias("spans"))
    found = whole.unionByName(repeats_among(different, width, width - ANCHOR + 1))
    shifted = F.transform("spans", lambda s: F.struct((F.col("first") + s[0]).alias("first"), (F.col("first") + s[1]).alias("end")))
    return (runs.join(found, ["anchor", "digest"]).select("text_id", F.explode(shifted).alias("span"))
            .groupBy("text_id").agg(F.collect_list("span").alias("spans")))


def covered(spans: list[tuple[int, int]], width: int) -> list[list[int]]:
    """Maximal byte ranges covered by windows that start within the given ranges."""
    merged: list[list[int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end + width - 1)
        else:
            merged.append([first, end + width - 1])
    return merged


def remove_repeats(docs: DataFrame, width: int = 400, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, kept (the remaining bytes), removed (array of [start, end)), n_bytes.

    Removes every byte covered by a string of `width` bytes that also starts
    elsewhere, in the same or another document. All occurrences go; strings are
    judged on the input. NULL counts as empty. Every row counts as a document of its own, repeated ids included.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(body)).alias("text_id"), body.alias("body"))
    texts = distinct_texts(rows)

    @F.pandas_udf("n_bytes long, removed array<array<long>>, kept binary")
    def strip(bodies: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for data, n, starts in zip(bodies, copies, spans):
            pairs = [(s["first"], s["end"]) for s in starts] if starts is not None else []
            if n > 1 and len(data) >= width:
                pairs = [(0, len(data) - width + 1)]
            removed = covered(pairs, width)
            edges = [0, *(x for r in removed for x in r), len(data)]
            out.append((len(data), removed, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])

    stripped = texts.join(repeated_spans(texts, width), "text_id", "left").select(
        "text_id", strip("body", "copies", "spans").alias("s"))
    return rows.select("doc_id", "text_id").join(stripped, "text_id").select("doc_id", "s.*")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document consists of strings of 400 bytes that occur elsewhere, and what remains."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return remove_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
