"""SimHash near-duplicates: a binary-trie self-join of 64-bit fingerprints.

Two nodes of the trie are walked down together; every bit in which they part
uses up one unit of the Hamming budget, and the pair is dropped once the
budget is spent. Fingerprints within 3 bits agree fully on at least one of
four 16-bit blocks, so each fingerprint is placed in four tries, rotated to
start with another block: the first 16 levels allow no difference and cut the
tries into subtries that tasks join independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, saved
from reviewlens.operators.graph import connected_components

BLOCK = 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint over word shingles, repeats included; zero if there is no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    ones = np.zeros(64, np.int64)
    values = np.array(hashes, "<u8")
    for start in range(0, len(values), 8192):
        bits = np.unpackbits(values[start:start + 8192].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed long."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return compute(text)


def close_pairs(keys: np.ndarray, label: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of `keys` (sorted, distinct) that share the first block and differ in at most `budget` bits.

    Node pairs whose fingerprints all carry one `label` are skipped: they are linked already.
    """
    heads = np.flatnonzero(np.diff(keys >> np.uint64(64 - BLOCK), prepend=~keys[:1] >> np.uint64(64 - BLOCK)))
    run_end = np.append(np.flatnonzero(np.diff(label)) + 1, len(keys))
    run_end = run_end[np.searchsorted(run_end, np.arange(len(keys)), side="right")]
    a0 = b0 = heads
    a1 = b1 = np.append(heads[1:], len(keys))
    spent = np.zeros(len(heads), np.int8)
    left, right = [], []
    for bit in range(63 - BLOCK, -2, -1):
        linked = (run_end[a0] >= a1) & (run_end[b0] >= b1) & (label[a0] == label[b0])
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        ends = single & ~linked & (a0 != b0)
        i, j = a0[ends], b0[ends]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= budget
        left.append(i[near])
        right.append(j[near])
        go = ~linked & ~single
        a0, a1, b0, b1, spent = a0[go], a1[go], b0[go], b1[go], spent[go]
        if not len(a0):
            break
        zeros = np.append(0, np.cumsum(~(keys >> np.uint64(bit)).astype(np.uint8) & 1, dtype=np.int64))
        am, bm = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        twin = a0 == b0  # a node paired with itself: its two mixed pairs are the same
        nodes = [np.concatenate(x) for x in zip(
            (a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
            tuple(x[~twin] for x in (am, a1, b0, bm, spent + 1)))]
        live = (nodes[1] > nodes[0]) & (nodes[3] > nodes[2]) & (nodes[4] <= budget)
        a0, a1, b0, b1, spent = (x[live] for x in nodes)
    return np.concatenate(left), np.concatenate(right)


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Joins the clusters that the pairs (i, j) link; a cluster is labelled with its smallest index."""
    while True:
        a, b = label[i], label[j]
        if (a == b).all():
            return label
        label = label.copy()
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def link_subtries(keys: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (key, first key of its cluster) that connect exactly what pairs within `budget` bits connect.

    The budget grows bit by bit, so dense clusters are joined by their closest
    pairs and then skipped instead of being compared pair by pair.
    """
    label = np.arange(len(keys))
    for allowed in range(1, budget + 1):
        label = join_labels(label, *close_pairs(keys, label, allowed))
    linked = np.flatnonzero(label != np.arange(len(keys)))
    return keys[linked], keys[label[linked]]


def fingerprint_links(fingerprints: DataFrame, budget: int = 3) -> DataFrame:
    """Links (a, b) between the distinct longs of `fingerprints` that connect all those within `budget` (at most 3) bits."""
    if not 0 <= budget < 64 // BLOCK:
        raise ValueError("four blocks guarantee an equal one for at most 3 differing bits")
    value = F.col(fingerprints.columns[0])
    turned = [F.struct(F.lit(k).alias("turn"), F.shiftleft(value, k).bitwiseOR(F.shiftrightunsigned(value, 64 - k))
                       .alias("key")) if k else F.struct(F.lit(0).alias("turn"), value.alias("key"))
              for k in range(0, 64, BLOCK)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for turn in np.unique(rows[0]):
                keys = np.sort(rows[1][rows[0] == turn].view(np.uint64))
                back = [np.uint64((64 - int(turn)) % 64), np.uint64(int(turn))]
                ends = [(x << back[0] | x >> back[1] if turn else x).view(np.int64)
                        for x in link_subtries(keys, budget)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy()])
            # Rows come sorted, so all but the last subtrie of what is held are complete.
            held = np.concatenate([*kept, rows], axis=1)
            group = held[1] >> (64 - BLOCK)
            last = np.flatnonzero((group != group[-1]) | (held[0] != held[0][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut >= 50_000:
                yield from links(held[:, :cut])
                held = held[:, cut:]
            kept = [held]
        if kept:
            yield from links(kept[0])

    block = F.shiftright("key", 64 - BLOCK)
    return (fingerprints.select(F.inline(F.array(*turned)))
            .withColumn("block", block).repartition("turn", "block").drop("block")
            .sortWithinPartitions("turn", "key").mapInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 3,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links of at most
    `budget` differing bits. NULL and wordless texts have fingerprint zero and
    link like any other. Documents are reduced to distinct fingerprints first,
    so copies cost nothing in the join. A component whose doc_ids are all NULL has a NULL id.
    """
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "simhash")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fp"), budget), "a", "b")
    member = (distinct.join(groups.select(F.col("node").alias("fp"), F.col("component_id").alias("root")), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                           "component_id")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_documents(spark, base_dir))
