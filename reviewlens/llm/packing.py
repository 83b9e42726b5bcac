"""Best-fit packing of pieces into sequences, planned on the histogram of their lengths.

The plan works on counts, never on documents: pieces of one length fill the
tightest open sequences, many sequences at a time. Each piece then takes the
planned slot that has its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, saved
from reviewlens.llm.token_ids import token_pieces, tokenizer_json

BLOCK_ROWS = 50_000


def plan_slots(histogram: Iterable[tuple[int, int]], capacity: int) -> pd.DataFrame:
    """Slots as runs (length, rank, n, sequence_id, offset), best fit over lengths from long to short.

    Run item i is the piece of rank `rank + i` and goes to sequence
    `sequence_id + i` at `offset`. The number of runs depends on the capacity, not on the number of pieces.
    """
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # free room -> runs of sequences
    slots, sequences = [], 0
    for length, count in sorted(histogram, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} does not fit into sequences of {capacity}")
        rank, room = 0, length
        while rank < count:
            while room <= capacity and not rooms[room]:
                room += 1
            if room > capacity:  # nothing open fits: start new sequences, each filled with this length
                first, free, open_ = sequences, capacity, -(-(count - rank) // (capacity // length))
                sequences += open_
            else:
                (first, open_), free = rooms[room].pop(), room
            n = min(open_, count - rank)
            slots.append((length, rank, n, first, capacity - free))
            rank += n
            if n < open_:
                rooms[free].append((first + n, open_ - n))
            if free > length:
                rooms[free - length].append((first, n))
            if free >= 2 * length:  # the sequences just used may now be the tightest
                room = min(room, free - length)
    return pd.DataFrame(slots, columns=["length", "rank", "n", "sequence_id", "offset"], dtype=np.int64)


def ranked(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Adds `rank`, counted from 0 among the rows of one length.

    Ranks are counted within blocks of rows and shifted by the counts of the
    blocks before, so that a length shared by a third of all rows is ranked by many tasks.
    """
    blocks = max(1, -(-pieces.count() // BLOCK_ROWS))
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    counts = dealt.groupBy("length", "_block").count()
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("length", "_block").orderBy(*order)
    return (dealt.withColumn("rank", F.row_number().over(within).cast("long") - 1)
            .join(shifts, ["length", "_block"])
            .withColumn("rank", F.col("rank") + F.col("_shift")).drop("_block", "_shift"))


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` of 1 to `capacity`; sequences are gapless from 0.

    `order` names columns that tell the rows apart; rows equal in all of them
    are interchangeable. `pieces` is read several times, so pass a saved table.
    """
    histogram = [(r["length"], r["count"]) for r in pieces.groupBy("length").count().collect()]  # <= capacity rows
    plan = plan_slots(histogram, capacity).sort_values(["length", "rank"])
    first = np.searchsorted(plan["length"], np.arange(capacity + 2))
    starts, runs = plan["rank"].to_numpy(), plan[["rank", "sequence_id", "offset"]].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), np.int64)
        for value, rows in length.groupby(length).groups.items():
            low, high = first[value], first[value + 1]
            at[rows] = low + np.searchsorted(starts[low:high], rank[rows], side="right") - 1
        run = runs[at]
        return pd.DataFrame({"sequence_id": run[:, 1] + rank.to_numpy() - run[:, 0], "offset": run[:, 2]})

    placed = ranked(pieces, order).withColumn("_slot", slot("length", "rank"))
    return placed.select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    NULL texts count as empty and take one token, the closing id 0. Only
    documents longer than `capacity` are cut. Rows that repeat a doc_id are packed like any other.
    """
    pieces = token_pieces(docs, tokenizer_json(tokenizer_dir), capacity)
    pieces = saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(pieces, capacity, ["doc_id", "piece", "ids_crc32"])


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_documents(spark, base_dir))
