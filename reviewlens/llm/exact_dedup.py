"""Exact deduplication through an extendible-hash index of distinct texts in shared files.

The directory starts as one bucket and doubles while a bucket holds more than
its capacity, splitting only the overfull ones. A bucket covers a range of
64-bit keys and belongs to one task, which chains the texts that share a key
and compares their bytes, so colliding texts stay apart. Copies are combined
the same way where they are read, before anything is shuffled. Documents look
up their group through their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import lower_ascii, read_documents, saved

DIRECTORY_BITS = 16
HELD_BYTES = 32 << 20


def split_buckets(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every directory slot, given the entries per slot (a power of two of them).

    A bucket is named by its first slot. Buckets over capacity split at the
    next bit until they fit or reach a single slot, whose entries then form
    longer chains.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    bucket = np.zeros(len(sizes), np.int64)
    width = len(sizes)
    while width > 1:
        starts = np.unique(bucket)
        ends = np.append(starts[1:], len(sizes))
        overfull = (ends - starts == width) & (before[ends] - before[starts] > capacity)
        if not overfull.any():
            break
        width //= 2
        for start in starts[overfull]:
            bucket[start + width:start + 2 * width] = start + width
    return bucket


def id_order(value: object) -> tuple:
    """Sort key that orders ids like Spark: NULL first, structs field by field."""
    return tuple(map(id_order, value.values())) if isinstance(value, dict) else (value is not None, value)


def chain_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine rows (key, body, keep_id, group_size) of equal key and bytes, as far as they are held together.

    Texts of at most about `HELD_BYTES` are held. The chain of the latest key
    always stays, so the rows of a key that arrive side by side end up as one row per text.
    """
    held: dict[int, list[list]] = {}
    size, schema = 0, None

    def emptied(chains: dict[int, list[list]]) -> pa.RecordBatch:
        rows = [(key, *entry) for key, chain in chains.items() for entry in chain]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for key, body, doc_id, n in zip(*(c.to_pylist() for c in batch.columns)):
            chain = held.setdefault(key, [])
            for entry in chain:
                if entry[0] == body:
                    entry[1] = max(entry[1], doc_id, key=id_order)
                    entry[2] += n
                    break
            else:
                chain.append([body, doc_id, n])
                size += len(body) + 200
            if size > HELD_BYTES and len(held) > 1:
                del held[key]
                yield emptied(held)
                held, size = {key: chain}, sum(len(entry[0]) + 200 for entry in chain)
    if held:
        yield emptied(held)


def slot_of(key: str) -> Column:
    """Directory slot: the leading bits of the key."""
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS).cast("int")


def build_index(docs: DataFrame, capacity: int = 500) -> tuple[DataFrame, DataFrame]:
    """The directory (slot, bucket) and the index entries (bucket, key, text_sha256, keep_id, group_size).

    Takes (doc_id, key, body) rows with binary bodies. A text that fills a
    third of the table reaches its owner as a few rows per task. The directory
    has 2**16 slots, which bounds what the driver receives and broadcasts.
    """
    rows = docs.select("key", "body", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    combined = saved(rows.mapInArrow(chain_copies, rows.schema), "combined-texts")
    sizes = np.zeros(1 << DIRECTORY_BITS, np.int64)
    for row in combined.groupBy(slot_of("key").alias("slot")).count().collect():
        sizes[row["slot"]] = row["count"]
    buckets = pa.table({"slot": np.arange(len(sizes), dtype=np.int32), "bucket": split_buckets(sizes, capacity)})
    directory = docs.sparkSession.createDataFrame(buckets)
    owned = (combined.withColumn("slot", slot_of("key")).join(F.broadcast(directory), "slot")
             .repartition("bucket").sortWithinPartitions("bucket", "key").select(*combined.columns))
    entries = owned.mapInArrow(chain_copies, rows.schema).withColumn("slot", slot_of("key"))
    return directory, saved(entries.join(F.broadcast(directory), "slot").select(
        "bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"), "hash-index")


def mark_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty. The largest doc_id of a group stays. Rows that repeat a doc_id with
    the same text share its fate; a NULL doc_id stays only if its whole group has none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), lower_ascii(F.col(text)).cast("binary").alias("body"))
    rows = rows.withColumn("key", F.xxhash64("body"))
    directory, index = build_index(rows)
    probes = rows.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"), slot_of("key").alias("slot"))
    found = probes.join(F.broadcast(directory), "slot").join(index, ["bucket", "key", "text_sha256"])
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical documents and the one that stays, for every document."""
    return mark_exact_copies(read_documents(spark, base_dir))
