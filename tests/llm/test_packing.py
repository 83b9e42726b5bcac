import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import packing
from reviewlens.llm.packing import pack, pack_documents
from reviewlens.llm.token_matrices import best_fit_decreasing, token_matrices
from tests.llm.rows import ODD, table, words

TEXTS = ODD + [words(k, 5 + 7 * k) for k in range(60)] + ["it's 2024, <|endoftext|> isn't it? wide"]


def expected_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]


def gapless(rows, capacity):
    ends = {}
    for sequence, offset, length in sorted(rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= capacity
    return len(ends)


def test_pieces_hold_every_id_and_sequences_have_no_gaps(spark):
    rows = pack_documents(table(spark, TEXTS), 128).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    want = {(i, k // 128): (k, len(ids[k:k + 128]), zlib.crc32(np.array(ids[k:k + 128], "<u4").tobytes()))
            for i, ids in enumerate(expected_ids()) for k in range(0, len(ids), 128)}
    assert {k: (r["start"], r["length"], r["ids_crc32"]) for k, r in pieces.items()} == want and len(rows) == len(want)
    used = gapless([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 128)
    assert used <= 1.02 * sum(r["length"] for r in rows) / 128 + 1


def test_ranks_over_many_blocks_and_a_common_length(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 50)
    pieces = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 20 + 1).alias("length"))
    rows = pack(pieces.withColumn("length", F.col("length").cast("long")), 32, ["id"]).collect()
    assert len(rows) == 1000
    used = gapless([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 32)
    assert used <= 1.01 * sum(r["length"] for r in rows) / 32 + 1


def test_matrices_return_every_document(spark):
    rows = token_matrices(table(spark, TEXTS), capacity=100, rows=4, block_tokens=5000).collect()
    got = {}
    for r in rows:
        ids, positions = (np.frombuffer(r[c], "<u4") for c in ("ids", "positions"))
        assert len(ids) == r["sequences"] * r["capacity"] == r["segment_ends"][-1]
        for a, b, doc, start in zip([0, *r["segment_ends"]], r["segment_ends"], r["doc_ids"], r["starts"]):
            assert positions[a:b].tolist() == list(range(b - a))
            if start >= 0:
                got.setdefault(doc, {})[start] = ids[a:b].tolist()
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in got.items()} == dict(enumerate(expected_ids()))


def test_best_fit_takes_the_tightest_sequence():
    packed = best_fit_decreasing(np.array([6, 5, 3, 4, 2]), 10)
    assert packed == [[0, 3], [1, 2, 4]]


def test_empty_tables(spark):
    assert pack_documents(table(spark, []), 16).count() == 0
    assert token_matrices(table(spark, [])).count() == 0
