import hashlib
import string

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm import exact_dedup
from reviewlens.llm.exact_dedup import build_index, chain_copies, mark_exact_copies, split_buckets
from tests.llm.rows import ODD, table, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(texts):
    normal = [(t or "").translate(LOWER) for t in texts]
    last = {t: i for i, t in enumerate(normal)}
    return {i: (last[t], normal.count(t), last[t] == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(normal)}


def test_groups_match_a_dictionary_of_texts(spark):
    texts = ODD + [words(k % 7, 30) for k in range(40)] + ["É", "é"]
    got = {r[0]: tuple(r[1:]) for r in mark_exact_copies(table(spark, texts)).collect()}
    assert got == expected(texts)


def test_empty_table(spark):
    assert mark_exact_copies(table(spark, [])).count() == 0


def test_only_overfull_buckets_split():
    sizes = np.array([9, 9, 0, 0, 1, 1, 1, 1])
    assert split_buckets(sizes, 10).tolist() == [0, 1, 2, 2, 4, 4, 4, 4]
    assert split_buckets(np.array([50, 0, 0, 0]), 10).tolist() == [0, 1, 2, 2]
    assert split_buckets(sizes, 100).tolist() == [0] * 8


def test_texts_that_share_a_key_stay_apart(spark):
    rows = [(1, 7, b"a"), (2, 7, b"b"), (3, 7, b"a"), (None, 7, b"b"), (9, -7, b"a"), (None, 5, b"c")]
    _, index = build_index(spark.createDataFrame(rows, "doc_id long, key long, body binary"), capacity=1)
    sha = {hashlib.sha256(t).hexdigest(): t for t in (b"a", b"b", b"c")}
    got = sorted((r["key"], sha[r["text_sha256"]], r["keep_id"], r["group_size"]) for r in index.collect())
    assert got == [(-7, b"a", 9, 1), (5, b"c", None, 1), (7, b"a", 3, 2), (7, b"b", 2, 2)]


@pytest.mark.parametrize("held", [0, 500, 1 << 20])
def test_sorted_rows_combine_fully_however_little_is_held(monkeypatch, held):
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", held)
    rows = [(k // 6, b"x" * (k % 2), {"id": k % 5 or None, "row": k}, 1) for k in range(60)]
    schema = pa.schema([("key", pa.int64()), ("body", pa.binary()),
                        ("keep_id", pa.struct([("id", pa.int64()), ("row", pa.int64())])), ("group_size", pa.int64())])
    batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows[a:a + 7]], schema) for a in range(0, 60, 7)]
    got = {(r["key"], r["body"]): (r["keep_id"], r["group_size"]) for b in chain_copies(iter(batches)) for r in b.to_pylist()}
    want = {}
    for key, body, doc_id, _ in rows:
        want.setdefault((key, body), []).append(doc_id)
    assert got == {k: (max(ids, key=lambda i: (i["id"] or 0, i["row"])), 3) for k, ids in want.items()}
    assert sum(b.num_rows for b in chain_copies(iter(batches))) == 20
