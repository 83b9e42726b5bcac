"""Every stage of the corpus pipeline with repeated rows, missing ids and texts, very long texts and empty tables."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from reviewlens.llm.common import saved
from tests.llm.rows import SCHEMA, words


def table(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, None, "k", 1, None) for i, t in rows], SCHEMA)


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is None, r))


def edited(text):
    found = text.split()
    found[len(found) // 2] = "changed"
    return " ".join(found)


LONG = words(9, 30_000)


def test_exact_deduplication_keeps_one_row_of_each_text(spark):
    a, b = words(1, 40), words(2, 40)
    rows = [(1, a), (1, a), (None, b), (None, LONG), (None, LONG), (4, LONG.upper()), (2, None), (3, ""), (5, "x"), (5, "y")]
    docs = table(spark, rows)
    got = pipeline.exact_deduplication(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == [(1, a), (3, ""), (4, LONG.upper()), (5, "x"), (5, "y"), (None, b)]


def test_simhash_deduplication_keeps_one_row_of_each_group(spark):
    a, b = words(1, 4000), words(2, 40)
    rows = [(1, a), (1, a), (1, edited(a)), (7, edited(a)), (None, b), (None, b), (None, LONG), (6, LONG), (2, None), (3, "")]
    docs = table(spark, rows)
    got = kept(pipeline.simhash_deduplication(spark, docs, ""))
    assert len(got) == 4 and {i for i, _ in got} == {1, 2, 6, None} and (None, b) in got


def test_decontamination_keeps_clean_rows_as_they_are(spark, tmp_out):
    item = words(50, 40, 5000)
    spark.createDataFrame([(1, item), (None, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    clean = [(1, words(1, 40)), (1, words(1, 40)), (None, words(2, 40)), (2, None), (3, ""), (4, LONG)]
    docs = table(spark, clean + [(1, item), (None, f"{words(3, 20)} {item}"), (8, f"{LONG} {item}")])
    assert kept(pipeline.benchmark_decontamination(spark, docs, tmp_out)) == kept(table(spark, clean))


def test_packing_places_every_row(spark):
    rows = [(1, "a b"), (1, "a b"), (None, words(1, 40)), (None, None), (3, ""), (4, LONG)]
    pieces = pipeline.best_fit_packing(spark, table(spark, rows), "").collect()
    assert sum(p.doc_id is None for p in pieces) == 2 and sum(p.doc_id == 1 for p in pieces) == 2
    assert sum(p.doc_id == 4 for p in pieces) > 10 and len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)


def test_language_identification_keeps_learned_languages(spark):
    rng = random.Random(1)
    texts = [(i, words(i, 60)) for i in range(80)] + [(3, words(3, 60)), (None, words(4, 60))]
    noise = [(100, "".join(chr(rng.randint(0x4E00, 0x9F00)) for _ in range(300))), (None, None), (101, ""), (102, "12 %")]
    docs = table(spark, texts).unionByName(table(spark, noise, None))
    got = pipeline.language_identification(spark, docs, "")
    assert kept(got) == kept(table(spark, texts))


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[s[0] for s in pipeline.STAGES])
def test_empty_table(spark, tmp_out, name, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    assert stage(spark, table(spark, []), tmp_out).count() == 0


def test_saved_texts_take_less_room_than_with_the_usual_compression(spark, tmp_path):
    docs = table(spark, [(k, words(k, 2000)) for k in range(40)]).coalesce(1)
    docs.write.parquet(f"{tmp_path}/usual")
    usual = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    files = [f.removeprefix("file://").removeprefix("file:") for f in saved(docs, "packed").inputFiles()]
    assert sum(os.path.getsize(f) for f in files) < 0.85 * usual
