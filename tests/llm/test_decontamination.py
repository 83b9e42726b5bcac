import random

import numpy as np

from reviewlens.llm import decontamination
from reviewlens.llm.decontamination import ItemFinder, contaminated, edit_distance, item_sets, keep_uncontaminated
from tests.llm.rows import ODD, table, words


def plain_distance(item, window):
    """Fewest edits from `item` to any run of words of `window`."""
    row = [0] * (len(window) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(window, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_matches_the_textbook_table():
    rng = np.random.default_rng(1)
    items, windows, sizes = rng.integers(1, 4, (50, 9)), rng.integers(1, 4, (50, 14)), rng.integers(1, 10, 50)
    got = edit_distance(items, sizes, windows)
    assert got.tolist() == [plain_distance(i[:n].tolist(), w.tolist()) for i, n, w in zip(items, sizes, windows)]


def test_items_are_found_exactly_and_edited(spark):
    items = [words(900 + k, 15 + 3 * k) for k in range(15)]
    rng, texts = random.Random(2), []
    for k, item in enumerate(items):
        edited = item.split()
        for _ in range(len(edited) // 10):
            edited[rng.randrange(len(edited))] = "zzz"
        texts += [f"{words(k, 80)} {item.upper()}, {words(k + 50, 30)}", f"{words(k, 30)} {' '.join(edited)}", words(k + 100, 400)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    docs = table(spark, texts + ODD)
    got = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()}
    assert got == {(3 * k + v, k) for k in range(15) for v in (0, 1)}
    kept = keep_uncontaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts) + len(ODD))) - {d for d, _ in got}


def test_recall_at_the_edit_budget():
    items = [words(700 + k, 40) for k in range(40)]
    finder, rng, found = ItemFinder(items), random.Random(3), 0
    for k, item in enumerate(items):
        edited = item.split()
        for at in rng.sample(range(40), 8):
            edited[at] = f"new{at}"
        found += any(i == k for i, _, _ in finder.find(f"{words(k, 50)} {' '.join(edited)} {words(k, 50)}"))
    assert found >= 36


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(table(spark, ["a b c"]), benchmark).count() == 0
    assert keep_uncontaminated(table(spark, []), benchmark).count() == 0


def test_items_in_scripts_without_spaces(spark):
    # Made-up benchmark questions in Chinese, Japanese and Thai, and one between typographic quotes.
    items = ["水在标准大气压下的沸点是多少摄氏度？", "日本で一番高い山の名前は何ですか。", "เมืองหลวงของประเทศไทยคือเมืองอะไร",
             "which river flows through the old town of the capital", "？！。"]
    texts = ["他问：水在标准大气压下的沸点是多少摄氏度，然后我们都笑了。", "先生は「日本で一番高い山の名前は何ですか」と聞きました。",
             "ครูถามว่าเมืองหลวงของประเทศไทยคือเมืองอะไรและนักเรียนตอบ", "“Which river flows through the old town of the capital”—nobody knew",
             "水在标准大气压下会沸腾。", "山の名前は知りません。", "ประเทศไทยมีเมืองมาก", "？！。"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in contaminated(table(spark, texts), benchmark).collect()}
    assert got == {(k, k, 0) for k in range(4)}


def test_every_item_is_searched_however_the_benchmark_is_cut(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 4)
    monkeypatch.setattr(decontamination, "BLOCK_CELLS", 2000)
    monkeypatch.setattr(item_sets, "__defaults__", (11, 3000))
    items = [words(300 + k, 12 + 7 * k) for k in range(25)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").repartition(3)
    assert len(list(item_sets(benchmark))) > 3
    docs = table(spark, [f"{words(k, 20)} {item} {words(k + 40, 20)}" for k, item in enumerate(items)] + [words(77, 200)])
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()} == {(k, k) for k in range(25)}
    assert [r["doc_id"] for r in keep_uncontaminated(docs, benchmark).collect()] == [25]


def test_repetitions_of_the_embedding_run_together(monkeypatch):
    item = words(5, 40)
    finder, calls, embed = ItemFinder([item]), [], ItemFinder.embed
    monkeypatch.setattr(ItemFinder, "embed", staticmethod(lambda *rows: calls.append(1) or embed(*rows)))
    # Five words in a row are shared, the rest is other text, so no repetition agrees early.
    assert finder.find(f"{words(6, 60)} {' '.join(item.split()[10:15])} {words(7, 60)}") == []
    assert finder.repetitions > 10 and 0 < len(calls) <= 4
