import re

from reviewlens.llm.licenses import PHRASES, gate_words, required_words, scan_licenses, signature_rules
from tests.llm.rows import ODD, table, words

TEXTS = ODD + [
    "Released under the MIT License.", "Apache License, Version 2.0; CC-BY-NC. cc by nc cc by nc",
    "This work is licensed under the GNU General Public License, version 3.", "mit Lizenz und mit Liebe",
    f"{words(1, 30)} SPDX-License-Identifier: BSD-3-Clause", "the Apache License Version 20", "licence: expat",
]


def test_phrases_match_the_plain_rules(spark):
    got = {r["doc_id"]: r for r in scan_licenses(table(spark, TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(found))
                  if found[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"], got[i]["base_labels"]) == (
            len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert set(filter(None, got[i]["base_labels"].split(","))) <= set(got[i]["labels"].split(","))


def test_rules_add_labels_and_contained_detections_go(spark):
    got = {r["doc_id"] - len(ODD): (r["labels"], r["score"]) for r in scan_licenses(table(spark, TEXTS)).collect()}
    assert got[2] == ("gpl-3", 0.95)  # the plain "gpl" lies inside
    assert got[3] == ("", 0.0)
    assert got[4][0] == "bsd-3" and got[6][0] == "mit"
    assert len(signature_rules()) > 300


def test_own_texts_and_names_without_a_version(spark):
    # Beginnings of the licenses' own texts; the notices around them are made up for the test.
    forms = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    granted = "Permission is hereby granted, free of charge, to any person"
    cases = {
        forms: "bsd",
        f"{forms} provided that:\n * Neither the name of Ex nor the names of its contributors may be used to endorse": "bsd-3",
        granted: "mit", f"{granted} or organization obtaining a copy": "boost",
        "# Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
        "The origin of this software must not be misrepresented; you must not claim": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "released under the GPL": "gpl", "licensed under the GPL version 2": "gpl-2", "distributed under the LGPL": "lgpl",
        "GNU Library General Public License version 2": "lgpl", "licensed under the Apache License": "apache",
        "see the Mozilla Public License": "mpl", "GPLv3": "gpl-3", "subject to the terms of the AGPL": "agpl",
        "under the GNU General Public License as published by the Free Software Foundation; either version 2 of": "gpl-2",
        "the free software and the permission to modify forms under the apache helicopter": "",
    }
    got = dict(scan_licenses(table(spark, list(cases))).select("doc_id", "labels").collect())
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_every_rule_passes_the_gate():
    gate = gate_words()
    for key, _, pattern, *_ in signature_rules():
        assert any(part in word for part in gate for word in [key, *required_words(pattern)])


def test_no_python_in_the_plan(spark):
    plan = scan_licenses(table(spark, TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).count() == 0
