"""License detection with ordered signature rules, in SQL functions only.

A rule is a regular expression over the text's words. Rules are characteristic
sentences of the licenses themselves, and license names in a list of phrasings,
from explicit identifiers down to bare mentions. A rule runs only on texts that contain its keyword. Where the
found intervals overlap, one that lies within another is dropped, and of equal
intervals the rule of higher priority stays.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import lower_ascii, read_documents

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Any version number behind a name, so that a name without a rule for its version still covers the number.
ANY = "(?:(?: version| v)? ?[0-9]+(?: [0-9]+)?)?"

# Label, and the license's names as expressions over lower-case words. Names with a version come before plain ones.
LICENSES = [
    ("mit", "mit", "mit x11", "expat"),
    ("mit-0", "mit 0", "mit no attribution"),
    ("apache-1.1", "apache(?: software)? license(?: version| v)? ?1 1", "apache(?: version| v)? ?1 1"),
    ("apache-2", "apache(?: software)? license(?: version| v)? ?2(?: 0)?", "apache(?: version| v)? ?2(?: 0)?", "asl 2(?: 0)?"),
    ("apache", f"apache(?: software)? license{ANY}", "apache"),
    ("gpl-2", "(?:gnu )?general public license(?: version| v)? ?2(?: 0)?", "(?:gnu )?gpl(?: version| v)? ?2(?: 0)?", "(?:gnu )?gplv2(?: 0)?"),
    ("gpl-3", "(?:gnu )?general public license(?: version| v)? ?3(?: 0)?", "(?:gnu )?gpl(?: version| v)? ?3(?: 0)?", "(?:gnu )?gplv3(?: 0)?"),
    ("gpl", f"(?:gnu )?general public license{ANY}", f"(?:gnu )?gpl{ANY}"),
    ("lgpl-2.1", "(?:gnu )?lesser general public license(?: version| v)? ?2 1", "(?:gnu )?lgpl(?: version| v)? ?2 1", "(?:gnu )?lgplv2 1"),
    ("lgpl-3", "(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?", "(?:gnu )?lgpl(?: version| v)? ?3(?: 0)?", "(?:gnu )?lgplv3(?: 0)?"),
    ("lgpl", f"(?:gnu )?(?:lesser|library) general public license{ANY}", f"(?:gnu )?lgpl{ANY}", f"(?:gnu )?lesser gpl{ANY}"),
    ("agpl-3", "(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?", "(?:gnu )?agpl(?: version| v)? ?3(?: 0)?", "(?:gnu )?agplv3(?: 0)?"),
    ("agpl", f"(?:gnu )?affero general public license{ANY}", f"(?:gnu )?agpl{ANY}", f"(?:gnu )?affero gpl{ANY}"),
    ("gfdl", f"(?:gnu )?free documentation license{ANY}", f"(?:gnu )?gfdl{ANY}"),
    ("bsd-2", "(?:simplified|freebsd|2 clause|two clause) bsd", "bsd 2 clause"),
    ("bsd-3", "(?:modified|revised|new|3 clause|three clause) bsd", "bsd 3 clause"),
    ("bsd-4", "(?:original|4 clause|four clause) bsd", "bsd 4 clause"),
    ("bsd", "bsd", "bsd style"),
    ("0bsd", "0bsd", "zero clause bsd"),
    ("isc", "isc", "internet systems consortium"),
    ("mpl-1.1", "mozilla public license(?: version| v)? ?1 1", "mpl(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla public license(?: version| v)? ?2(?: 0)?", "mpl(?: version| v)? ?2(?: 0)?"),
    ("mpl", f"mozilla public license{ANY}", f"mpl{ANY}"),
    ("epl-1", "eclipse public license(?: version| v)? ?1(?: 0)?", "epl(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse public license(?: version| v)? ?2(?: 0)?", "epl(?: version| v)? ?2(?: 0)?"),
    ("epl", f"eclipse public license{ANY}", f"epl{ANY}"),
    ("cddl", f"common development and distribution license{ANY}", f"cddl{ANY}"),
    ("eupl", f"european union public licen[cs]e{ANY}", f"eupl{ANY}"),
    ("artistic-2", "artistic license(?: version| v)? ?2(?: 0)?", "artistic 2 0"),
    ("artistic", f"artistic license{ANY}", "perl artistic", "artistic"),
    ("boost", f"boost software license{ANY}", "bsl 1 0", "boost"),
    ("zlib", "zlib", "zlib libpng"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", f"wtfpl{ANY}", "do what the fuck you want to public license"),
    ("python", f"python software foundation license{ANY}", f"psf license{ANY}", "psf", "python software foundation"),
    ("ofl", f"sil open font license{ANY}", f"open font license{ANY}", f"ofl{ANY}"),
    ("odbl", f"open database license{ANY}", f"odbl{ANY}"),
    ("ms-pl", "microsoft public license", "ms pl"),
    ("afl", f"academic free license{ANY}", f"afl{ANY}"),
    ("sspl", f"server side public license{ANY}", f"sspl{ANY}"),
    ("busl", f"business source license{ANY}", "busl 1 1"),
    ("openssl", "openssl"),
    ("postgresql", "postgresql"),
    ("php", f"php license{ANY}", f"php{ANY}"),
    ("ncsa", "university of illinois ncsa open source license", "ncsa"),
    ("cc0", "cc0(?: 1 0)?", "cc0 universal", "creative commons zero(?: 1 0)?"),
    ("cc-by", "cc by(?: [1-4] [05])?", "cc by international"),
    ("cc-by-sa", "cc by sa(?: [1-4] [05])?", "cc by sa international"),
    ("cc-by-nd", "cc by nd(?: [1-4] [05])?", "cc by nd international"),
    ("cc-by-nc", "cc by nc(?: [1-4] [05])?", "cc by nc international"),
    ("cc-by-nc-sa", "cc by nc sa(?: [1-4] [05])?", "cc by nc sa international"),
    ("cc-by-nc-nd", "cc by nc nd(?: [1-4] [05])?", "cc by nc nd international"),
    ("cc-by", "creative commons attribution(?: [1-4] [05])?", "creative commons by"),
    ("cc-by-sa", "creative commons attribution share ?alike", "creative commons by sa"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:s|atives)", "creative commons by nd"),
    ("cc-by-nc", "creative commons attribution non ?commercial", "creative commons by nc"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "creative commons by nc sa"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:s|atives)", "creative commons by nc nd"),
    ("proprietary", "proprietary", "commercial proprietary"),
]

# Phrasings around a name, the surest first, with the confidence they give.
PHRASINGS = [
    ("spdx license identifier {}", 1.0),
    ("(?:licensed|released|distributed|published|available|provided|covered) under (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 0.95),
    ("subject to (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 0.9),
    ("governed by (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 0.9),
    ("licen[cs]e {}", 0.8),
    ("{}(?: public)? licen[cs]e", 0.7),
]

# Names with one of these words mean a license wherever they stand.
UNMISTAKABLE = re.compile("licen|gpl|gfdl|wtfpl|creative commons")
BARE = 0.6

# Up to 250 words between two sentences of one license.
GAP = "(?:[^ ]+ ){0,250}?"
BSD = "redistribution and use in source and binary forms"
MIT = "permission is hereby granted free of charge"
ISC = "permission to use copy modify"
FSF = "(?: as)? published by the free software foundation(?: either)? version"

# Label and characteristic sentences of the license's own text or of the notice it asks for. Where licenses
# begin alike, the sentence of the rarer one reaches further and so covers the common beginning.
SENTENCES = [
    ("bsd", BSD),
    ("bsd-2", f"{BSD} {GAP}provided with the distribution this software is provided"),
    ("bsd-3", f"{BSD} {GAP}(?:neither the names? of|the names? of the author may not|may not be used to endorse)",
     "neither the name of (?:[^ ]+ ){1,20}?nor the names of its contributors may be used to endorse"),
    ("bsd-4", f"{BSD} {GAP}all advertising materials mentioning features {GAP}endorse or promote products"),
    ("apache-1.1", f"{BSD} {GAP}the end user documentation included with the redistribution {GAP}may not be called"),
    ("mit", MIT, "the above copyright notice and this permission notice shall be included in all copies or substantial portions"),
    ("mit-0", f"{MIT} {GAP}furnished to do so the software is provided"),
    ("boost", f"{MIT} to any person or organization obtaining a copy"),
    ("ofl", f"{MIT} to any person obtaining a copy of the font software"),
    ("isc", ISC),
    ("0bsd", f"{ISC} and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("hpnd", f"{ISC} and distribute this software and its documentation"),
    ("zlib", "the origin of this software must not be misrepresented",
     "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "this is free and unencumbered software"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable",
     "apache license version 2 0 january 2004"),
    ("gpl-2", f"gnu general public license{FSF} 2", "the licenses for most software are designed to take away your freedom",
     "gnu general public license version 2 june 1991"),
    ("gpl-3", f"gnu general public license{FSF} 3", "the gnu general public license is a free copyleft license for software",
     "gnu general public license version 3 29 june 2007"),
    ("lgpl-2.1", f"gnu lesser general public license{FSF} 2 1"),
    ("lgpl-3", f"gnu lesser general public license{FSF} 3",
     "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("lgpl", f"gnu library general public license{FSF} 2"),
    ("agpl-3", f"gnu affero general public license{FSF} 3", "the gnu affero general public license is a free copyleft license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("artistic-2", "this license establishes the terms under which a given free software package may be copied"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("python", "agreement is between the python software foundation"),
    ("cc0", "waived all copyright and related or neighboring rights"),
    ("json", "the software shall be used for good not evil"),
    ("proprietary", "unauthorized copying of this file"),
]
SENTENCE = 0.98
OPEN, CLOSE = "\u0001", "\u0002"


def required_words(pattern: str) -> list[str]:
    """Words, or beginnings of words, that every match contains: those outside groups, classes and options."""
    outside = re.sub(r"\[[^]]*\]", " ", pattern)
    while (inner := re.sub(r"\([^()]*\)(?:[?*]|\{[^}]*\})*", " ", outside)) != outside:
        outside = inner
    return re.findall("[a-z0-9]{2,}", re.sub(r".\?", " ", outside))


def keyword(pattern: str) -> str:
    """The longest required word, if possible none that most licenses share."""
    return max(required_words(pattern), key=lambda w: (w not in ("license", "licen", "public", "general", "software"), len(w)))


def signature_rules() -> list[tuple[str, str, str, int, float, bool]]:
    """(keyword, label, pattern, priority, confidence, is_phrase): a higher priority wins."""
    rules = [(p, label, p, 1.0, True) for p, label in PHRASES.items()]
    rules += [(keyword(p), label, p, SENTENCE, False) for label, *sentences in SENTENCES for p in sentences]
    names = [(label, name) for label, *names in LICENSES for name in names]
    for phrasing, confidence in PHRASINGS:
        rules += [(keyword(name), label, phrasing.format(f"(?:{name})"), confidence, False) for label, name in names]
    rules += [(keyword(name), label, name, BARE, False) for label, name in names if UNMISTAKABLE.search(name)]
    return [(key, label, pattern, len(rules) - place, *rest)
            for place, (key, label, pattern, *rest) in enumerate(rules)]


def gate_words() -> list[str]:
    """A few words of which every match of every rule contains at least one; they are cheap to look for."""
    uncovered = [{key, *(w for w in required_words(pattern) if len(w) > 4)} for key, _, pattern, *_ in signature_rules()]
    parts = {"licen"}.union(*uncovered)
    chosen = []
    while uncovered:
        covers = {part: sum(any(part in w for w in words) for words in uncovered) for part in parts}
        chosen.append(max(covers, key=lambda part: (covers[part], len(part), part)))
        uncovered = [words for words in uncovered if not any(chosen[-1] in w for w in words)]
    return chosen


def spaced_words(text: Column) -> Column:
    """Lower-cased words with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(
        lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def found_intervals(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """(words, label, priority, confidence, is_phrase, first, last) for every match in distinct `words` texts."""
    keywords = F.array(*(F.lit(k) for k in sorted({r[0] for r in signature_rules()})))
    present = F.filter(keywords, lambda k: F.contains(F.col("words"), k))
    marked = F.regexp_replace("words", F.col("pattern"), F.lit(f" {OPEN}$1{CLOSE}"))
    # Most rules fail on a required word or on the first search, before anything is marked and split.
    matched = (texts.withColumn("keyword", F.explode(present)).join(F.broadcast(rules), "keyword")
               .where(F.contains("words", "required") & F.rlike("words", F.col("pattern")))
               .withColumn("marked", F.split(F.trim(marked), " ")))

    def places(hit) -> Column:
        return F.filter(F.transform("marked", lambda w, i: F.when(hit(w), i)), F.isnotnull)

    spans = F.arrays_zip(places(lambda w: F.startswith(w, F.lit(OPEN))).alias("first"),
                         places(lambda w: F.endswith(w, F.lit(CLOSE))).alias("last"))
    return matched.select("id", "label", "priority", "confidence", "is_phrase", F.inline(spans).alias("first", "last"))


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The base columns describe the phrases alone. `labels` adds what the rules
    find; `score` is the confidence of the surest detection, 0 without any.
    NULL counts as empty. Equal texts are searched once.
    """
    rules = docs.sparkSession.createDataFrame(
        [(key, keyword(pattern), label, f" ({pattern})(?= )", *rest) for key, label, pattern, *rest in signature_rules()],
        "keyword string, required string, label string, pattern string, priority int, confidence double, is_phrase boolean")
    words = F.col("words")
    # As the element of an array, the words are made once and not again for every gate word.
    gate = F.exists(F.array(words), lambda w: reduce(or_, (F.contains(w, F.lit(part)) for part in gate_words())))
    rows = docs.select(F.col(doc_id).alias("doc_id"), spaced_words(F.col(text)).alias("words"))
    candidates = rows.where(gate).select("words").distinct().select("words", F.sha2(words.cast("binary"), 256).alias("id"))
    found = found_intervals(candidates, rules)
    before = (Window.partitionBy("id").orderBy("first", F.desc("last"), F.desc("priority"))
              .rowsBetween(Window.unboundedPreceding, -1))
    judged = found.withColumn("stays", F.col("is_phrase") | (F.col("last") > F.coalesce(F.max("last").over(before), F.lit(-1))))
    base = F.when(F.col("is_phrase"), F.col("first"))
    per_text = judged.where("stays").groupBy("id").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("confidence").alias("score"))
    # Texts without a candidate get a key of their own, so that they do not meet in one task of the join.
    key = F.when(gate, F.sha2(words.cast("binary"), 256)).otherwise(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    count = F.length(words) - F.length(F.replace(words, F.lit(" "))) - 1
    counted = rows.select("doc_id", key.alias("id"), F.when(words == "  ", 0).otherwise(count).cast("long").alias("n_words"))
    return counted.join(per_text, "id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_documents(spark, base_dir))
