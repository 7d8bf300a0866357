"""Quality measures, secrets and licences against plain Python over small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import licenses, quality, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    held = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if held[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_python(spark, odd_docs):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choice(["a", "b", "c|", "\n", "d\n", "é"]) for _ in range(rnd.randint(0, 60)))
             for _ in range(300)]
    made = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(made)
    for r in quality.judged(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text), r.text


def test_rules_keep_prose_and_reject_lists_and_loops(spark):
    prose = " ".join(["The river rose in the night and the people of the town went up to the hill with"
                      f" lamp number {i} in their hands." for i in range(12)])
    rows = [(1, prose), (2, " | ".join(f"item{i}" for i in range(200))), (3, "buy now " * 200), (4, "too short")]
    kept = {r.doc_id: (r.base_failed, r.kept)
            for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[2] == (False, False)
    assert kept[3] == kept[4] == (True, False)
    varied = " ".join(f"The {a} of the {b} was in {c}." for a, b, c in
                      zip("abcdefghijklmnopqrstuvwx", "bcdefghijklmnopqrstuvwxy", "cdefghijklmnopqrstuvwxyz"))
    row = quality.judged(spark.createDataFrame([(5, varied)], "doc_id long, text string")).first()
    assert not row.base_failed


ASSIGN = re.compile("(?:" + "|".join("".join(f"[{c.upper()}{c}]" for c in k) for k in
                                      ("password", "passwd", "secret", "token")) + "|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
                    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[k], s, e) for s, k, e in sorted(found)]


def test_automaton_equals_regular_expressions():
    rnd = random.Random(5)
    scanner = secret_scan.Scanner()
    # Made-up fragments of credentials, glued together at random.
    parts = ["password", "PassWd", "secret", "token", "api_key", "apiKey", "'", '"', " ", ":", "=", "AKIA",
             "ABCDEFGH1234", "deadbeef", "0123456789abcdef", "é", "-", "abc", "\n", "gh", "_"]
    for _ in range(20_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25)))
        assert [s for s in scanner.spans(text) if s[0] in ("assign", "access", "hex")] == base_spans(text), text


def test_further_secrets_and_redaction(spark, odd_docs):
    # Made-up keys in the shapes of real ones.
    text = "ü ghp_" + "a1B2" * 9 + " and AIza" + "x_-9" * 9 + " end"
    scanner = secret_scan.Scanner()
    assert [(k, text[s:e]) for k, s, e in scanner.spans(text)] == [
        ("code_host", "ghp_" + "a1B2" * 9), ("maps_key", "AIza" + "x_-9" * 9)]
    key = "-----BEGIN RSA PRIVATE KEY-----\n" + "MIIB" * 20 + "\n-----END"
    assert [k for k, _, _ in scanner.spans(key)] == ["private_key"]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    cleaned = {r[0]: r[1] for r in docs.select("doc_id", secret_scan.redacted(F.col("text"))).collect()}
    assert cleaned == {1: "ü <secret> and <secret> end", 2: None, 3: ""}
    assert odd_docs.select(F.size(secret_scan.secret_spans(F.col("text")))).agg({"*": "count"}).first()[0] == odd_docs.count()


def test_patterns_must_end_in_a_run():
    with pytest.raises(ValueError):
        secret_scan.Scanner((secret_scan.Rule("bad", "abc", 3),))


def test_license_notices(spark, odd_docs):
    mit = licenses.TEMPLATES["MIT"][1]
    wrapped = re.sub(r"(.{40,60}) ", r"\1\n", mit)
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, f"Intro\n\n{wrapped}\n\nCode"),
            (3, "Licensed under CC BY-NC 4.0."), (4, "The license of the driver was under the seat."),
            (5, "licensed UNDER the apache license version 2.0")]
    found = {(r.doc_id, r.license) for r in licenses.license_notices(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT"), (2, "MIT"), (3, "CC-BY-NC-4.0"), (5, "Apache-2.0")}
    assert licenses.license_notices(odd_docs).count() == 0


def test_license_notices_among_other_words(spark):
    header = licenses.TEMPLATES["GPL-3.0"][1]
    comment = "/*\n * Sorts numbers.\n *\n * " + re.sub(r"(.{40,60}) ", r"\1\n * ", header) + "\n *\n * See the manual.\n */"
    rows = [(1, "Copyright 2024 Acme. Released under the MIT License."), (2, comment),
            (3, "Code: Released under the MIT License. Text: Licensed under CC BY 4.0. Enjoy."),
            (4, "The license was released under the bridge. " * 50)]
    found = [(r.doc_id, r.license, r.similarity, r.notices) for r in licenses.license_notices(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found) == [(1, "MIT", 1.0, 1), (2, "GPL-3.0", 1.0, 1), (3, "CC-BY-4.0", 1.0, 1), (3, "MIT", 1.0, 1)]


def test_license_headers_name_the_right_license(spark):
    gnu = ("This {} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published "
           "by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    bsd = ("Copyright (c) 2020, Acme\n\nRedistribution and use in source and binary forms, with or without\nmodification, "
           "are permitted provided that the following conditions are met:\n\n* Redistributions of source code must retain "
           "the above copyright notice, this\n  list of conditions and the following disclaimer.\n\n* Redistributions in "
           "binary form must reproduce the above copyright notice,\n  this list of conditions and the following disclaimer "
           "in the documentation\n  and/or other materials provided with the distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY "
           "THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
           "LIMITED TO, THE\nIMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE\nDISCLAIMED.")
    names = ("* Neither the name of Acme nor the names of its\n  contributors may be used to endorse or promote products "
             "derived from\n  this software without specific prior written permission.\n\n")
    texts = {
        "GPL-2.0": gnu.format("program", "General Public License", "2"),
        "GPL-3.0": gnu.format("program", "General Public License", "3"),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General Public\nLicense", "2.1"),
        "LGPL-3.0": gnu.format("program", "Lesser General Public License", "3"),
        "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(names),
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby "
               "granted, provided that the above\ncopyright notice and this permission notice appear in all copies."}
    found = licenses.license_notices(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in texts)
