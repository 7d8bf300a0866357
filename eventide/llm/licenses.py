"""Licence notices in text, found by comparing passages with known wordings.

A passage and a template are compared by the Dice coefficient of their word pairs:
``2 * shared / (pairs of one + pairs of the other)``. A passage may begin and end anywhere in a
text: it starts at a word pair of the template and has as many words as the template, or ends
with a line if that gives it a fitting size.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import common_words

LEAST = 0.8

def _gnu(program: str, license: str, version: str) -> str:
    return (f"This {program} is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{license} as published by the Free Software Foundation; either version {version} of the License, or "
            "(at your option) any later version.")


def _gnu_only(program: str, license: str, version: str) -> str:
    return (f"This {program} is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{license} version {version} as published by the Free Software Foundation.")


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:")
_BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.")
#: The first words after the conditions show where they end, which tells the BSD licences apart.
_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED.")

#: Wordings by licence: short notices, standard headers, and the opening paragraphs of the full texts.
TEMPLATES = {
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _gnu("program", "Affero General Public License", "3"),
        _gnu_only("program", "Affero General Public License", "3"),
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        _BSD + _BSD_CLAUSES + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        _BSD,
        _BSD + _BSD_CLAUSES + _BSD_NAMES + _BSD_DISCLAIMER,
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu("program", "General Public License", "2"),
        _gnu_only("program", "General Public License", "2"),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu("program", "General Public License", "3"),
        _gnu_only("program", "General Public License", "3"),
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": (_gnu("library", "Library General Public License", "2"),),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _gnu("library", "Lesser General Public License", "2.1"),
        _gnu_only("library", "Lesser General Public License", "2.1"),
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _gnu("program", "Lesser General Public License", "3"),
        _gnu_only("program", "Lesser General Public License", "3"),
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
        "be held liable for any damages arising from the use of this software.",
    ),
}


def _template_pairs(wording: str) -> list[str]:
    found = re.findall(r"[^\W_]+", wording.lower())
    return sorted({f"{a} {b}" for a, b in zip(found, found[1:])})


#: Words that say little about licences; a text is not searched for them if others do.
_EVERYDAY = {*common_words(), *"above all any following form free general made modify program public redistribute "
             "software source terms under use version without work".split()}

_WORDING = "array<struct<license:string,pairs:array<string>,words:int,fewest:int,most:int>>"


def _telling_words(wordings: list[dict]) -> list[str]:
    """Words of which every text with a notice has at least one.

    A notice has ``fewest`` pairs of its template, so it has one of any set that leaves out fewer.
    """
    chosen: set[str] = set()
    for wording in sorted(wordings, key=lambda w: len(w["pairs"])):
        pairs = [set(p.split()) for p in wording["pairs"]]
        while len(rest := [p for p in pairs if not p & chosen]) >= wording["fewest"]:
            chosen.add(max(sorted(set().union(*rest)), key=lambda w: (
                w not in _EVERYDAY and not w.isdigit(), sum(w in p for p in rest))))
    return sorted(chosen)


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _positions(items: Column, holds: Callable[[Column], Column]) -> Column:
    return F.filter(F.transform(items, lambda x, i: F.when(holds(x), i)), lambda i: i.isNotNull())


def _close_passages(wording: Column, pairs: Column, line_ends: Column, lines: Column, least: float) -> Column:
    """The passages that reach ``least``; those furthest above it sort first. ``lines`` is the line of each word."""
    def compared(start: Column, stop: Column) -> Column:
        def result(passage: Column) -> Column:
            shared = 2 * F.size(F.array_intersect(passage, wording["pairs"]))
            sizes = F.size(F.array_distinct(passage)) + F.size(wording["pairs"])
            return F.struct((least * sizes - shared).alias("under"), wording["license"].alias("license"),
                            start.alias("start"), stop.alias("stop"), (shared / sizes).alias("similarity"))
        return _with(F.slice(pairs, start + 1, stop - start - 1), result)

    def stops(start: Column) -> Column:
        # Only the lines that a passage from here can reach.
        line = F.get(lines, start)
        last = F.get(lines, F.least(start + wording["most"] + 1, F.size(lines) - 1))
        return F.array_append(
            F.filter(F.slice(line_ends, line + 1, last - line + 1), lambda e: (e - start - 1).between(wording["fewest"], wording["most"])),
            F.least(start + wording["words"], F.size(pairs) + 1))

    def passages(shared: Column) -> Column:
        starts = F.filter(shared, lambda at, k: F.get(shared, k + wording["fewest"] - 1) < at + wording["most"])
        return F.flatten(F.transform(starts, lambda at: F.transform(stops(at), lambda e: compared(at, e))))

    found = _with(_positions(pairs, lambda p: F.array_contains(wording["pairs"], p)), passages)
    return F.filter(found, lambda p: p["similarity"] >= least)


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = LEAST,
                    templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """``key, license, similarity, notices``: each licence that a document names.

    Of passages that overlap, the one with the most shared pairs beyond what ``least`` asks for
    is a notice, the first licence by name on a tie. ``similarity`` is that of the closest notice
    and ``notices`` counts those with different words. Documents without a notice, null and
    empty texts give no row.
    """
    wordings = []
    for name, group in sorted(templates.items()):
        for wording in group:
            pairs = _template_pairs(wording)
            # Of a and b pairs at most min(a, b) are shared, which bounds the coefficient.
            wordings.append({"license": name, "pairs": pairs, "words": len(re.findall(r"[^\W_]+", wording)),
                             "fewest": math.ceil(len(pairs) * least / (2 - least) - 1e-9),
                             "most": int(len(pairs) * (2 - least) / least + 1e-9)})
    known = F.from_json(F.lit(json.dumps(wordings)), _WORDING)
    every = F.from_json(F.lit(json.dumps(sorted({p for w in wordings for p in w["pairs"]}))), "array<string>")
    telling = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_telling_words(wordings))})(?![\p{{L}}\p{{N}}])"

    def in_words(marked: Column) -> Column:
        ends = F.transform(_positions(marked, lambda w: w == "\n"), lambda at, k: at - k)
        return _with(F.array_remove(marked, "\n"), lambda words: _with(
            F.array_append(ends, F.size(words)), lambda line_ends: _with(
                F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                            lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))),
                lambda pairs: _with(numbered(line_ends), lambda lines: in_pairs(words, line_ends, lines, pairs)))))

    def numbered(line_ends: Column) -> Column:
        return F.flatten(F.transform(line_ends, lambda end, k: F.array_repeat(
            k, end - F.coalesce(F.get(line_ends, k - 1), F.lit(0)))))

    def in_pairs(words: Column, line_ends: Column, lines: Column, pairs: Column) -> Column:
        likely = _with(F.array_intersect(pairs, every), lambda held: F.filter(
            known, lambda w: F.size(F.array_intersect(held, w["pairs"])) >= w["fewest"]))
        close = F.flatten(F.transform(likely, lambda w: _close_passages(w, pairs, line_ends, lines, least)))
        return F.transform(_with(F.array_sort(close), apart), lambda p: F.struct(
            p["license"].alias("license"), p["similarity"].alias("similarity"),
            F.array_join(F.slice(words, p["start"] + 1, p["stop"] - p["start"]), " ").alias("passage")))

    def apart(close: Column) -> Column:
        return F.aggregate(close, F.slice(close, 1, 0), lambda kept, p: F.when(
            F.exists(kept, lambda k: (k["start"] < p["stop"]) & (p["start"] < k["stop"])), kept)
            .otherwise(F.array_append(kept, p)))

    some = docs.select(F.col(key), F.lower(text).alias("_text")).where(F.col("_text").rlike(telling))
    # Line ends are kept as words of their own until their places are known.
    marked = F.array_remove(F.split(F.replace("_text", F.lit("\n"), F.lit(" \n ")), r"[^\p{L}\p{N}\n]+"), "")
    # Without "outer", Spark would work out the notices once more to leave out texts that have none.
    notices = some.select(key, F.explode_outer(_with(marked, in_words)).alias("_notice")).where(
        F.col("_notice").isNotNull()).select(
        key, "_notice.license", "_notice.similarity", F.col("_notice.passage").alias("_passage"))
    return (notices.groupBy(key, "license", "_passage").agg(F.max("similarity").alias("similarity"))
            .groupBy(key, "license").agg(F.max("similarity").alias("similarity"), F.count(F.lit(1)).alias("notices")))
