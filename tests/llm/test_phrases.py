"""Phrases against counting every word sequence plainly."""

import random
import re
from collections import Counter

import pytest

from eventide.llm import phrases


def plain_phrases(docs, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    want = []
    for lang, f in counts.items():
        n, held = totals[lang], {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + m] for p, a in held.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                   if a >= f[p[i:i + m]]}
        rows = []
        for p, a in held.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((" ".join(p), a, l, r, n, score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        want += [(lang, i, *row) for i, row in enumerate(rows[:top], 1)]
    return sorted(want)


def made_up(seed, n):
    rnd = random.Random(seed)
    usual = ["the", "of", "New", "york", "a", "é", "日本", "x\x1cy"]
    texts = []
    for _ in range(n):
        words = [rnd.choice(usual) if rnd.random() < 0.7 else f"w{rnd.randrange(200)}" for _ in range(rnd.randrange(60))]
        for _ in range(rnd.randrange(3)):
            words.insert(rnd.randrange(len(words) + 1), "Once upon a time there\twas")
        texts.append((rnd.choice([" ", "  ", " \t"]).join(w + rnd.choice([""] * 8 + [".", ",", "\n", " ;"]) for w in words),
                      rnd.choice([None, "en", "en", "und", "fr"])))
    return [*texts, (None, "en"), ("", "de"), ("the " * 3000, "fr"), *texts[:20]]


@pytest.mark.parametrize("limits", [{}, {"group_rows": 300}, {"group_rows": 50, "book_words": 20}, {"book_words": 0}])
def test_phrases_equal_plain_counting(spark, limits):
    texts = made_up(3, 300)
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in texts], "text string, lang string, id int")
    got = phrases.collocations(docs, min_count=12, top=40, **limits).collect()
    want = plain_phrases(texts, 12, 40)
    assert len(want) > 60
    assert sorted(tuple(r) for r in got) == want


def test_no_frequent_phrase_gives_no_rows(spark):
    docs = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(docs.where("text = 'none'")).collect() == []
