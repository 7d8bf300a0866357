"""Removal of repeated passages against comparing all windows plainly."""

import random

import pytest

from eventide.llm import repeats


def plain_kept(rows, window):
    """``rows`` in the order in which they count."""
    first, kept = {}, []
    for d, text in enumerate(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i:i + window]), (d, i)) != (d, i):
                gone.update(range(i, i + window))
        kept.append((b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return kept


def made_up(seed):
    rnd = random.Random(seed)
    passages = [[f"p{rnd.randrange(40)}" for _ in range(rnd.randint(5, 60))] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rnd.randrange(6)):
            words += [f"w{rnd.randrange(5000)}" for _ in range(rnd.randrange(30))]
            passage = rnd.choice(passages)
            at = rnd.randrange(len(passage))
            words += passage[at:] if rnd.random() < 0.5 else passage[:at + 1]
        texts.append(rnd.choice([" ", "\n", " \t"]).join(words))
    loop = " ".join(["a b c"] * 60)
    return [*texts, *texts[:20], None, "", " \n ", loop, "x " + loop, "a " * 500, texts[0] + " end", "é 日本 " * 30]


@pytest.mark.parametrize("window, first", [(20, None), (20, 5), (6, None)])
def test_repeats_equal_comparing_all_windows(spark, window, first):
    texts = made_up(window)
    order = random.Random(9).sample(range(len(texts)), len(texts))
    # Keys that fall together with the order of the list, and columns named like the results.
    docs = spark.createDataFrame([(i * 3 - 50, texts[i], 1, "x") for i in order], "doc_id long, text string, kept int, at string")
    got = {r.doc_id: r for r in repeats.without_repeats(docs.repartition(5), window=window, first=first).collect()}
    assert len(got) == len(texts)
    want = plain_kept(texts, window)
    assert [(got[i * 3 - 50].kept, got[i * 3 - 50].n_words, got[i * 3 - 50].n_removed) for i in range(len(texts))] == want
    assert {r["at"] for r in got.values()} == {"x"}


def test_null_and_repeated_keys(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(1, long), (None, long + " more"), (1, long), (2, long), (2, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text, r.n_removed) for r in repeats.without_repeats(docs).collect()), key=str)
    assert got == sorted([(1, long, 30), (1, long, 30), (None, long + " more", 0), (2, long, 30), (2, "other", 0)], key=str)
    same = spark.createDataFrame([(1, long), (1, long)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.without_repeats(same).collect()] == [0, 0]
    assert repeats.without_repeats(docs.where("doc_id = 9")).collect() == []
    with pytest.raises(ValueError):
        repeats.without_repeats(docs, first=6)


def test_texts_are_shuffled_once_for_the_search_and_the_removal(spark):
    long = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, long, "a"), (2, "x " + long, "b"), (3, "other", "c")], "doc_id long, text string, lang string")
    most = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(most)
    spark.conf.set(most, "-1")
    try:
        kept = repeats.without_repeats(docs)
        assert sorted((r.doc_id, r.lang, r.kept) for r in kept.collect()) == [(1, "a", long), (2, "b", "x"), (3, "c", "other")]
        assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(most, before)
