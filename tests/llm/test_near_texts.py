"""SimHash groups, components and spot signatures against brute force."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import simhash, spotsigs
from eventide.llm.components import components


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(keys, linked):
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {k: find(k) for k in keys}


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        text = [rnd.choice(words) for _ in range(400)]
        for _ in range(5):
            texts.append(" ".join(text))
            text = text[:-1] + [rnd.choice(words)]
    made = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(made)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    keys = sorted(prints)
    want = groups(keys, [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]
                         if (prints[a] ^ prints[b]).bit_count() <= 2])
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.bits % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component for r in got} == want


def test_crowded_buckets_link_the_same_groups(spark, monkeypatch):
    rnd = random.Random(2)
    centre = rnd.getrandbits(63)
    bits = sorted({centre ^ sum(1 << rnd.randrange(16) for _ in range(rnd.randint(0, 4))) for _ in range(400)})
    prints = spark.createDataFrame([(b,) for b in bits], "bits long")
    want = groups(bits, [(a, b) for i, a in enumerate(bits) for b in bits[i + 1:] if (a ^ b).bit_count() <= 2])
    for crowd in (10, 10_000):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        pairs = [(r.a, r.b) for r in simhash.links(prints).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
        assert groups(bits, pairs) == want


def test_odd_limit_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.links(spark.createDataFrame([(1,)], "bits long"), 3)


def test_components_of_chains_stars_and_nothing(spark):
    rnd = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    rnd.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({n for p in links for n in p}, links)
    assert got == {n: c for n, c in want.items() if n != c}
    assert set(got.values()) == {0, 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signatures(spark, odd_docs):
    base = " ".join(f"the {a} house of {b} stones" for a, b in zip(range(1000, 1060), range(2000, 2060)))
    rows = [(1, base, base.upper()), (2, base, base + " and then it rained on the old roof"),
            (3, base, "a wholly other text about the slow ships in a far harbour"), (4, None, ""), (5, "one", "two")]
    got = spotsigs.with_signatures(spark.createDataFrame(rows, "k int, a string, b string"), {"x": "a", "y": "b"})
    near = {r[0]: r[1] for r in got.select("k", spotsigs.likeness(F.col("x"), F.col("y"))).collect()}
    assert near[1] == near[4] == 1 and 0.9 < near[2] < 1 and near[3] == near[5] == 0
    prints = spotsigs.with_signatures(odd_docs, {"s": "text"}).select("text", spotsigs.fingerprint(F.col("s"))).collect()
    assert len(prints) == odd_docs.count()
    assert len({p for t, p in prints if t == "the cat sat on the mat"}) == 1
