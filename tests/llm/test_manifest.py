"""Manifests against a tree built plainly in one list."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(nodes, fan):
    """The top of a tree and, for each leaf, the nodes beside its way up by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(beside, at):
            run = i // fan * fan
            way.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + fan])))
        at = [i // fan for i in at]
        nodes = [digest(*nodes[i:i + fan]) for i in range(0, len(nodes), fan)]
    return nodes[0], beside


def plain_manifest(rows, fan):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        held = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3]))
        trees[s] = (held, *grown([r[2] for r in held], fan))
    root, above = grown([trees[s][1] for s in sources], fan)
    want = []
    for s, higher in zip(sources, above):
        held, subroot, ways = trees[s]
        for (key, _, leaf, now), way in zip(held, ways):
            for before, after in way + higher:
                now = digest(before, now, after)
            want.append((key, leaf, subroot, root, digest(*[b + a for b, a in way + higher]), now, now == root))
    return want


def made_up(sizes):
    rows = [(None if n == 3 else n * 7 % 1000 + 2 ** 60, s, digest(f"{s}{n}"), digest(f"{s}{n}", "changed" if n % 5 == 0 else ""))
            for s, size in sizes.items() for n in range(size)]
    return [*rows, rows[0]]


@pytest.mark.parametrize("fan, height", [(2, 1), (3, 2), (16, 3)])
def test_manifest_equals_a_plain_tree(spark, fan, height):
    rows = made_up({"web": 61, None: 17, "": 1, "ä": 9, "z": 2, "b": 16})
    records = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, leaf string, found string, root int")
    got = [tuple(r) for r in manifest.audited(records, fan=fan, height=height).collect()]
    order = lambda r: (r[0] or 0, *r[1:])
    assert sorted(got, key=order) == sorted(plain_manifest(rows, fan), key=order)


def test_manifest_of_one_and_of_no_document(spark):
    one = spark.createDataFrame([(5, "a", "ab", "ab")], "doc_id long, source string, leaf string, found string")
    assert [tuple(r) for r in manifest.audited(one).collect()] == [(5, "ab", "ab", "ab", digest(""), "ab", True)]
    assert manifest.audited(one.where("doc_id < 0")).collect() == []


def test_record_hash_tells_fields_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "é"), ("", None)], "x string, y string")
    got = [r[0] for r in rows.select(manifest.record_hash([F.col("x"), F.col("y")])).collect()]
    assert got == [digest("1:a", "2:bc"), digest("2:ab", "1:c"), digest("-", "2:é"), digest("0:", "-")]
