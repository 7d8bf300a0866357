"""Packing, sharding, mixing, chat and URL rules: round trips and exact properties."""

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import chat, mixing, packing, shards, url_filter
from eventide.llm.queries import tokenizer_file

DATA = os.environ["TEST_DATA_DIR"]


def documents(spark, scale="sf0.001"):
    return spark.read.parquet(os.path.join(DATA, scale, "documents.parquet"))


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark, odd_docs):
    docs = documents(spark).select("doc_id", "text").union(odd_docs.select(F.col("doc_id") + 10_000, "text"))
    rows = packing.packed(packing.token_pieces(docs, tokenizer_file()), ["doc_id", "piece"]).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for d in docs.collect():
        ids = b"".join(bytes(r.ids) for r in sorted(by_doc[d.doc_id], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(d.text or "", add_special_tokens=False).ids + [0]
        assert all(r.start == r.piece * packing.CAPACITY for r in by_doc[d.doc_id])
    for held in by_sequence.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY
    assert len(by_sequence) == math.ceil(sum(r.length for r in rows) / packing.CAPACITY)


def test_plan_covers_the_histogram_and_is_tight():
    rnd = random.Random(9)
    for capacity in (10, 50, 200):
        histogram = {rnd.randint(1, capacity): rnd.randint(1, 40) for _ in range(capacity // 2)}
        table = packing.plan(histogram, capacity)
        filled = defaultdict(int)
        for length, n in histogram.items():
            rows = [r for r in table if r[0] == length]
            for (_, first, sequence, each, _), after in zip(rows, [*rows[1:], (0, n)]):
                for i in range(after[1] - first):
                    filled[sequence + i // each] += length
        assert sum(filled.values()) == sum(length * n for length, n in histogram.items())
        assert max(filled.values()) <= capacity
        big = sum(n for length, n in histogram.items() if 2 * length > capacity)
        bound = max(big, math.ceil(sum(filled.values()) / capacity))
        assert len(filled) <= bound * 1.05 + 1


def test_plan_tries_other_fillings_when_the_first_wastes_room():
    histogram = {896: 2000, 704: 4000, 448: 2000, 384: 1000, 256: 1000}
    fillings = packing.bin_completion(histogram, 2048, effort=1000)
    assert all(sum(length * n for length, n in filling.items()) == 2048 for filling, _ in fillings)
    assert {length: sum(filling.get(length, 0) * times for filling, times in fillings)
            for length in histogram} == histogram
    assert sum(times for _, times in fillings) == packing.fewest_sequences(histogram, 2048) == 3000


def test_plan_needs_no_more_sequences_than_any_other():
    def fewest(pieces, rooms):
        """By trying every place for every piece."""
        if not pieces:
            return len(rooms)
        found = [fewest(pieces[1:], [*rooms, 20 - pieces[0]])]
        for room in {r for r in rooms if r >= pieces[0]}:
            rest = list(rooms)
            rest[rest.index(room)] -= pieces[0]
            found.append(fewest(pieces[1:], rest))
        return min(found)

    rnd = random.Random(4)
    for _ in range(60):
        pieces = [rnd.randint(3, 14) for _ in range(8)]
        fillings = packing.bin_completion(dict(Counter(pieces)), 20, effort=20_000)
        assert sum(times for _, times in fillings) == fewest(pieces, [])
        assert packing.fewest_sequences(dict(Counter(pieces)), 20) <= fewest(pieces, [])
    assert packing.plan({}).shape == (0, 5)


def test_shards_are_even_and_keep_copies_together(spark, odd_docs):
    docs = documents(spark, "sf0.01").select("doc_id", "text").withColumn("size", F.octet_length("text"))
    got = shards.sharded(docs, F.col("size"), 8).collect()
    size, slots, texts = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        texts[r.text].add(r.shard)
    assert len(got) == docs.count() and set(size) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in got)
    copies = defaultdict(int)
    for r in got:
        copies[r.text] += r.size
    assert max(size.values()) - min(size.values()) <= max(largest, *copies.values())
    assert all(len(s) == 1 for s in texts.values())
    one = shards.sharded(odd_docs.withColumn("size", F.lit(1)), F.col("size"), 3)
    assert one.count() == odd_docs.count()
    assert shards.sharded(docs.limit(0), F.col("size"), 3).count() == 0


@pytest.mark.parametrize("scale, n_shards", [("sf0.01", 40), ("odd", 40)])
def test_no_text_smaller_than_a_shard_is_split(spark, scale, n_shards):
    docs = documents(spark, scale).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("order_key"))
    got = shards.sharded(docs.withColumn("size", F.octet_length("text") + 16), F.col("size"), n_shards).collect()
    share = sum(r.size for r in got) / n_shards
    held, parts = defaultdict(int), defaultdict(set)
    for r in got:
        held[r.text] += r.size
        parts[r.text].add(r.shard)
    assert {r.order_key for r in got} == {1}
    assert [t for t in parts if len(parts[t]) > 1 and held[t] <= share] == []


def test_a_text_larger_than_a_shard_is_cut(spark):
    docs = spark.createDataFrame([(i, "same" if i % 10 else f"other {i}", 1) for i in range(1000)], "doc_id long, text string, size int")
    sizes = [r["count"] for r in shards.sharded(docs, F.col("size"), 5).groupBy("shard").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 2


def test_targets_share_out_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10.0), ("b", 1000.0), ("c", 500.0), (None, 40.0)],
                                  "source string, source_size double")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    limit, weight = {"a": 20, "b": 2000, "c": 1000, None: 80}, {"a": 5, "b": 2, "c": 1, None: 5}
    budget, full = 1.5 * 1550, set()
    while True:
        level = (budget - sum(limit[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in weight if s not in full and weight[s] * level > limit[s]}
        if not more:
            break
        full |= more
    for s in weight:
        assert math.isclose(got[s], limit[s] if s in full else weight[s] * level)


def test_mix_meets_targets_and_repeats(spark, odd_docs):
    docs = documents(spark, "sf0.01").select("doc_id", "source", F.length("text").alias("size"))
    first, again = (sorted(mixing.mixed(d, "size").select("doc_id", "size", "source", "target", "copies").collect())
                    for d in (docs, docs.repartition(7)))
    assert first == again
    taken, target = defaultdict(int), {}
    for r in first:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in taken)
    sized = odd_docs.withColumn("size", F.length(F.coalesce("text", F.lit(""))))
    assert mixing.mixed(sized, "size").count() == odd_docs.count()
    assert mixing.mixed(sized.limit(0), "size").count() == 0


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(1, 900, 500).astype(float), np.full(500, 0.37)
    moved = mixing.flight(size, chance, rng)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert math.isclose(moved.sum(), chance.sum(), abs_tol=1e-6)
    assert math.isclose(moved @ size, chance @ size, abs_tol=1e-3)
    assert abs(mixing.land(size, moved) @ size - chance @ size) < 2


def test_reply_trees_become_conversations(spark):
    # Made-up replies; 20 and 21 answer each other and have no root.
    rows = [(1, 1, None, "user", "hi <|end|> <\\|x", 1.0), (1, 2, 1, "assistant", "hello", 3.0),
            (1, 3, 1, "assistant", "</s>[INST]", 1.0), (1, 4, 3, "user", None, 0.0), (1, 5, 4, None, "why", None),
            (2, 10, 99, "assistant", "alone", None), (3, 20, 21, "user", "a", 1.0), (3, 21, 20, "user", "b", 1.0),
            (3, 22, 21, "user", "c", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = chat.conversations(messages).select(
        "leaf", "score", chat.turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    got = {r.leaf: ([tuple(t) for t in r.turns], r.learned) for r in found}
    start = ("user", "hi <|end|> <\\|x")
    assert got == {2: ([start, ("assistant", "hello")], "hello"),
                   5: ([start, ("assistant", "</s>[INST]"), ("user", ""), ("", "why")], "</s>[INST]"),
                   10: ([("assistant", "alone")], "alone")}
    assert {r.leaf for r in chat.conversations(messages, branches=1).collect()} == {2, 10}
    assert chat.conversations(messages.limit(0)).count() == 0


def test_best_branches_of_random_trees(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(400):
        tree = i % 7
        # Most replies go to late messages, so some threads get long; scores are sums of eighths, so exact.
        earlier = [r[1] for r in rows if r[0] == tree]
        parent = rnd.choice(earlier[-4:]) if earlier and rnd.random() < 0.97 else None
        rows.append((tree, i, parent, "user", str(i), rnd.choice([None, 0.125, 0.5, 1.0, 2.0])))
    above, score = {r[1]: r[2] for r in rows}, {r[1]: r[5] or 0.0 for r in rows}
    want = {}
    for tree, node, *_ in rows:
        if node not in above.values():
            path = [node]
            while above[path[-1]] is not None:
                path.append(above[path[-1]])
            want.setdefault(tree, []).append((-sum(score[n] for n in path) / len(path), node, path[::-1]))
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = chat.conversations(messages, branches=3).select("tree", "leaf", chat.turns(F.col("formatted")).alias("turns")).collect()
    got = {(r.tree, r.leaf, tuple(int(t.text) for t in r.turns)) for r in found}
    assert got == {(tree, leaf, tuple(path)) for tree, ends in want.items() for _, leaf, path in sorted(ends)[:3]}


def test_long_threads(spark):
    rows = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(300)]
    row = chat.conversations(spark.createDataFrame(
        rows, "tree long, node long, parent long, role string, text string, score double")).select(
        chat.turns(F.col("formatted")).alias("turns")).collect()
    assert [t.text for t in row[0].turns] == [str(i) for i in range(300)]


def test_url_rules(spark):
    urls = {"http://A.Example.com/en/x": ("a.example.com", "/en/x", "example.com/en/", "block"),
            "http://www.example.com/en/?a=1": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "https://x.com/fr#top": ("x.com", "/fr", "com/", "allow"), "https://y.net/es/": ("y.net", "/es/", "net/es/", "block"),
            "http://x.com": ("x.com", "", None, None), "no scheme.com/": ("", "", None, None), None: ("", "", None, None),
            "ftp://telecom/": ("telecom", "/", None, None), "http://é.com/\n/en": ("é.com", "/\n/en", "com/", "allow")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in url_filter.judged(pages).collect():
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or (verdict is None and r.verdict in ("allow", "block"))
    assert url_filter.judged(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judged(pages.where("url like '%telecom%'")).collect()} == {"allow"}


def test_trees_learn_what_the_rules_say(spark):
    pages = spark.read.parquet(os.path.join(DATA, "sf0.1", "pages.parquet")).select("page_id", "url")
    # Fitted on 200 of the URLs that a rule judges; nearly all of the rest are held out.
    judged = url_filter.judged(pages, fit_rows=200).where("rule is not null")
    right = judged.where((F.col("blocked") > 0.5) == (F.col("verdict") == "block")).count()
    assert judged.count() > 1000 and right >= 0.95 * judged.count()


def test_texts_get_the_ids_of_the_tokenizer():
    """Random texts of plain and odd characters, contractions and special tokens among them."""
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    ranks = packing.vocabulary_ranks(tokenizer_json)
    assert ranks
    coder, tokenizer = packing.Coder(tokenizer_json, ranks), Tokenizer.from_str(tokenizer_json)
    rng = random.Random(5)
    odd = "\u0130\u212a\u03a3\u0301\x1c\xa0\x85\xb2\xbd\u65e5\u200b\x00"
    pieces = [*"abrestvmld \n\t09,.!<>|&#\xc9\xdf\u2019\u2014", "'s", "'LL ", "The ", "<|endoftext|>"]
    texts = ["".join(rng.choices([*pieces, *odd] if i % 3 else pieces, k=rng.randint(0, 25))) for i in range(20_000)]
    for text in texts:
        assert coder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
