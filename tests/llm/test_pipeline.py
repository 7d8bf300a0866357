"""Each stage of the corpus pipeline on a few rows made up for it."""

import corpus_pipeline as stages
from eventide.llm import simhash
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = " ".join(f"the house{a}{b} and {b}{a}garden were near {a}{b}river" for a in "abcd" for b in "efghij")


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)


def _stage(name):
    return dict(stages.STAGES)[name]


def test_good_documents_stay_whatever_their_ids(spark):
    docs = _docs(spark, [(1, GOOD, "a"), (None, GOOD, "a"), (2, "", "a"), (3, None, None), (4, "# | # " * 50, "b"), (1, GOOD, "a")])
    kept = _stage("quality rules")(spark, docs, "").collect()
    assert [r.text for r in kept] == [GOOD] * 3 and sorted(r.doc_id or 0 for r in kept) == [0, 1, 1]
    assert _stage("quality rules")(spark, docs.limit(0), "").collect() == []


def test_one_of_each_group_of_copies_stays(spark):
    other = GOOD.replace("house", "tower").replace("river", "road").replace("garden", "field")
    docs = _docs(spark, [(5, GOOD, "a"), (3, GOOD, "b"), (7, other, "a"), (None, other, "a"), (9, "one two", "a")])
    kept = {(r.doc_id, r.text) for r in _stage("near duplicates")(spark, docs, "").collect()}
    far = (simhash.text_fingerprint(GOOD) ^ simhash.text_fingerprint(other)).bit_count()
    assert far > 2 and kept == {(3, GOOD), (None, other), (9, "one two")}


def test_secrets_are_masked_and_nothing_else_changes(spark):
    # Made-up credentials.
    docs = _docs(spark, [(1, GOOD, "a"), (2, 'x password = "hunter2hunter2" y', "a"), (None, None, None)])
    got = {r.doc_id: r for r in _stage("secret scan")(spark, docs, "").collect()}
    assert got[1].text == GOOD and "hunter2hunter2" not in got[2].text and got[2].n_chars == len(got[2].text)
    assert len(got) == 3


def test_the_mix_takes_documents_without_id_or_source_too(spark):
    docs = _docs(spark, [(i if i % 7 else None, f"{GOOD} {i}", ("a", None, "b")[i % 3]) for i in range(60)])
    mixed = _stage("source mix")(spark, docs, "")
    assert mixed.columns == docs.columns
    got = mixed.collect()
    assert 80 <= len(got) <= 100 and {r.source for r in got} == {"a", None, "b"} and None in {r.doc_id for r in got}


def test_the_whole_pipeline_packs_every_piece_once(spark):
    packed = stages.run(spark, f"{data_root()}/odd").collect()
    places = {(r.sequence_id, r.offset) for r in packed}
    assert len(places) == len(packed) > 0
    assert all(r.offset + r.length <= 2048 for r in packed)
