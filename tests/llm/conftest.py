import pytest

#: Rows made up for the tests: nulls, blanks, copies, controls, other scripts, a long text.
ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "the cat sat on the mat", "the cat sat on the mat",
             "Ünïcode wörter für den Test", "日本語 の テキスト", "a\x1cb \x85 c", "x" * 5000,
             " ".join(f"word{i % 700}" for i in range(20_000)), "<|end|> </s> [INST]", "line\nline\n\nline"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, copies int")
