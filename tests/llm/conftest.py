"""Documents with odd rows, built for the tests."""

import pytest

# Invented texts: white space of all kinds, a made-up credential, copies, NULLs, repeated ids, a long text.
PASSAGE = " ".join(f"word{i}" for i in range(70))
TEXTS = [
    (1, PASSAGE + " and more"), (2, "Before. " + PASSAGE + " and more"), (3, PASSAGE + " and more"), (3, PASSAGE + " and more"),
    (3, "another text under the same id"), (4, None), (5, ""), (6, " \t\n "), (None, PASSAGE), (None, None), (7, "Password: 'abcdefgh12' end"),
    (8, "token=secret=abcdefgh x AKIAABCDEFGHIJKL0 " + "0f" * 20), (9, "a b a b a b a b\nline\nline\n\n  \n"), (10, "ÀÉ Straße ①\x0bx  y"),
    (11, "long " * 30_000), (12, "x" * 50_000), (13, "Ten Words of the benchmark item are hidden here, in short text"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if t else None, f"s{(i or 0) % 3}" if i != 5 else None, 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fingerprint int")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")
