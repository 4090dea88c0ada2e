import os

import pytest

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima mike november oscar papa quebec romeo sierra tango".split()


@pytest.fixture
def documents(spark):
    """Small made-up documents: null, empty, blank, repeated, near-equal and long texts, null ids and columns that clash."""
    base = " ".join(WORDS[k * 7 % 20] + str(k // 3) for k in range(60))
    near = base.replace("charlie1 ", "zulu ", 1)
    rows = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "One short line."), (7, "One short line."), (None, "No id here but some words."), (8, (base + "\n") * 400 + "tail \u00e9\u4f60"), (9, " ".join(reversed(base.split())))]
    return spark.createDataFrame([(i, t, "x", 1.0, 2) for i, t in rows], "doc_id long, text string, words string, score double, row int")


@pytest.fixture
def no_documents(documents):
    return documents.limit(0)


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
