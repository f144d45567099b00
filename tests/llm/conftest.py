import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, repeats, ties, long lines and a clashing extra column."""
    plain = "The quick brown foxes jumped across seven sleeping dogs near the quiet river bank at noon"
    rows = [
        (1, plain),
        (2, plain),
        (2, plain),
        (3, plain.replace("river", "garden") + "\n" + plain.upper()),
        (4, None),
        (5, ""),
        (6, " \n\t "),
        (7, "one two three"),
        (8, "é " * 3000 + "한국어 <|endoftext|>    x"),
        (9, "word " * 70_000),
        (None, "a text without an id, but with several words in it"),
        (10, "line one has words\n\nline one has words\r\n12 34"),
    ]
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
