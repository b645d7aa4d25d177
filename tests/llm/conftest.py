import random

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: scripts, white space, marks and long words."""
    rng = random.Random(11)
    letters = "abcdefgh ABC  \n\t'.,!?-éßñΣσİ漢字ไทย½²٣09́  \x1c\x85​😀"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(300)]
    return texts + ["it's  we'll I'D x's 's ''s", "a  b   \n  c \n\nd ", " lead", "trail  ", "\n", " ",
                    "<|endoftext|> x<|endoftext|>", "word " * 3000, "z" * 5000, "the cat", "the cat"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts)]
    rows += [(1 << 60, None, None), (None, "no id", "x"), (None, "no id", "x"), (1 << 60, "", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
