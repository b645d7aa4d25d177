import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from roadwatch.llm import lexical_search
from roadwatch.llm.lexical_search import RangeMaxima, rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id bigint, text string, score string"
ITEMS = "item_id bigint, text string, doc_id string"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(TERM, lower)


def brute_force(docs, items, top):
    """Score every document for every item."""
    counted = [(i, Counter(terms(text))) for i, text, _ in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id in {i for i, _, _ in items}:
        wanted = {term for i, text, _ in items if i == item_id for term in terms(text)}
        scored = []
        for doc_id, c in counted:
            if not c:
                continue
            part = 50 + 50 * c.total() * n_docs // n_terms
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 20 * part)) for t in wanted),
                           doc_id is None, doc_id))
        best = sorted((s for s in scored if s[0] < 0), key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with frequent and rare words, copies, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "漢字", "A1", "a1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", "\n", "-", "_"]).join(rng.choices(words, weights, k=rng.randint(1, 40))), "x")
            for i in range(600)]
    docs += [(1000 + i, "w7 w9 w11 w50", "x") for i in range(80)]
    docs += [(5, "w50 w51", None), (None, "w50 W51", "x"), (2000, None, "x"), (2001, "", "x"),
             (2002, "... !", "x"), (2003, "w3 w52 " * 5000, "x")]
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12))), "x") for i in range(25)]
    items += [(50, None, "x"), (51, "", "x"), (52, "unseen", "x"), (3, "w50 w50", "x"), (53, "W7, w9; w11", "x")]
    return docs, items


@pytest.mark.parametrize("segment, at_once, block_terms", [(8192, 512, 100_000), (50, 3, 40)])
def test_ranks_match_brute_force(spark, tables, monkeypatch, segment, at_once, block_terms):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(lexical_search, "RANGES_AT_ONCE", at_once)
    docs, items = tables
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS),
                           10, block_terms)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 10)


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(tables, (DOCS, ITEMS)))
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs.limit(0), items).count() == 0


def test_range_maxima():
    values = np.random.default_rng(3).integers(0, 9, 100)
    start, end = np.triu_indices(101, 1)
    found = RangeMaxima(values).find(start, end)
    assert ((found >= start) & (found < end)).all()
    assert values[found].tolist() == [values[a:b].max() for a, b in zip(start, end)]
