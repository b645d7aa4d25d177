import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from roadwatch.llm import language_model
from roadwatch.llm.language_model import learn_weights, score_documents, score_documents_job

SCHEMA = "doc_id bigint, text string, use string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def brute_force(docs, weights):
    """Scores from counts in dictionaries; ``weights`` by bit length of a context's count."""
    remainder = [None if i is None else zlib.crc32(str(i).encode()) % 10 for i, _, _ in docs]
    learned = [words(text) for (_, text, _), r in zip(docs, remainder) if r]
    single = Counter(word for own in learned for word in own)
    pairs = Counter(pair for own in learned for pair in zip(["\n", *own], own))
    n, different = single.total(), len(single)
    rows = []
    for (doc_id, text, _), r in zip(docs, remainder):
        own, base, score = words(text), 0.0, 0.0
        for before, word in zip(["\n", *own], own):
            base += math.log10((single[word] + 0.1) / (n + 0.1 * (different + 1)))
            w = weights[single[before].bit_length()]
            score += math.log10(w[0] * pairs[before, word] / max(1, single[before])
                                + w[1] * single[word] / max(1, n) + w[2] / (different + 1))
        rows.append((doc_id, r == 0, len(own), sum(word in single for word in own), n,
                     round(base, 6), round(score, 6)))
    return sorted(rows, key=repr)


def rounded(scored):
    return sorted(((*row[:5], round(row.base_score, 6), round(row.score, 6)) for row in scored.collect()),
                  key=repr)


@pytest.mark.parametrize("batch_tokens, slot_tokens", [(1 << 20, 1 << 21), (100, 500)])
def test_scores_match_brute_force(spark, monkeypatch, batch_tokens, slot_tokens):
    rng = random.Random(4)  # made-up texts of few words, so that pairs repeat
    vocabulary = ["the", "The", "É", "é", "a.", "漢字", "x\x1cy", *(f"w{i}" for i in range(40))]
    docs = [(i, rng.choice([" ", "\n", " \t"]).join(rng.choices(vocabulary, k=rng.randint(1, 60))), "x")
            for i in range(200)]
    docs += [(None, "the w1 unseen", "x"), (300, None, None), (301, "", "x"), (302, " \n ", "x"),
             (7, "the the", "x"), (7, "the the", "x"), (303, "w1 w2 " * 3000, "x")]
    weights = np.random.default_rng(1).dirichlet([1, 1, 1], 64)
    monkeypatch.setattr(language_model, "BATCH_TOKENS", batch_tokens)
    monkeypatch.setattr(language_model, "SLOT_TOKENS", slot_tokens)
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: weights)
    assert rounded(score_documents(spark.createDataFrame(docs, SCHEMA))) == brute_force(docs, weights)


def test_nothing_to_learn_from(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    row = score_documents(spark.createDataFrame([(None, "a b", "x")], SCHEMA)).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (False, 3, 0, 0)
    assert math.isfinite(row.score) and row.score <= 1e-12


def test_weights_recover_a_known_mixture():
    rng, uniform, wanted = np.random.default_rng(2), 0.001, np.array([0.6, 0.3, 0.1])
    estimates = np.concatenate([rng.dirichlet(np.full(1000, 0.02), 2).T, np.full((1000, 1), uniform)], axis=1)
    cells = pd.DataFrame({"bucket": 3, "n": 1e6 * estimates @ wanted,
                          "pair": estimates[:, 0], "word": estimates[:, 1]})
    weights = learn_weights(cells, uniform)
    assert np.allclose(weights[3], wanted, atol=0.005)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0


def test_held_out_texts_are_likelier_than_by_word_counts(spark, small_dir):
    scored = score_documents_job(spark, small_dir).where("held_out").toPandas()
    assert len(scored) > 5
    assert scored["score"].sum() > scored["base_score"].sum()
