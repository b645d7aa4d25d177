"""Toxic passages and a calibrated score per document, learned from labels.

Words and word beginnings (insults have many endings) get log-odds between
toxic and clean documents, shrunk by a Dirichlet prior that follows the corpus
(Monroe et al., 2008) and by their own standard error.  All other words cost a
little.  A linear scan then finds every
maximal-scoring passage of a text (Ruzzo and Tompa, 1999).  Extreme-value
statistics (Karlin and Altschul, 1990) tell how often a clean text of that length would
hold such a passage by chance; the evidence of the significant ones is
calibrated to a probability.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_table
from roadwatch.session import cut_lineage

TRAINING_ROWS = 20_000
MODEL_TOKENS = 20_000
PRIOR_SHARE = 0.01
STANDARD_ERRORS = 2.5
STEM_LETTERS = (4, 6)
KNOWN_WORDS = 200_000
MAX_CHANCE = 0.05
THRESHOLD = 0.5
WORD = r"[^\W\d_]+"
SCORES = "score double, passages array<struct<start:int,stop:int,score:double>>"


def word_forms(word: str) -> list[str]:
    """The tokens that a word counts for: itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) >= n)]


class WordScores(dict):
    """Scores by word, each looked up by its best token once and then kept."""

    def __init__(self, tokens: dict[str, float]):
        super().__init__()
        self.tokens = tokens

    def __missing__(self, word: str) -> float:
        score = max(self.tokens.get(form, 0.0) for form in word_forms(word))
        if len(self) < KNOWN_WORDS:
            self[word] = score
        return score


def maximal_passages(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages ``(first word, last word, score)``.

    ``hits`` are the positions and positive scores of words in order; every
    word between them costs ``cost``.
    """
    # First and last word, sum before and after, and the nearest earlier passage that starts
    # from a lower sum: following these links passes no passage twice, so the scan is linear.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in hits:
        total -= cost * (at - last - 1)
        last, first, before = at, at, total
        total += score
        left = len(found) - 1
        while True:
            while left >= 0 and found[left][2] >= before:
                left = found[left][4]
            if left < 0 or found[left][3] >= total:
                break
            first, _, before, _, earlier = found[left]
            del found[left:]
            left = earlier
        found.append((first, at, before, total, left))
    return [(first, end, after - before) for first, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Token scores, the chance model of clean text and the calibration."""

    tokens: dict[str, float] = field(default_factory=dict)
    cost: float = 0.01
    decay: float = 1.0
    rate: float = 1.0
    calibration: tuple[float, ...] = (-20.0, 0.0, 0.0)

    def __post_init__(self):
        self.words = WordScores(self.tokens)

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal passages of a text and its number of words."""
        words = re.findall(WORD, text.lower())
        scores = map(self.words.__getitem__, words)
        return maximal_passages([(i, s) for i, s in enumerate(scores) if s], self.cost), len(words)

    def significant(self, text: str) -> list[tuple[int, int, float]]:
        """Passages rarer than ``MAX_CHANCE`` in clean texts of this length, each
        with its evidence, minus the logarithm of their expected number."""
        found, n_words = self.passages(text)
        chance = np.log(self.rate * max(1, n_words)) if found else 0.0
        rated = [(a, b, float(self.decay * score - chance)) for a, b, score in found]
        return [p for p in rated if p[2] > -np.log(MAX_CHANCE)]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(evidence) @ np.array(self.calibration), -30, 30)))


def _features(evidence: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(evidence), evidence > 0, np.log1p(evidence)], axis=1)


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a light ridge, by Newton's method."""
    x, beta = _features(evidence), np.zeros(3)
    ridge = np.diag([1e-3, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(beta.tolist())


def _decay(scores: np.ndarray, rates: np.ndarray, cost: float) -> float:
    """The positive root of E[exp(decay * score)] = 1 in clean text."""
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (rates * np.exp(np.minimum(middle * scores, 700))).sum() \
            + (1 - rates.sum()) * np.exp(-middle * cost)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return max(low, 1e-3)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Uses a sample of about ``rows`` labelled documents, chosen by a hash of
    ``doc_id``, and of near copies among them only one: a group of copies
    would make its chance words look toxic.  Without examples of both labels the
    model rejects nothing.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    share = rows / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1.0, share) * (1 << 30))

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [re.findall(WORD, text.lower()) for text in frame["text"]]
            hashes = [[xxhash.xxh64_intdigest(" ".join(w[i:i + 4])) >> 1
                       for i in range(max(1, len(w) - 3))] for w in words]
            frame["least"], frame["most"] = list(map(min, hashes)), list(map(max, hashes))
            yield frame

    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [{form for word in set(re.findall(WORD, text.lower())) for form in word_forms(word)}
                     for text in frame["text"]]
            toxic, clean = (Counter(token for own, label in zip(found, frame["toxic"])
                                    if label == wanted for token in own) for wanted in (1, 0))
            every = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"token": every, "t": [toxic[x] for x in every],
                                "c": [clean[x] for x in every]})

    # The labels are bounded by ``rows``, so every task can hold them.
    examples = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .join(F.broadcast(chosen), "doc_id")
                .mapInPandas(split, "doc_id bigint, text string, toxic int, least bigint, most bigint"))
    for shingle in ("least", "most"):  # near copies mostly share one of these
        examples = (examples.groupBy(shingle)
                    .agg(F.min_by(F.struct(*examples.columns), F.struct("doc_id", "text", "toxic"))
                         .alias("row")).select("row.*"))
    examples = cut_lineage(examples.select("text", "toxic"))
    counts = (examples.mapInPandas(tokens, "token string, t bigint, c bigint").groupBy("token")
              .agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    totals = counts.agg(F.sum("t"), F.sum("c")).first()
    if not totals[0] or not totals[1]:
        return ToxicityModel()
    t, c, n_t, n_c = F.col("t"), F.col("c"), *map(float, totals)
    prior, all_prior = (t + c) * PRIOR_SHARE, (n_t + n_c) * PRIOR_SHARE
    odds = F.log((t + prior) / (n_t + all_prior - t - prior)) \
        - F.log((c + prior) / (n_c + all_prior - c - prior))
    error = F.sqrt(1 / (t + prior) + 1 / (c + prior))
    best = (counts.select("token", "t", "c", (odds - STANDARD_ERRORS * error).alias("score"))
            .where("score > 0").orderBy(F.desc("score"), "token").limit(MODEL_TOKENS).collect())
    if not best:
        return ToxicityModel()
    scores = np.array([r.score for r in best])
    clean = np.array([r.c + 0.5 for r in best]) / (n_c + 1)
    cost = max(1e-3, float(np.log1p(-min(0.5, clean.sum()))
                           - np.log1p(-min(0.5, sum(r.t for r in best) / n_t))))
    model = ToxicityModel({r.token: r.score for r in best}, cost, _decay(scores, clean, cost))

    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [model.passages(text) for text in frame["text"]]
            yield pd.DataFrame({
                "toxic": frame["toxic"], "n_words": [n for _, n in found],
                "chance": [sum(np.exp(-model.decay * s) for _, _, s in f) for f, _ in found],
                "passages": [len(f) for f, _ in found],
                "scores": [[s for _, _, s in f] for f, _ in found]})

    # At most about ``rows`` rows of a few numbers.
    rated = examples.mapInPandas(
        rate, "toxic int, n_words int, chance double, passages int, scores array<double>").toPandas()
    untouched = rated[rated["toxic"] == 0]
    expected = (untouched["n_words"].sum() + 1) * np.exp(-model.decay * scores.min())
    model.rate = float((untouched["passages"].sum() + 0.5) / expected)
    evidence = [sum(e for s in own if (e := model.decay * s - np.log(model.rate * max(1, n)))
                    > -np.log(MAX_CHANCE)) for own, n in zip(rated["scores"], rated["n_words"])]
    model.calibration = _calibrate(np.array(evidence, float), rated["toxic"].to_numpy(float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages``, the significant ones with
    their character range and evidence.  A null text counts as empty."""
    def run(texts: pd.Series) -> pd.DataFrame:
        evidence, passages = [], []
        for text in texts:
            found = model.significant(text)
            evidence.append(sum(e for _, _, e in found))
            if found:
                spans = [m.span() for m in re.finditer(WORD, text.lower())]
                found = [{"start": spans[a][0], "stop": spans[b][1], "score": e} for a, b, e in found]
            passages.append(found)
        return pd.DataFrame({"score": model.probability(np.array(evidence, float)),
                             "passages": passages})
    return F.pandas_udf(run, SCORES)(F.coalesce(text, F.lit("")))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; rows
    and columns of the others are unchanged."""
    model = train(docs, labels)
    return (docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), model).alias("found"))
            .where(F.col("found.score") < threshold).select("row.*"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, for a fifth of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a
    score of 0.5) and ``passages``.  Only labels of rows not held out are used.
    Null ids are never trained on and not held out; repeated rows stay."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       toxicity(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.passages")


def scored_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return scored_documents(read_table(spark, folder, "documents"),
                            read_table(spark, folder, "labels"))
