import random

from roadwatch.operators.ranking import ranking_quality
from roadwatch.plans import models
from roadwatch.sources.tables import read_position_reports


def pairs_won(rows):
    """The share of pairs of a positive and another row that the positive wins."""
    hits, others = [s for s, p in rows if p], [s for s, p in rows if not p]
    if not hits or not others:
        return None
    return sum((h > o) + (h == o) / 2 for h in hits for o in others) / len(hits) / len(others)


def test_ranking_quality_counts_every_pair(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 1, 1, 2]), float(rng.randint(0, 40)), rng.random() < 0.3) for _ in range(900)]
    rows += [(3, 1.0, True), (3, 2.0, True), (4, 1.0, False), (5, None, True), (5, 1.0, None)]
    table = spark.createDataFrame(rows, "road int, score double, hit boolean")
    for n_ranges in (1, 7):
        got = {r.road: r for r in ranking_quality(table, "road", "score", "hit", n_ranges).collect()}
        assert set(got) == {None, 1, 2, 3, 4}
        for road, r in got.items():
            own = [(s, p) for key, s, p in rows if key == road]
            assert (r.n_rows, r.n_positive) == (len(own), sum(p for _, p in own))
            expected = pairs_won(own)
            assert r.auc is None if expected is None else abs(r.auc - expected) < 1e-12


def test_ranking_quality_of_no_rows(spark):
    assert ranking_quality(spark.createDataFrame([], "road int, score double, hit boolean"),
                           "road", "score", "hit").collect() == []


def evaluated(reports):
    """(highway, speed, next is an exit) of the last hour's reports, in plain Python."""
    first = {}
    for r in sorted(reports, key=lambda r: r.seq):
        if r.vid:
            first.setdefault((r.time_s, r.vid, r.speed, r.xway, r.lane, r.dir, r.seg), r)
    track = {}
    for r in sorted(first.values(), key=lambda r: (r.time_s, r.seq)):
        track.setdefault(r.vid, []).append(r)
    return [(r.xway, r.speed, later.lane == 4) for own in track.values()
            for r, later in zip(own, own[1:]) if r.time_s >= models.TRAIN_END_S]


def test_exit_intent_ranks_like_speed_or_better(spark, small_dir):
    reports = read_position_reports(spark, small_dir)
    rows = evaluated(reports.collect())
    got = {r.xway: r for r in models.exit_intent_evaluation(reports).collect()}
    assert set(got) == {road for road, _, _ in rows}
    for road, r in got.items():
        own = [(speed, exits) for other, speed, exits in rows if other == road]
        assert (r.n_scored, r.n_exits) == (len(own), sum(e for _, e in own))
        assert abs(r.baseline_auc - pairs_won(own)) < 1e-9
    exits = sum(r.n_exits for r in got.values())
    auc, baseline = (sum(r[c] * r.n_exits for r in got.values()) / exits for c in ("auc", "baseline_auc"))
    assert auc >= baseline - exits ** -0.5
