"""Trip-based jobs against plain Python over made-up reports."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from roadwatch.plans import enforcement

SCHEMA = "seq bigint, time_s bigint, vid int, speed int, xway int, lane int, dir int, seg int, pos int"


@pytest.fixture(scope="module")
def rows():
    """A few vehicles on few roads, so that trips overlap, repeat and stand in jams."""
    rng = random.Random(9)
    found = []
    for vid in range(13):
        for _ in range(6):
            time_s, pos = rng.randrange(0, 5000), rng.choice([44 * 5280, 237600, 58 * 5280])
            xway, direction = rng.randrange(2), rng.randrange(2)
            for _ in range(rng.randint(1, 40)):
                speed = rng.choice([20, 35, 45, 66])
                found.append((time_s, vid, speed, xway, rng.choice([0, 1, 2]), direction, pos // 5280,
                              None if rng.random() < 0.1 else pos))
                step = rng.choice([10, 20, 30, 60, 120, 121])
                time_s, pos = time_s + step, min(pos + step * speed * 5280 // 3600, 527999)
    found += rng.choices(found, k=60)  # delivered again
    # Exactly 45 mph over the stretch, and just above it.
    found += [(9000 + s * 60, 20 + extra, 45, 0, 1, 0, seg, seg * 5280 + (extra if seg == 60 else 0))
              for extra in (0, 1) for s, seg in zip(range(0, 21), [45] + [50] * 19 + [60])]
    rng.shuffle(found)
    return [(seq, *row) for seq, row in enumerate(found)]


def trips_of(rows, key):
    """Maximal runs of reports at most 120 s apart, by ``key``."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        if row[2] != 0:
            own = groups[key(row)]
            if not own or row[1] - own[-1][-1][1] > 120:
                own.append([])
            own[-1].append(row)
    return groups


def road(row):
    return row[2], row[4], row[6]


def charges_of(rows):
    """(vid, xway, time_s, charged) of every entry into a segment."""
    speeds = defaultdict(list)
    for r in rows:
        speeds[r[4], r[6], r[7], r[1] // 300].append(r[3])
    for (vid, xway, direction), trips in trips_of(rows, road).items():
        for trip in trips:
            for before, r in zip([None, *trip], trip):
                if before is None or before[7] != r[7]:
                    met = speeds.get((xway, direction, r[7], r[1] // 300 - 1))
                    yield vid, xway, r[1], bool(met) and sum(met) / len(met) < 40


def results(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cloned_tags(spark, rows):
    by_vid = defaultdict(list)
    for (vid, xway, direction), trips in trips_of(rows, road).items():
        by_vid[vid] += [(xway, direction, t[0][1], t[-1][1]) for t in trips]
    expected = []
    for vid, trips in by_vid.items():
        for a, b in combinations(sorted(trips), 2):
            overlap = min(a[3], b[3]) - max(a[2], b[2])
            if a[:2] != b[:2] and overlap >= 0:
                expected.append((vid, *a[:3], *b[:3], overlap))
    assert len(expected) > 10
    found = enforcement.cloned_tag_suspects(spark.createDataFrame(rows, SCHEMA))
    assert results(found) == sorted(expected, key=repr)


def test_congestion_charges(spark, rows):
    bills = defaultdict(lambda: [0, 0])
    for vid, xway, _, charged in charges_of(rows):
        bills[vid, xway][0] += 1
        bills[vid, xway][1] += charged
    expected = [(*key, *counts) for key, counts in bills.items()]
    assert any(0 < charged < entries for *_, entries, charged in expected)
    found = enforcement.congestion_charge_bills(spark.createDataFrame(rows, SCHEMA))
    assert results(found) == sorted(expected, key=repr)


def test_account_balances(spark, rows):
    charges = [(vid, time_s) for vid, _, time_s, charged in charges_of(rows) if charged]
    expected = []
    for seq, time_s, vid, _, _, lane, *_ in rows:
        if lane == 0 and vid != 0:
            before = [t for v, t in charges if v == vid and t < time_s]
            expected.append((seq, vid, time_s, len(before), max(before, default=None)))
    found = enforcement.account_balances(spark.createDataFrame(rows, SCHEMA))
    assert results(found) == sorted(expected, key=repr)


def test_section_control(spark, rows):
    expected = []
    for (vid, xway), trips in trips_of([r for r in rows if r[6] == 0], lambda r: (r[2], r[4])).items():
        for trip in trips:
            entries = [(r[1], r[8]) for r in trip if r[7] == 45 and r[8] is not None]
            exits = [(r[1], r[8]) for r in trip if r[7] == 60 and r[8] is not None]
            if entries and exits:
                (start, a), (end, b) = min(entries), max(exits)
                if end > start and (b - a) * 3600 > 45 * 5280 * (end - start):
                    expected.append((vid, xway, start, end, round((b - a) / (end - start) * 3600 / 5280, 9)))
    assert {vid for vid, *_ in expected} >= {21} and 20 not in {vid for vid, *_ in expected}
    found = enforcement.section_speed_violations(spark.createDataFrame(rows, SCHEMA))
    assert sorted((*r[:4], round(r.avg_mph, 9)) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("job", [enforcement.cloned_tag_suspects, enforcement.congestion_charge_bills,
                                 enforcement.account_balances, enforcement.section_speed_violations])
def test_no_reports(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
