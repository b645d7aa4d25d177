"""Randomized checks against brute-force versions, and partitioning invariance."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.plans import traffic

SCHEMA = ("seq bigint, time_s bigint, vid int, speed int, xway int, lane int, dir int, "
          "seg int, pos int")

# Small made-up report tables: few vehicles and highways so groups collide.
report = st.tuples(st.integers(0, 7300), st.integers(0, 3), st.integers(0, 100),
                   st.integers(0, 1), st.integers(0, 4), st.integers(0, 1), st.integers(44, 61))
tables = st.lists(report, min_size=1, max_size=40)


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, t, v, s, x, ln, d, g, None) for i, (t, v, s, x, ln, d, g) in enumerate(rows)], SCHEMA)


def brute_exit_lanes(rows):
    groups = defaultdict(list)
    for seq, (t, v, s, x, ln, d, g) in enumerate(rows):
        if ln == 4:
            groups[(t // 3600 * 3600, x)].append((seq, t))
    return sorted((w, min(m)[1], x, 4, len(m)) for (w, x), m in groups.items())


def brute_speeding(rows):
    per_vehicle = defaultdict(list)
    for seq, (t, v, s, x, ln, d, g) in enumerate(rows):
        if d == 0 and 45 <= g <= 60:
            per_vehicle[(t // 30 * 30, x, v)].append((seq, t, s))
    kept = defaultdict(list)
    for (w, x, v), m in per_vehicle.items():
        mean = sum(s for _, _, s in m) // len(m)
        if mean > 45:
            kept[(w, x)].append((min(m)[1], v))
    out = []
    for (w, x), vs in kept.items():
        vs.sort()
        out.append((w, min(t for t, _ in vs), x, len(vs),
                    "[ " + " - ".join(str(v) for _, v in vs) + " ]"))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_exit_lanes_match_brute_force(spark, rows):
    got = sorted(tuple(r) for r in traffic.exit_lane_counts(_frame(spark, rows)).collect())
    assert got == brute_exit_lanes(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_speeding_matches_brute_force(spark, rows):
    got = sorted(tuple(r) for r in traffic.speeding_vehicles(_frame(spark, rows)).collect())
    assert got == brute_speeding(rows)


def test_results_ignore_partitioning(spark, small_dir):
    from roadwatch.sources.tables import read_position_reports
    reports = read_position_reports(spark, small_dir)
    for query in (traffic.exit_lane_counts, traffic.speeding_vehicles,
                  traffic.segment_speeds_two_outputs):
        a = query(reports)
        b = query(reports.repartition(7, "vid"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
