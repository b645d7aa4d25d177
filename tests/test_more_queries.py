import math
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.plans import congestion, models, sweeps, traffic
from roadwatch.sources.tables import read_position_reports, read_run_settings
from tests.conftest import assert_same_rows, duck, rows_of_spark


@pytest.fixture(scope="module")
def reports(spark, small_dir):
    return read_position_reports(spark, small_dir)


@pytest.mark.parametrize("query,sql", [
    (sweeps.speeding_vehicles_sweep, sweeps.SPEEDING_VEHICLES_SWEEP_SQL),
    (sweeps.segment_speeds_sweep, sweeps.SEGMENT_SPEEDS_SWEEP_SQL),
    (sweeps.lane_counts_sweep, sweeps.LANE_COUNTS_SWEEP_SQL),
], ids=["speeding", "segment", "lanes"])
def test_sweeps_match_reference_sql(spark, small_dir, reports, query, sql):
    settings = read_run_settings(spark, small_dir)
    assert_same_rows(query(reports, settings), duck(small_dir), sql)


def test_sweep_reproduces_single_job(spark, small_dir, reports):
    settings = read_run_settings(spark, small_dir)
    sweep = sweeps.speeding_vehicles_sweep(reports, settings).where("setting_id = 1")
    single = traffic.speeding_vehicles(reports)
    assert rows_of_spark(sweep.drop("setting_id")) == rows_of_spark(single)


def test_sweep_rejects_null_parameter(spark, odd_dir):
    # This copy of the settings has a speeding row with a NULL start segment.
    with pytest.raises(ValueError):
        sweeps.speeding_vehicles_sweep(read_position_reports(spark, odd_dir),
                                       read_run_settings(spark, odd_dir))


def _brute_regions(cells):
    """Breadth-first search over slow cells, for checking."""
    by_group = {}
    for xway, d, minute, seg, n in cells:
        by_group.setdefault((xway, d), {})[(minute, seg)] = n
    out = set()
    for (xway, d), grid in by_group.items():
        seen = set()
        for start in sorted(grid):
            if start in seen:
                continue
            comp, queue = [], deque([start])
            seen.add(start)
            while queue:
                m, s = queue.popleft()
                comp.append((m, s))
                for dm in (-1, 0, 1):
                    for ds in (-1, 0, 1):
                        nb = (m + dm, s + ds)
                        if nb in grid and nb not in seen:
                            seen.add(nb)
                            queue.append(nb)
            anchor = min(comp)
            out.add((xway, d, anchor[0], anchor[1], len(comp), min(m for m, _ in comp),
                     max(m for m, _ in comp), min(s for _, s in comp), max(s for _, s in comp),
                     sum(grid[c] for c in comp)))
    return out


@pytest.mark.parametrize("threshold", [40, 55])
def test_congestion_regions_match_brute_force(spark, reports, threshold):
    cells = [tuple(r) for r in congestion.slow_cells(reports, threshold)
             .select("xway", "dir", "minute", "seg", "n").collect()]
    got = {tuple(r) for r in congestion.congestion_regions(reports, threshold).collect()}
    assert got == _brute_regions(cells)


def test_speed_forecast_beats_last_hour(spark, small_dir, reports, tmp_path):
    pred = models.segment_speed_forecast(reports, str(tmp_path / "model")).toPandas()
    con = duck(small_dir)
    con.register("pred", pred)
    mae, base = con.execute("""
        WITH actual AS (SELECT xway, dir, seg, avg(speed) AS a FROM position_reports
                        WHERE time_s >= 18000 GROUP BY ALL),
        h4 AS (SELECT xway, dir, seg, avg(speed) AS b FROM position_reports
               WHERE time_s >= 14400 AND time_s < 18000 GROUP BY ALL),
        r4 AS (SELECT xway, dir, avg(speed) AS rb FROM position_reports
               WHERE time_s >= 14400 AND time_s < 18000 GROUP BY ALL)
        SELECT avg(abs(p.predicted_speed - a.a)), avg(abs(coalesce(h4.b, r4.rb) - a.a))
        FROM actual a JOIN pred p USING (xway, dir, seg)
        LEFT JOIN h4 USING (xway, dir, seg) LEFT JOIN r4 USING (xway, dir)""").fetchone()
    n_cells = con.execute("SELECT count(DISTINCT (xway, dir, seg)) FROM position_reports "
                          "WHERE time_s >= 18000").fetchone()[0]
    assert len(pred) == n_cells
    assert mae <= base
    assert models.load_speed_forecast(str(tmp_path / "model")) is not None


def test_exit_intent_scores_held_out_hour(spark, reports):
    scored = models.exit_intent_classifier(reports)
    rows = scored.select("time_s", "label", "p_exit").collect()
    assert rows and all(r.time_s >= models.TRAIN_END_S and 0 <= r.p_exit <= 1 for r in rows)
    assert len(rows) == reports.where(f"vid <> 0 and time_s >= {models.TRAIN_END_S}").count()
    assert any(r.label is None for r in rows)  # latest reports are scored too


def test_speed_forecast_reads_reports_once(spark, reports):
    plan = models.segment_speed_forecast(reports)._jdf.queryExecution().toString()
    assert "FileScan" not in plan  # only the small hourly table is left to read


def test_profile_clusters_settle(spark, reports):
    clusters = models.speed_profile_clusters(reports).toPandas()
    bands = [c for c in clusters.columns if c.startswith("band_")]
    centres = clusters.groupby("cluster")[bands].mean()
    x = clusters[bands].to_numpy()
    dist = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = centres.index.to_numpy()[dist.argmin(axis=1)]
    # Settled: every vehicle sits in the cluster whose centre is nearest.
    assert (nearest == clusters["cluster"].to_numpy()).mean() > 0.99


def test_anomaly_scores_cover_every_report(spark, reports):
    scores = models.speed_anomaly_scores(reports)
    assert scores.count() == reports.count()
    mean_z = scores.groupBy("xway", "seg", "dir", F.expr("pmod(time_s div 3600, 24)")) \
        .agg(F.avg("z_score").alias("m"))
    assert mean_z.agg(F.max(F.abs("m"))).first()[0] < 1e-6
