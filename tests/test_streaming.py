import os
import time

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from roadwatch.plans import traffic
from roadwatch.streaming import jobs

COLUMNS = ["seq", "time_s", "vid", "speed", "xway", "lane", "dir", "seg", "pos"]


def land(folder, batches, start_seq=0):
    """Write each batch of lane-4 event times on highway 0 as one Parquet file,
    with increasing modification times so the stream takes them in order."""
    os.makedirs(folder, exist_ok=True)
    seq = start_seq
    base = time.time() - 1000
    for b, times in enumerate(batches):
        rows = []
        for t in times:
            rows.append((seq, t, 7, 50, 0, 4, 0, 47, 0))
            seq += 1
        df = pd.DataFrame(rows, columns=COLUMNS).astype(
            {"seq": "int64", "time_s": "int64", "vid": "int32", "speed": "int32",
             "xway": "int32", "lane": "int32", "dir": "int32", "seg": "int32", "pos": "int32"})
        path = os.path.join(folder, f"batch-{start_seq:06d}-{b:04d}.parquet")
        df.to_parquet(path, index=False)
        os.utime(path, (base + start_seq + b, base + start_seq + b))
    return seq


def counts(job):
    rows = job.output("counts").collect()
    return sorted((r.window_start, r.first_time, r.n_reports) for r in rows)


def late(job):
    return sorted(r.time_s for r in job.late_rows().collect())


@pytest.mark.parametrize("batches,flush,expected,expected_late", [
    ([[10, 3599]], False, [], []),
    ([[10, 3600]], False, [(0, 10, 1)], []),
    ([[10], [10], [10], [10]], True, [(0, 10, 4)], []),
    ([[10, 3700], [20]], True, [(0, 10, 1), (3600, 3700, 1)], [20]),
    ([[10, 3700], [3800], [20, 3650]], True, [(0, 10, 1), (3600, 3700, 3)], [20]),
])
def test_exit_lane_stream_cases(spark, tmp_path, batches, flush, expected, expected_late):
    land(str(tmp_path / "in"), batches)
    job = jobs.exit_lane_stream_job(spark, str(tmp_path / "job"))
    job.run(jobs.report_stream(spark, str(tmp_path / "in")), flush=flush)
    assert counts(job) == expected
    assert late(job) == expected_late


def test_open_windows_are_kept_on_disk(spark, tmp_path):
    land(str(tmp_path / "in"), [[10, 3700]])
    before = dict(spark.conf.getAll)
    job = jobs.exit_lane_stream_job(spark, str(tmp_path / "job"))
    job.run(jobs.report_stream(spark, str(tmp_path / "in")))
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    assert dict(spark.conf.getAll) == before


def test_restart_mid_batch_gives_same_output(spark, tmp_path):
    batches = [[10, 20], [3700, 30], [3800, 7300], [50, 7400], [11000]]
    land(str(tmp_path / "in"), batches[:3])
    job = jobs.exit_lane_stream_job(spark, str(tmp_path / "job"))

    def stopping(step, at):
        calls = []

        def run(batch, batch_id):
            step(batch, batch_id)
            calls.append(batch_id)
            if len(calls) == at:
                raise RuntimeError("stopped after the batch's writes, before its commit")
        return run

    job.accept, job.emit = stopping(job.accept, 2), stopping(job.emit, 1)
    for _ in range(2):  # once while accepting rows, once while emitting windows
        with pytest.raises(StreamingQueryException):
            job.run(jobs.report_stream(spark, str(tmp_path / "in")), flush=False)
    job.run(jobs.report_stream(spark, str(tmp_path / "in")), flush=False)
    land(str(tmp_path / "in"), batches[3:], start_seq=100)
    job.run(jobs.report_stream(spark, str(tmp_path / "in")), flush=True)

    fresh = jobs.exit_lane_stream_job(spark, str(tmp_path / "fresh"))
    fresh.run(jobs.report_stream(spark, str(tmp_path / "in")), flush=True)
    assert counts(job) == counts(fresh)
    assert late(job) == late(fresh)
    assert len({(w, f) for w, f, _ in counts(job)}) == len(counts(job))


def test_input_after_a_flush_repeats_no_window(spark, tmp_path):
    land(str(tmp_path / "in"), [[10, 3700], [3800]])
    job = jobs.exit_lane_stream_job(spark, str(tmp_path / "job"))
    job.run(jobs.report_stream(spark, str(tmp_path / "in")))
    assert counts(job) == [(0, 10, 1), (3600, 3700, 2)]
    job.run(jobs.report_stream(spark, str(tmp_path / "in")))  # nothing new
    land(str(tmp_path / "in"), [[3900, 7200], [7200]], start_seq=100)
    job.run(jobs.report_stream(spark, str(tmp_path / "in")))
    assert counts(job) == [(0, 10, 1), (3600, 3700, 2), (7200, 7200, 2)]
    assert late(job) == [3900]


def test_input_during_a_run_is_counted_or_dropped_but_not_both(spark, tmp_path):
    folder = str(tmp_path / "in")
    land(folder, [[10, 3700], [3800]])
    job = jobs.exit_lane_stream_job(spark, str(tmp_path / "job"))
    accept, emit = job.accept, job.emit

    def accept_as_more_arrives(batch, batch_id):
        if batch_id == 0:
            land(folder, [[20, 30]], start_seq=100)
        accept(batch, batch_id)

    def emit_as_more_arrives(closed, batch_id):
        if batch_id == 0:
            land(folder, [[40, 3900]], start_seq=200)
        emit(closed, batch_id)

    job.accept, job.emit = accept_as_more_arrives, emit_as_more_arrives
    for _ in range(3):
        job.run(jobs.report_stream(spark, folder, files_per_batch=10), flush=False)
    job.run(jobs.report_stream(spark, folder))
    dropped, counted = late(job), sorted(r.time_s for r in job.counted_rows().collect())
    assert sorted(dropped + counted) == [10, 20, 30, 40, 3700, 3800, 3900]
    assert sum(n for _, _, n in counts(job)) == len(counted)
    assert 40 in dropped


def test_stream_equals_batch_minus_side_output(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from roadwatch.sources.tables import read_position_reports
    reports = read_position_reports(spark, small_dir)
    bounds = reports.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    landing = tmp_path / "in"
    landing.mkdir()
    edges = [None] + bounds + [None]
    base = time.time() - 100
    for k in range(4):
        part = reports
        if edges[k] is not None:
            part = part.where(F.col("seq") > edges[k])
        if edges[k + 1] is not None:
            part = part.where(F.col("seq") <= edges[k + 1])
        path = landing / f"chunk-{k}.parquet"
        part.toPandas().astype({"pos": "Int32"}).to_parquet(str(path), index=False)
        os.utime(str(path), (base + k, base + k))
    job = jobs.speeding_stream_job(spark, str(tmp_path / "job"))
    job.run(jobs.report_stream(spark, str(landing)))
    dropped = job.late_rows().select("seq")
    kept = reports.join(dropped, "seq", "left_anti")
    expected = traffic.speeding_vehicles(kept)
    got = job.output("speeders")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_rows_know_what_was_counted_beside_them(spark, tmp_path):
    land(str(tmp_path / "in"), [[10, 12, 3700], [20, 25], [3800, 30]])
    job = jobs.exit_lane_stream_job(spark, str(tmp_path / "job"))
    job.run(jobs.report_stream(spark, str(tmp_path / "in")))
    assert sorted((r.time_s, r.watermark_s, r.n_counted) for r in job.late_rows_beside_counts().collect()) \
        == [(20, 3700, 2), (25, 3700, 2), (30, 3700, 2)]
