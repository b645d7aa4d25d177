"""The traffic jobs as streams over text files, started as from the command line."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from roadwatch.cli import main
from roadwatch.streaming import jobs


def write_file(folder, name, lines, age):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    os.utime(path, (time.time() - age,) * 2)


def csv(path):
    return sorted(line for file in path.glob("part-*") for line in file.read_text().splitlines())


@pytest.fixture
def feed(tmp_path):
    """Made-up lines; the bad ones lack a field that some of the jobs need."""
    folder = tmp_path / "feed in"
    write_file(folder, "gw 1/a#1.csv", ["time,vid,speed,xway,lane,dir,seg,pos", "10,1,60,0,4,0,47,9",
                                        "12,2,50,0,4,0,47,9", "15,3,40,0,1,0,50,9"], 100)
    write_file(folder, "b+2.csv", ["3700,1,70,0,4,1,47", "3701,2,x,0,4,0,47", "7300,4,+55,1,4,0,47,9,extra"], 50)
    return folder


def test_three_jobs(spark, feed, tmp_path):
    common = ["--input", str(feed), "--rejects"]
    main(["exit-lanes", *common, str(tmp_path / "bad1"), "--stream", str(tmp_path / "s1"),
          "--output", str(tmp_path / "out1")])
    assert csv(tmp_path / "out1") == ["10,0,4,2", "3700,0,4,2", "7300,1,4,1"]
    main(["speeding", *common, str(tmp_path / "bad2"), "--stream", str(tmp_path / "s2"), "--speed", "45",
          "--time", "30", "--start-segment", "45", "--end-segment", "60", "--output", str(tmp_path / "out2")])
    assert csv(tmp_path / "out2") == ["10,0,2,[ 1 - 2 ]", "7300,1,1,[ 4 ]"]
    main(["segment-speeds", *common, str(tmp_path / "bad3"), "--stream", str(tmp_path / "s3"),
          "--segment", "47", "--output2", str(tmp_path / "out3")])
    assert csv(tmp_path / "out3") == ["1,0,60", "1,0,70", "4,1,55"]
    assert not (tmp_path / "s3/sink/avg").exists()
    bad = {name: sorted((r.src_file, r.line.split(",")[0]) for r in spark.read.parquet(str(tmp_path / name)).collect())
           for name in ("bad1", "bad2")}
    assert bad == {"bad1": [("gw 1/a#1.csv", "time")], "bad2": [("b+2.csv", "3701"), ("gw 1/a#1.csv", "time")]}


def test_a_bad_line_fails_a_job_without_a_place_for_it(feed, tmp_path):
    with pytest.raises(StreamingQueryException, match="malformed report line"):
        main(["exit-lanes", "--input", str(feed), "--stream", str(tmp_path / "s"), "--output", str(tmp_path / "o")])
    assert not (tmp_path / "o").exists()


@pytest.fixture
def large_files(spark, tmp_path):
    """Two made-up files, each read in many parts; every seventh line is bad."""
    lines = ["" if i % 7 == 0 else f"{i},1,50,0,4,0,47,{'9' * (i % 5)}" for i in range(300)]
    for k in range(2):
        write_file(tmp_path / "large", f"{k}.csv", lines, 100 - k)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield str(tmp_path / "large"), lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_several_tasks_count_the_lines_of_a_file(spark, large_files, tmp_path):
    folder, lines = large_files
    job = jobs.exit_lane_line_stream_job(spark, str(tmp_path / "job"), str(tmp_path / "bad"))
    job.run(jobs.raw_file_stream(spark, folder, files_per_batch=2))
    assert len(list((tmp_path / "job/accepted/part=b000000000000").glob("part-*"))) > 2
    assert [tuple(r) for r in job.output("counts").collect()] == [(0, 1, 0, 4, 2 * sum(map(bool, lines)))]
    assert sorted(tuple(r.line_id) for r in spark.read.parquet(str(tmp_path / "bad")).collect()) \
        == [(f"{k}.csv", i + 1) for k in range(2) for i, line in enumerate(lines) if not line]
