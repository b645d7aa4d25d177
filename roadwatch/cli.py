"""Command-line entry points for the three traffic jobs on raw report files.

    python -m roadwatch exit-lanes --input DIR --output DIR
    python -m roadwatch speeding --input DIR --output DIR --speed 45 --time 30 \\
        --start-segment 45 --end-segment 60
    python -m roadwatch segment-speeds --input DIR --output1 DIR --output2 DIR --segment 47

By default a line with a missing or malformed needed field fails the job
before anything is written; ``--rejects DIR`` quarantines such lines to a
table instead.  Outputs are headerless CSV folders that replace earlier ones;
those without a path are skipped.

With ``--stream DIR`` the job runs as a stream: it takes the files in the order in which they
were written, emits each window once when it closes and drops late reports.  Its state
is kept in DIR, so a stopped job goes on where it was.
"""

from __future__ import annotations

import argparse

from roadwatch.plans import ingest
from roadwatch.session import build_session
from roadwatch.streaming import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadwatch")
    sub = parser.add_subparsers(dest="job", required=True)

    def common(p):
        p.add_argument("--input", required=True, help="folder of raw report text files")
        p.add_argument("--rejects", help="quarantine bad lines here instead of failing")
        p.add_argument("--stream", metavar="DIR", help="run as a stream and keep its state here")
        p.add_argument("--master", help="Spark master, e.g. local[8]")

    p = sub.add_parser("exit-lanes", help="hourly exit-lane report counts per highway")
    common(p)
    p.add_argument("--output", help="headerless CSV (optional)")

    p = sub.add_parser("speeding", help="speeders per highway and window")
    common(p)
    p.add_argument("--output", help="headerless CSV (optional)")
    p.add_argument("--speed", type=int, required=True)
    p.add_argument("--time", type=int, required=True, help="window length in seconds")
    p.add_argument("--start-segment", type=int, required=True)
    p.add_argument("--end-segment", type=int, required=True)

    p = sub.add_parser("segment-speeds", help="hourly vehicle means and fastest vehicle")
    common(p)
    p.add_argument("--output1", help="per-vehicle hourly means (optional)")
    p.add_argument("--output2", help="fastest vehicle per highway and hour (optional)")
    p.add_argument("--segment", type=int, required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"roadwatch-{args.job}")
    strict = args.rejects is None
    if args.stream and args.job == "exit-lanes":
        jobs.stream_exit_lanes(spark, args.input, args.stream, args.output, args.rejects)
    elif args.stream and args.job == "speeding":
        jobs.stream_speeding(spark, args.input, args.stream, args.output, args.speed, args.time,
                             args.start_segment, args.end_segment, args.rejects)
    elif args.stream:
        jobs.stream_segment_speeds(spark, args.input, args.stream, args.output1, args.output2,
                                   args.segment, args.rejects)
    elif args.job == "exit-lanes":
        ingest.run_exit_lane_job(spark, args.input, args.output, strict, args.rejects)
    elif args.job == "speeding":
        ingest.run_speeding_job(spark, args.input, args.output, args.speed, args.time,
                                args.start_segment, args.end_segment, strict, args.rejects)
    else:
        ingest.run_segment_job(spark, args.input, args.output1, args.output2, args.segment,
                               strict, args.rejects)


if __name__ == "__main__":
    main()
