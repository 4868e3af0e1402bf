"""Command-line jobs over raw feed files.

    python -m contrail rank-routes INPUT OUTPUT [--sql] [--mode strict|drop] [--overwrite]
    python -m contrail route-stream (--host H --port P | --watch DIR) [--seconds N] [--airports PATH] [--once]
    python -m contrail token-stream (--host H --port P | --watch DIR) [--seconds N] [--once]
    python -m contrail train-delay-model INPUT MODEL METRICS [--legacy-mode]
    python -m contrail holdout-delay-model INPUT [--origin ORD] [--train-year 2007] [--test-year 2008]
    python -m contrail score-stream WATCHED_DIR MODEL OUTPUT [--seconds 10] [--per-file-scaling] [--once]

Streams keep their checkpoint in ``--checkpoint`` (default: ``OUTPUT-checkpoint``,
beside the output). Started again with the same output, they resume where they
stopped and count every line once. Without ``--output`` the booking streams print
their counts and start afresh.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from contrail.operators import airports as ap
from contrail.operators.delay_model import DelayModel
from contrail.operators.evaluation import metrics_report_line
from contrail.plans.bookings import rank_booking_routes, rank_booking_routes_sql
from contrail.plans.delay_model import (delay_model_year_holdout, train_random_split_model)
from contrail.session import build_session, fresh_folder
from contrail.sources.files import airport_lines, booking_text_lines, flight_csv
from contrail.streaming import bookings as sb
from contrail.streaming import flights as sf
from contrail.streaming.sources import flight_csv_stream, socket_lines, text_line_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    rank = sub.add_parser("rank-routes", help="rank booking routes by count, write text")
    rank.add_argument("input")
    rank.add_argument("output")
    rank.add_argument("--sql", action="store_true", help="rank through SQL over a named table")
    rank.add_argument("--mode", choices=("drop", "strict"), default="strict",
                      help="fail on the first malformed line, or leave such lines out")
    rank.add_argument("--overwrite", action="store_true")

    stream_help = {"route-stream": "per-batch route counts of booking lines from a socket",
                   "token-stream": "per-batch comma token counts of lines from a socket"}
    for name in ("route-stream", "token-stream"):
        stream = sub.add_parser(name, help=stream_help[name])
        stream.add_argument("--host")
        stream.add_argument("--port", type=int)
        stream.add_argument("--watch", help="folder of arriving text files instead of a socket")
        stream.add_argument("--once", action="store_true",
                            help="process what has arrived, then stop")
        stream.add_argument("--seconds", type=int, default=60)
        stream.add_argument("--checkpoint", default=None)
        stream.add_argument("--output", default=None)
        if name == "route-stream":
            stream.add_argument("--airports", default=None, help="airport dimension file")

    train = sub.add_parser("train-delay-model", help="train, evaluate and save the delay model")
    train.add_argument("input")
    train.add_argument("model")
    train.add_argument("metrics")
    train.add_argument("--legacy-mode", action="store_true",
                       help="drop delays of -1 and fit the scaler on all rows")

    holdout = sub.add_parser("holdout-delay-model", help="train on one year, test on the next")
    holdout.add_argument("input")
    holdout.add_argument("--origin", default="ORD")
    holdout.add_argument("--train-year", type=int, default=2007)
    holdout.add_argument("--test-year", type=int, default=2008)

    score = sub.add_parser("score-stream", help="score flight files arriving in a folder")
    score.add_argument("watched")
    score.add_argument("model")
    score.add_argument("output")
    score.add_argument("--seconds", type=int, default=10)
    score.add_argument("--checkpoint", default=None)
    score.add_argument("--per-file-scaling", action="store_true",
                       help="scale each file with its own statistics")
    score.add_argument("--once", action="store_true", help="score what has arrived, then stop")
    return parser


def _beside(output: str) -> str:
    return f"{output.rstrip('/')}-checkpoint"


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"contrail-{args.job}", master=args.master)
    if args.job == "rank-routes":
        lines = booking_text_lines(spark, args.input)
        run = rank_booking_routes_sql if args.sql else rank_booking_routes
        run(spark, lines, args.output, mode=args.mode, overwrite=args.overwrite)
        return 0
    if args.job in ("route-stream", "token-stream"):
        trigger = ({"availableNow": True} if args.once
                   else {"processingTime": f"{args.seconds} seconds"})
        output = args.output or fresh_folder(spark, args.job)
        checkpoint = args.checkpoint or _beside(output)
        if args.watch:
            lines = text_line_stream(spark, args.watch)
        elif args.host and args.port:
            lines = socket_lines(spark, args.host, args.port)
        else:
            raise SystemExit("give --watch DIR, or --host and --port")
        if args.job == "route-stream":
            cities = None
            if args.airports:
                cities = ap.airport_cities(airport_lines(spark, args.airports)).checkpoint(eager=True)
            query = sb.start_route_counts(lines, output, checkpoint, cities=cities,
                                          seconds=args.seconds, show_rows=10, trigger=trigger)
        else:
            query = sb.start_token_counts(lines, output, checkpoint, seconds=args.seconds,
                                          show_rows=10, trigger=trigger)
        query.awaitTermination()
        return 0
    if args.job == "train-delay-model":
        result = train_random_split_model(spark, flight_csv(spark, args.input), args.model,
                                          args.metrics, drop_sentinel=args.legacy_mode,
                                          scale_on_all_rows=args.legacy_mode)
        result.show(truncate=False)
        return 0
    if args.job == "holdout-delay-model":
        result = delay_model_year_holdout(flight_csv(spark, args.input), args.origin,
                                          args.train_year, args.test_year)
        for row in metrics_report_line(result).collect():
            print(row["line"])
        return 0
    if args.job == "score-stream":
        model = DelayModel.load(spark, args.model)
        checkpoint = args.checkpoint or _beside(args.output)
        rows = flight_csv_stream(spark, args.watched).where(F.col("src_file").isNotNull())
        trigger = ({"availableNow": True} if args.once
                   else {"processingTime": f"{args.seconds} seconds"})
        if args.per_file_scaling:
            query = sf.start_per_file_scoring(rows, model.weights, args.output, checkpoint, trigger,
                                              whole_files=True)
        else:
            query = sf.start_scoring(rows, model, args.output, checkpoint, trigger)
        query.awaitTermination()
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
