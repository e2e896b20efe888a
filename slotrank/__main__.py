"""Command-line entry point: ``python -m slotrank check|full --input FOLDER``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import get_args

from slotrank.learning.settings import TREE_SHAPES
from slotrank.operators.metrics import TiePolicy
from slotrank.operators.sampling import DEFAULT_SEED
from slotrank.operators.splits import DEFAULT_CUTOFF
from slotrank.plans.run import MODE_ROUNDS, run
from slotrank.session import get_spark
from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import scratch

_TREE_OPTIONS = ("learning_rate", "depth", "leaves", "max_bins", "l2", "min_gain")


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="slotrank", description="Learn to re-rank search result lists."
    )
    parser.add_argument(
        "mode",
        choices=MODE_ROUNDS,
        help="check: a tenth of the actions; full: all, with export",
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the logs, the catalogue and the template",
    )
    parser.add_argument(
        "--submission",
        help="new or empty folder for the submission; needed in full mode",
    )
    parser.add_argument("--features", help="keep the feature table here")
    parser.add_argument("--model", help="save the last model fitted as this new file")
    parser.add_argument(
        "--progress",
        help="save trees in this folder as they are fitted, and resume from them",
    )
    parser.add_argument(
        "--rounds", type=int, help=f"boosting rounds (default: {MODE_ROUNDS})"
    )
    parser.add_argument(
        "--trees",
        choices=TREE_SHAPES,
        default="level",
        help="sets the defaults of the next six",
    )
    parser.add_argument("--learning-rate", type=float, help="weight of each tree")
    parser.add_argument("--depth", type=int, help="most levels of a tree")
    parser.add_argument("--leaves", type=int, help="most leaves of a tree")
    parser.add_argument("--max-bins", type=int, help="most bins of a feature")
    parser.add_argument("--l2", type=float, help="penalty on squared leaf values")
    parser.add_argument("--min-gain", type=float, help="what a split must gain")
    parser.add_argument(
        "--ties",
        choices=get_args(TiePolicy),
        default="block",
        help="how nDCG treats equal scores",
    )
    parser.add_argument(
        "--cutoff",
        type=int,
        default=DEFAULT_CUTOFF,
        help="first epoch second of the holdout",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="seed of the sample in check mode",
    )
    args = parser.parse_args(argv)
    if args.mode == "full" and not args.submission:
        parser.error("full mode needs --submission")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slotrank").setLevel(logging.INFO)
    spark = get_spark()
    rounds = MODE_ROUNDS[args.mode] if args.rounds is None else args.rounds
    tree_options = {
        name: value
        for name in _TREE_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    with scratch(spark):
        report = run(
            Inputs(spark, args.input),
            args.mode,
            args.submission,
            replace(
                TREE_SHAPES[args.trees],
                rounds=rounds,
                progress_folder=args.progress,
                **tree_options,
            ),
            args.cutoff,
            args.seed,
            args.features,
            args.ties,
        )
        if args.model:
            (report.final_model or report.validation.model).save(spark, args.model)
        round_metrics = [
            row.asDict()
            for row in report.rounds.orderBy(
                ["stage", "n_rounds"], ascending=[0, 1]
            ).collect()
        ]
        details = {
            "top_features": report.validation.top_features,
            "rounds": round_metrics,
        }
        print(json.dumps(report.summary.first().asDict() | details, indent=2))


if __name__ == "__main__":
    main()
