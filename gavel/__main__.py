"""Command line: run any job over a folder of stored tables.

    python -m gavel train  /data/auctions          # fit, save the bundle, print CV AUC and top features
    python -m gavel score  /data/auctions          # score every submitted ad with the newest bundle
    python -m gavel run term_sale_rates /data/auctions --out /data/reports/term_sale_rates

``run`` accepts the name of any job in :mod:`gavel.plans`; ``--out`` writes the
result as Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import inspect

from gavel.plans import evaluation, preparation, reporting, streams, training
from gavel.session import build_session

MODULES = (preparation, reporting, evaluation, training, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            first, rest = list(signature.parameters)[:2], list(signature.parameters.values())[2:]
            optional = all(p.default is not inspect.Parameter.empty for p in rest)
            if first == ["spark", "tables_dir"] and optional and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gavel", description="Auction-listing sale prediction on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for command, help_text in (("train", "fit and save the sale model"), ("score", "score submitted ads")):
        p = sub.add_parser(command, help=help_text)
        p.add_argument("tables_dir")
        p.add_argument("--out")
        if command == "train":
            p.add_argument("--search-term", help="train on the pages of this search term only")
    p = sub.add_parser("run", help="run one job by name")
    p.add_argument("job", choices=sorted(jobs()))
    p.add_argument("tables_dir")
    p.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "train":
        result = training.train_sale_model(spark, args.tables_dir, args.search_term)
        if args.search_term is None:
            training.top_features(spark, args.tables_dir).orderBy("rank").show(truncate=False)
    elif args.command == "score":
        result = training.score_ad_requests(spark, args.tables_dir)
    else:
        result = jobs()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
