"""Command line: ``python -m waymark.cli <command> ...``.

report  run every analysis over element and trip tables, one output folder each
ingest  parse raw OSM XML files into the element tables that ``report`` reads, and a quarantine
"""

from __future__ import annotations

import argparse

from waymark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="waymark")
    parser.add_argument("--master", default=None, help="Spark master; default: the one given to spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run all analyses")
    rep.add_argument("--nodes", required=True)
    rep.add_argument("--ways", required=True)
    rep.add_argument("--relations", required=True)
    rep.add_argument("--trips", required=True)
    rep.add_argument("--csv-trips", action="store_true", help="trips are CSV files with a header, not Parquet")
    rep.add_argument("--stations", help="station table; without it, its analyses are left out")
    rep.add_argument("--out", required=True)
    rep.add_argument("--only", nargs="*")
    rep.add_argument("--parallelism", type=int, default=4, help="analyses submitted at once")

    ing = sub.add_parser("ingest", help="parse raw OSM XML files")
    ing.add_argument("--input", required=True, help="file or folder of .osm text files")
    ing.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "report":
        from waymark.plans.report import run_report

        run_report(spark, args.nodes, args.ways, args.relations, args.trips, args.out, args.only,
                   args.parallelism, args.csv_trips, args.stations).show(100, False)
    elif args.command == "ingest":
        from waymark.plans.ingest import load_osm_files, read_ingested

        load_osm_files(spark, args.input, args.out)
        read_ingested(spark, f"{args.out}/ingested").groupBy("status", "element_type").count().show()


if __name__ == "__main__":
    main()
