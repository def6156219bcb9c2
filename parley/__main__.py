"""Command line: load landed log files into a store, report on it, or keep it current.

    python -m parley load             --store S --registry R [--strict]
    python -m parley load             --store S --files PATH... [--type gzip|txt] [--strict]
    python -m parley undo             --store S
    python -m parley analyze          --store S --report OUT
    python -m parley load-and-analyze --store S --registry R --report OUT [--strict]
    python -m parley stream           --store S --registry R --landing DIR --checkpoint C

``--registry`` is a Parquet table with the log_files columns whose ``path`` is
where each landed file can be read.
``--files`` names log files or globs instead, and loads all of them, in the order
named if ``--type`` says how they are compressed.  Else this goes by their suffix, and
they are loaded by age.  ``undo`` takes the latest load back out of the store.
Run it with spark-submit on a cluster; the session comes from there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.plans import incremental, table_exports
from parley.session import build_session
from parley.sources import logfiles
from parley.sources.store import Store
from parley.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parley", description=__doc__.split("\n\n")[0])
    modes = parser.add_subparsers(dest="mode", required=True)
    for mode in ("load", "analyze", "load-and-analyze", "stream", "undo", "import"):
        sub = modes.add_parser(mode)
        sub.add_argument("--store", required=True, help="root folder of the event store")
        if mode == "import":
            sub.add_argument("--exports", required=True, help="folder with messages.csv, statuses.csv and chats.csv")
            sub.add_argument("--zone", required=True, help="time zone of the exported times, such as Europe/Berlin")
        elif mode not in ("analyze", "undo"):
            source = sub.add_mutually_exclusive_group(required=True)
            source.add_argument("--registry", help="Parquet registry of landed files")
            if mode != "stream":
                source.add_argument("--files", nargs="+", help="log files to load, by path or glob")
                sub.add_argument("--type", choices=("gzip", "txt"), help="what --files are, whatever their names")
        if mode in ("analyze", "load-and-analyze"):
            sub.add_argument("--report", required=True, help="folder for the report lines")
        if mode in ("load", "load-and-analyze"):
            sub.add_argument("--strict", action="store_true",
                             help="refuse the load if any line is malformed or has a bad value")
            sub.add_argument("--refused", help="folder for the lines that make a strict load fail "
                             "(default: _refused under the store)")
        if mode == "stream":
            sub.add_argument("--landing", required=True, help="folder the log files land in")
            sub.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
            sub.add_argument("--watch", action="store_true", help="keep watching instead of stopping")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or build_session()
    store = Store(spark, args.store)

    def read_registry():
        return spark.read.schema(schemas.LOG_FILES).parquet(args.registry)

    if args.mode in ("load", "load-and-analyze"):
        taken = store.read("files")
        if args.files:
            after = taken.agg(F.max("file_id")).first()[0] or 0
            registry = (logfiles.register_as(spark, [(f, args.type) for f in args.files], after) if args.type
                        else logfiles.register(spark, args.files, after))
        else:  # files of earlier loads may be gone, and need no second look
            registry = read_registry().join(taken.select("file_id"), "file_id", "left_anti")
        lines = logfiles.read_registered(spark, registry)
        try:
            load_id = incremental.load_incremental(store, registry, lines, strict=args.strict)
        except incremental.LoadRefused as refused:
            target = args.refused or f"{args.store.rstrip('/')}/_refused"
            refused.lines.write.mode("overwrite").parquet(target)
            print(f"{refused}; they are listed in {target}", file=sys.stderr)
            return 2
        print(f"loaded as load {load_id}", file=sys.stderr)
    if args.mode in ("analyze", "load-and-analyze"):
        incremental.write_report(incremental.store_summary(store), args.report)
    if args.mode == "import":
        table_exports.import_export(store, args.exports, args.zone)
    if args.mode == "undo":
        print(f"took back load {incremental.undo_last_load(store)}", file=sys.stderr)
    if args.mode == "stream":
        query = ingest.start_ingest(spark, store, args.landing, read_registry, args.checkpoint,
                                    available_now=not args.watch)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
