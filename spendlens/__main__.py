"""Command line: ``python -m spendlens <command>`` (or through ``spark-submit``).

Commands:

- ``ingest RAW_DIR LEDGER_DIR``: unzip the yearly archives under ``RAW_DIR``
  (``<year>/<name>.zip``), write the ledger partitioned by fiscal year and
  print the skip report, entities per year and the execution-rate top 10.
- ``ledger LINES_PATH LEDGER_DIR``: build the ledger from an
  ``expense_lines`` Parquet table and write it.
- ``rates LEDGER_DIR YEAR``: print the execution rate of a year.
"""

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _print_all(rows: DataFrame) -> None:
    """Print every row, tab-separated below the column names, fetching a partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="archives -> ledger")
    ingest.add_argument("raw_dir")
    ingest.add_argument("ledger_dir")
    ingest.add_argument("--expected", type=int, default=26, help="expected entities per year")
    ingest.add_argument("--members", default=None, help="regular expression: read only matching CSV members")
    ledger = sub.add_parser("ledger", help="expense_lines table -> ledger")
    ledger.add_argument("lines_path")
    ledger.add_argument("ledger_dir")
    rates = sub.add_parser("rates", help="execution rate of a year")
    rates.add_argument("ledger_dir")
    rates.add_argument("year", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"spendlens-{args.command}").getOrCreate()
    if args.command == "ingest":
        from spendlens.plans.ingest import ingest_archives
        from spendlens.sources.archives import archives_from_folder

        archives = archives_from_folder(spark, args.raw_dir)
        result = ingest_archives(archives, args.ledger_dir, args.expected, args.members)
        for report in (result.skipped, result.completeness.orderBy("fiscal_year"), result.top_rates):
            _print_all(report)
    elif args.command == "ledger":
        from spendlens.sources.ledger_store import store_ledger

        store_ledger(spark.read.parquet(args.lines_path), args.ledger_dir)
    else:
        from spendlens.operators.execution import execution_rate
        from spendlens.sources.ledger_store import read_ledger

        _print_all(execution_rate(read_ledger(spark, args.ledger_dir), args.year))
    return 0


if __name__ == "__main__":
    sys.exit(main())
