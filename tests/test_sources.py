"""Archive, CSV and ledger-store round trips (archives from ``tests/archives.py``)."""

import io
import os
import zipfile
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tests.archives import (
    archive_table,
    odd_archive_files,
)

@pytest.fixture(scope="module")
def odd_archives(spark):
    return archive_table(spark, odd_archive_files())


def test_python_workers_need_no_installed_package(data_root, tmp_path):
    """The archive scan runs where only the driver can import this package."""
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    table = os.path.join(data_root, "sf0.001", "declaration_archives.parquet")
    script = (
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from spendlens.sources.archives import zip_csv_scan\n"
        f"print('rows', zip_csv_scan(spark.read.parquet({table!r})).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "rows " in done.stdout, done.stderr[-2000:]
    assert int(done.stdout.split("rows ")[1].split()[0]) > 0


def test_command_line_ledger_and_rates(spark, small_dir, scratch, capsys):
    from spendlens.__main__ import main

    ledger_dir = os.path.join(scratch, "ledger")
    assert main(["ledger", os.path.join(small_dir, "expense_lines.parquet"), ledger_dir]) == 0
    years = sorted(year.name for year in Path(ledger_dir).glob("write=*/fiscal_year=*"))
    assert years and all(len(name) == len("fiscal_year=2020") for name in years)
    capsys.readouterr()
    assert main(["rates", ledger_dir, "2024"]) == 0
    out = capsys.readouterr().out
    assert "function_name" in out and "rate" in out
