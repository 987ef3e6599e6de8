"""CSV records over several lines against Python's csv module. All files are made up for these tests."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from pinstrain.plans import reports
from pinstrain.sources import files

ODD_LINES = ['a,"b', 'c",d', 'x"y,z', '"ab"c,"d', '""",', '",""', '"a""', 'b""",c"', '"",""', "plain,line", '"', ',"', '"q",w"e,"r', "", "é,\r"]


@pytest.fixture
def small_splits(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, "150")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_report_keeps_names_with_line_breaks(spark, tmp_path):
    rows = [("110001", "NEW\nDELHI", 'A "B", C', "Extreme", 100.0)]
    table = spark.createDataFrame(rows, reports.PRIORITY_SCHEMA)
    files.write_csv_table(table, str(tmp_path / "report"), single_file=True)
    assert [tuple(r) for r in files.read_csv_table(spark, str(tmp_path / "report"), reports.PRIORITY_SCHEMA, multi_line=True).collect()] == rows
