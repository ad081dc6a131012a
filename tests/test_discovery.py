"""Column types of CSV files against Python's csv module."""

import csv
import io
import os
import re
from collections import defaultdict
from datetime import datetime

import pytest

from tidewater.plans import jobs

NULLS = {"", "NA", "null", "n/a"}


def type_of(values):
    if values and all(re.fullmatch(r"[+-]?\d+", v) and -2**63 <= int(v) < 2**63 for v in values):
        return "bigint"
    if values and all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in values):
        return "double"
    return "boolean" if values and all(v.lower() in ("true", "false") for v in values) else "string"


def expected(texts):
    """(header, position, name, type, files, rows, nulls) of every column."""
    datasets = defaultdict(list)
    for text in texts:
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if records:
            datasets[tuple(records[0])].append([r for r in records[1:] if len(r) == len(records[0])])
    out = []
    for names, held in datasets.items():
        rows = [row for file in held for row in file]
        for at, name in enumerate(names):
            values = [row[at] for row in rows if row[at] not in NULLS]
            out.append((",".join(names), at + 1, name, type_of(values), len(held), len(rows), len(rows) - len(values)))
    return sorted(out)


#: Made-up files: whole and decimal numbers, truth values, dates, quotes, repeated names, torn rows.
TEXTS = [
    "id,amount,ok,day\n1,2.5,true,2024-01-01\n-3,NA,FALSE,\n4,1e3,n/a,x\n5,6\n",
    "id,amount,ok,day\r\n9223372036854775807,.5,True,2024-01-02\r\n",
    "id,amount\n9223372036854775808,7\n1,\"1,5\"\n",
    '"a ""b""",Id,id,\n"x\ny",1,2,3\n',
    "only,header\n", "", "\n\n", "none\nnull\n",
]


def landed(spark, texts):
    return spark.createDataFrame([(f"/lake/{i}.csv", datetime(2024, 1, 1), bytearray(text.encode())) for i, text in enumerate(texts)], "path string, modified_at timestamp_ntz, content binary")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_landed_files_match_the_csv_module(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("this copy of the tables is not there")
    current = {}
    for row in spark.read.parquet(f"{tables}/landing_files.parquet").collect():
        if row.path.startswith("/lake/raw-ingestion-zone/") and row.path.endswith(".csv"):
            current[row.path] = max(current.get(row.path, (datetime.min, b"")), (row.modified_at, bytes(row.content)))
    texts = [content.decode() for _, content in current.values()]
    assert sorted(map(tuple, jobs.csv_dataset_discovery(spark, tables).collect())) == expected(texts)
