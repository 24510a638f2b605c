"""The nightly CSV run against the same rules applied file by file in plain Python."""

from __future__ import annotations

import csv
import io
import os
import re
from decimal import Decimal

import duckdb
import pytest

from shoplake.plans import catalog
from shoplake.schema import ENTITIES


def typed(text, kind):
    if text is None or kind == "string":
        return text
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    value, scale = Decimal(text), 4 if kind.startswith("decimal") else 0
    return value if value == round(value, scale) else None


def read_files(files):
    """``(table, night, header, rows of text by column name)`` of every file."""
    for path, arrived, content in files:
        table = path.split("/")[0]
        if table not in ENTITIES or path.count("/") != 1 or not path.endswith(".csv"):
            continue
        records = [[f.strip(" \t") for f in r] for r in csv.reader(io.StringIO(content.lstrip("\ufeff"), newline="")) if r]
        rows = [{n: None if v in ("", "NA") else v for n, v in zip(records[0], r)} for r in records[1:]]
        yield table, arrived.date(), records[0], rows


@pytest.fixture(scope="module")
def uploads(spark, sf001):
    files = spark.read.parquet(f"{sf001}/csv_uploads.parquet")
    return list(read_files(files.select("file_path", "arrived_at", "content").collect()))


def test_column_profile_matches_a_plain_reader(spark, sf001, uploads):
    want = {}
    for table in {u[0] for u in uploads}:
        mine = [u for u in uploads if u[0] == table]
        for name in ENTITIES[table].business_columns:
            texts = [r.get(name) for u in mine for r in u[3]]
            values = [typed(t, ENTITIES[table].type_of(name)) for t in texts]
            filled = [v for v in values if v is not None]
            want[table, name] = (len(mine), sum(name not in u[2] for u in mine), len(texts), len(filled),
                                 len(set(filled)), sum(t is not None for t in texts) - len(filled))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in catalog.ingest_csv_folders(spark, sf001).collect()}
    assert got == want
