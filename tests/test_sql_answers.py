"""Every question that has a plain-SQL answer gives the same rows as its
Spark job, with DuckDB running the SQL over the same input tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from tradeflow.plans import jobs
from tradeflow.plans.sql_answers import sql_answer, sql_answer_names

JOB_FOR = {
    "scan_export_item_files": jobs.scan_item_files,
}


def job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.fixture(scope="module", params=["odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("export_item_lines", "package_lines", "source_files", "range_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield con
    con.close()


def rows(values):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else float(f"{v:.9g}")
        return v

    return Counter(tuple(norm(x) for x in r) for r in values)


@pytest.mark.parametrize("name", sql_answer_names())
def test_matches_sql_answer(spark, folder, duck, name):
    want = rows(duck.execute(sql_answer(name)).fetchall())
    got = rows(tuple(r) for r in job(name)(spark, folder).collect())
    assert got == want
