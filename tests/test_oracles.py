"""Every query with reference SQL returns exactly what DuckDB computes from the SQL.

Run over the sf0.01 tables and over the small table copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from judicata.plans import (counsel_jobs, fee_jobs, ingest, metadata_reports, party_jobs,
                            profile, text_jobs)
from judicata.plans.oracles import ORACLE_SQL
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root

MODULES = [ingest, metadata_reports, text_jobs, fee_jobs, party_jobs, counsel_jobs, profile]
TABLES = ["judgment_lines", "metadata_lines", "cause_lines", "surname_lines", "company_lines"]


def query_fn(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, folder, name):
    path = str(data_root() / folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} folder")
    got = spark_rows(query_fn(name)(spark, path))
    want = duck_rows(duck_for(path), ORACLE_SQL[name])
    assert sum(want.values()) > 0, "the oracle returns no rows"
    only_spark, only_sql = diff(got, want)
    assert got == want, f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
