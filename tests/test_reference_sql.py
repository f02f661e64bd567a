"""Every query with a reference statement returns exactly its rows."""

from __future__ import annotations

import duckdb
import pytest

from hirelake import queries
from hirelake.plans.reference_sql import statements
from tests.compare import assert_same_rows

TABLES = ["raw_candidates", "raw_applications", "raw_interviews", "application_changes",
          "candidate_intake"]
DATASETS = ["sf0.01", "odd"]


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


CASES = [n for n in statements() if hasattr(queries, n)]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference(spark, data_root, dataset, name):
    tables_dir = f"{data_root}/{dataset}"
    df = getattr(queries, name)(spark, tables_dir)
    assert_same_rows(df, _duck(tables_dir), statements()[name])
