"""Typed loads of delivered rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hirelake.sources.tables import cast_failures, conform

# Rows as a delivery might send them: text dates, integer salaries. Made up for the test.
DELIVERED = [(7, 3, "Senior", "2024-03-01", None, 85000), (8, 3, "Junior", "2024-02-29", "2024-04-01", 1)]
BAD = [(9, 3, "Junior", "2024-02-30", None, 10 ** 13)]
COLUMNS = "app_id int, candidate_id int, role_level string, applied_date string, decision_date string, expected_salary bigint"


def test_conform_casts_to_the_declared_types(spark):
    out = conform(spark.createDataFrame(DELIVERED, COLUMNS), "raw_applications")
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "bigint", "bigint", "string", "date", "date", "decimal(12,2)"]
    rows = sorted(out.collect())
    assert rows[0].applied_date == dt.date(2024, 3, 1)
    assert rows[0].expected_salary == Decimal("85000.00")
    assert rows[1].decision_date == dt.date(2024, 4, 1)


def test_bad_values_are_counted_and_refused(spark):
    df = spark.createDataFrame(DELIVERED + BAD, COLUMNS)
    got = {r.column_name: r.failures for r in cast_failures(df, "raw_applications").collect()}
    assert got == {"app_id": 0, "candidate_id": 0, "role_level": 0, "applied_date": 1,
                   "decision_date": 0, "expected_salary": 1}
    with pytest.raises(Exception):
        conform(spark.createDataFrame(BAD, COLUMNS), "raw_applications").collect()
