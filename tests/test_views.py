"""Published catalog views return the rows of the DataFrame plans."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelake.jobs.warehouse import publish_views, register_raw_tables
from hirelake.plans.models import Models
from tests.compare import rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_views_equal_plans(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    register_raw_tables(spark, tables)
    published = publish_views(spark)
    assert len(published) == 6
    m = Models(spark, tables, dt.date.today())
    for layer, name in published:
        view = spark.table(f"{layer}.{name}")
        plan = m[name].select(*view.columns)
        assert rows_of([r.asDict() for r in view.collect()], view.columns) == \
            rows_of([r.asDict() for r in plan.collect()], view.columns), name
