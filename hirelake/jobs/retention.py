"""Removing the names of long inactive candidates from the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column
from hirelake.jobs.changes import INCREMENTAL_MART
from hirelake.jobs.deliveries import ACCEPTED, REJECTED
from hirelake.plans.changes import merge_changes
from hirelake.plans.models import MART, RAW, Models
from hirelake.plans.retention import inactive_candidates
from hirelake.session import checkpoint_root
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables

#: Months that data are kept after the last activity, unless a cutoff is given.
KEPT_MONTHS = 24
#: Stored tables with candidates' names.
NAMED = [("raw", "raw_candidates"), ("staging", "stg_candidates"), ("marts", MART),
         (ACCEPTED, "raw_candidates"), (REJECTED, "raw_candidates")]


def without_names(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """The same rows, with a null full_name for the given candidates."""
    gone = candidates.select("candidate_id", F.lit(True).alias("_gone"))
    return (rows.join(gone, "candidate_id", "left")
            .withColumn("full_name", F.when(F.col("_gone").isNull(), F.col("full_name")))
            .select(*rows.columns))


def candidate_retention_purge(spark: SparkSession, tables_dir: str, cutoff: _dt.date | str | None = None,
                              store: StoredTables | None = None) -> DataFrame:
    """Clear the names of candidates without activity since ``cutoff``; return them with their last date.

    Rows and all other columns stay. The landed files are not changed: run this
    after refreshes, which read names from there.
    """
    require_declared_schemas(spark, tables_dir, [*RAW, "application_changes"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    checkpoint_root(spark)
    m = Models(spark, tables_dir)
    limit = as_of_column(cutoff) if cutoff else F.add_months(F.current_date(), -KEPT_MONTHS)
    found = inactive_candidates(m["raw_candidates"], merge_changes(m["raw_applications"], m["application_changes"]),
                                m["raw_interviews"], limit).checkpoint()
    for layer, name in NAMED:
        if store.exists(layer, name):
            store.write(without_names(store.read(layer, name), found).checkpoint(), layer, name)
    if store.exists(*INCREMENTAL_MART):
        batches = without_names(store.read(*INCREMENTAL_MART), found).checkpoint()
        batches.write.mode("overwrite").partitionBy("batch_id").parquet(store.path(*INCREMENTAL_MART))
    return found
