"""Splitting the raw tables into records that meet every load constraint and those that don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.schemas import LOAD_CONSTRAINTS
from hirelake.session import checkpoint_root

REASONS = ["primary_key", "not_null", "max_length", "foreign_key"]


def judged_records(df: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """The distinct records of a table with ``reasons``: the kinds of constraint that each one breaks.

    Different records with one id all break the primary key. A parent counts
    only if it is among the ``accepted`` records of its table. Repeated ids are
    counted before they are joined back, so no id's records meet in one task.
    """
    constraints = [c for c in LOAD_CONSTRAINTS if c.table == table]
    columns = df.columns
    key = next(c.column for c in constraints if c.kind == "primary_key")
    records = df.distinct()
    repeated = records.groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("_repeated"))
    records = records.join(repeated, key, "left")
    broken = {"primary_key": F.col("_repeated").isNotNull(), "not_null": F.col(key).isNull()}
    for c in constraints:
        if c.kind == "not_null":
            rule = F.col(c.column).isNull()
        elif c.kind == "max_length":
            rule = F.coalesce(F.char_length(c.column) > c.limit, F.lit(False))
        elif c.kind == "foreign_key":
            parents = accepted[c.parent_table].select(
                F.col(c.parent_column).alias(c.column), F.lit(True).alias("_has_parent"))
            records = records.join(parents, c.column, "left")
            rule = F.col(c.column).isNotNull() & F.col("_has_parent").isNull()
        else:
            continue
        broken[c.kind] = broken[c.kind] | rule if c.kind in broken else rule
    reasons = F.array_compact(F.array(*[F.when(broken[r], r) for r in REASONS if r in broken]))
    return records.select(*columns, reasons.alias("reasons"))


def split_records(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Accepted and rejected records of the raw tables, parents judged before their children.

    Each judged table is checkpointed, since its children, its accepted and
    its rejected records all read it.
    """
    accepted, rejected = {}, {}
    for table, df in tables.items():
        checkpoint_root(df.sparkSession)
        judged = judged_records(df, table, accepted).checkpoint()
        accepted[table] = judged.where(F.size("reasons") == 0).drop("reasons")
        rejected[table] = judged.where(F.size("reasons") > 0)
    return accepted, rejected
