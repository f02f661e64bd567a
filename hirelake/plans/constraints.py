"""Load constraints of the raw tables, counted in bulk before any write.

A constrained load refuses a row that breaks a primary key, a not-null
rule, a foreign key or a length limit. Files enforce none of these, so the
loader counts, per declared constraint, the rows that would be refused.
Per table, all not-null and length counts come from one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import quality
from hirelake.schemas import LOAD_CONSTRAINTS, Constraint

RESULT_SCHEMA = "table_name string, constraint_name string, column_name string, violations bigint"


def _row_rule(c: Constraint):
    col = F.col(c.column)
    if c.kind == "not_null":
        return col.isNull()
    if c.kind == "max_length":
        return col.isNotNull() & (F.char_length(col) > c.limit)
    raise ValueError(c.kind)


def load_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint with the number of rows it would refuse.

    Per table, the primary key and all not-null and length rules come from
    one keyed aggregate; each foreign key adds one aggregate of the child's
    keys and an anti-join with the parent's distinct keys.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Constraint]]] = {}
    for i, c in enumerate(LOAD_CONSTRAINTS):
        by_table.setdefault(c.table, []).append((i, c))
    for table, cs in by_table.items():
        df = tables[table]
        pk = [(i, c) for i, c in cs if c.kind == "primary_key"]
        rules = {f"c{i}": _row_rule(c) for i, c in cs if c.kind in ("not_null", "max_length")}
        if pk:
            counts = quality.keyed_rule_counts(df, pk[0][1].column, rules)
            cols = [(pk[0][0], "surplus")] + [(int(n[1:]), n) for n in rules]
        else:
            counts = df.agg(*[F.count_if(r).cast("long").alias(n) for n, r in rules.items()])
            cols = [(int(n[1:]), n) for n in rules]
        pairs = ", ".join(f"{i}, `{n}`" for i, n in cols)
        parts.append(counts.selectExpr(f"stack({len(cols)}, {pairs}) as (ord, violations)"))
        for i, c in cs:
            if c.kind == "foreign_key":
                v = quality.dangling_key_count(df, c.column, tables[c.parent_table], c.parent_column)
                parts.append(v.select(F.lit(i).alias("ord"), "violations"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    spark: SparkSession = counts.sparkSession
    decl = spark.createDataFrame(
        [(i, c.table, c.kind, c.column) for i, c in enumerate(LOAD_CONSTRAINTS)],
        "ord int, table_name string, constraint_name string, column_name string")
    return (decl.join(counts, "ord", "left")
            .select("table_name", "constraint_name", "column_name",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")))
