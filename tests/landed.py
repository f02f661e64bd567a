"""Writing small landed datasets to a scratch folder."""

from __future__ import annotations

import tempfile

from hirelake.schemas import SCHEMAS


def land(spark, scratch: str, tables: dict[str, list[tuple]], parts: int = 1) -> str:
    """Write each table as ``<folder>/<name>.parquet`` and return the folder."""
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder
