"""The command line lists queries and runs one over a landed dataset."""

from __future__ import annotations

import tempfile

from hirelake.__main__ import main


def test_list_names_every_query(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "warehouse_full_run" in names and "hires" in names and "_models" not in names


def test_run_writes_the_result(spark, data_root, scratch):
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch) + "/aging"
    main(["run", "open_application_aging", f"{data_root}/sf0.001", "--as-of", "2025-06-30",
          "--out", out])
    rows = spark.read.parquet(out).collect()
    assert {r.age_bucket for r in rows} <= {"0-30", "31-90", "91-180", "181-365", "366+"}
    assert sum(r.open_applications for r in rows) > 0
