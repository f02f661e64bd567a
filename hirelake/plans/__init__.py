"""Hiring models and reports as DataFrame-to-DataFrame functions.

No function here triggers a Spark action; each returns a lazy plan that
Catalyst optimises as a whole (view inlining, column pruning, predicate
pushdown into the Parquet scans).
"""
