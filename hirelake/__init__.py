"""hirelake: recruiting-data warehouse jobs written as Spark DataFrame plans.

The package turns three landed tables of an applicant tracking system
(candidates, applications, interviews), a change feed of applications and a
feed of candidate sign-ups into a staging layer, a one-row-per-application
hiring mart, data-quality checks and monthly reports.

Layout:

* ``sources``    typed reads of landed files, schema checks, the table store
* ``functions``  column expressions (month arithmetic, strict date parsing,
                 name normalisation)
* ``operators``  generic DataFrame operators (keep-first dedup, month sweeps,
                 latest-change merge, sequential ids, data tests)
* ``plans``      the hiring models and reports, DataFrame in, DataFrame out
* ``jobs``       batch jobs that store results (loads, refreshes, full run)
* ``streaming``  Structured Streaming jobs over the same feeds
* ``queries``    one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.2.0"
