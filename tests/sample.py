"""A small sample whose results the tests state in full.

All people and dates are invented. Every rule has a case: a repeated interview
record, two outcomes on one day, a rejection, an interview before applying, a
person hired twice, open applications, and an application without interviews.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS

day = dt.date.fromisoformat

CANDIDATES = [
    (11, "Ida Novak", "Referral", day("2021-10-04")),
    (12, "Omar Haddad", "LinkedIn", day("2021-11-30")),
    (13, "Lin Wei", "Referral", day("2021-12-13")),
    (14, "Sara Costa", "Career Page", day("2022-01-17")),
    (15, "Tom Berg", "LinkedIn", day("2022-03-01")),
]

APPLICATIONS = [
    (101, 11, "Senior", day("2021-11-08"), day("2021-12-20")),
    (102, 12, "Junior", day("2021-12-01"), day("2022-02-14")),
    (103, 13, "Junior", day("2021-12-27"), None),
    (104, 14, "Executive", day("2022-01-17"), day("2022-01-31")),
    (105, 12, "Senior", day("2022-02-21"), day("2022-02-25")),
    (106, 15, "Junior", day("2022-03-02"), None),
    (107, 11, "Executive", day("2022-01-05"), day("2022-03-09")),
]

#: Records that enter an earlier one again.
REPEATED = {1003, 1006, 1012}
INTERVIEWS = [
    (1001, 101, day("2021-11-15"), "Passed"),
    (1002, 101, day("2021-11-29"), "Passed"),
    (1003, 101, day("2021-11-15"), "Passed"),
    (1004, 102, day("2021-12-13"), "Passed"),
    (1005, 102, day("2022-01-10"), "Rejected"),
    (1006, 102, day("2022-01-10"), "Rejected"),
    (1007, 102, day("2022-01-10"), "Passed"),
    (1008, 103, day("2021-12-20"), "No Show"),
    (1009, 104, day("2022-01-24"), "Passed"),
    (1010, 107, day("2022-02-02"), "No Show"),
    (1011, 107, day("2022-02-09"), "Passed"),
    (1012, 107, day("2022-02-09"), "Passed"),
]


def candidates(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else CANDIDATES, RAW_CANDIDATES)


def applications(spark, rows=None):
    rows = rows if rows is not None else APPLICATIONS
    full = [r if len(r) == 6 else (*r, Decimal("50000.00")) for r in rows]
    return spark.createDataFrame(full, RAW_APPLICATIONS)


def interviews(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else INTERVIEWS, RAW_INTERVIEWS)


def models(spark, as_of="2022-04-10", cands=None, apps=None, ints=None):
    from hirelake.plans.models import Models
    return Models(spark, None, as_of, overrides={
        "raw_candidates": candidates(spark, cands),
        "raw_applications": applications(spark, apps),
        "raw_interviews": interviews(spark, ints),
    })
