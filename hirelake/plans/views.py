"""Catalog view definitions of the six published models (Spark SQL).

A permanent view is stored as SQL text and re-planned on every read, so
these views always reflect the current contents of the raw tables they
read. They state the same rules as the DataFrame plans: interviews keep
the lowest id per (app_id, interview_date, outcome); active months are
counted with a +1/-1 sweep and gap-filled from the event months; hires are
decided mart rows with no 'Rejected' interview.
"""

from __future__ import annotations

# (layer, view name, SQL body); ``{raw}`` is the database of the raw tables.
VIEW_DEFINITIONS: list[tuple[str, str, str]] = [
    ("staging", "stg_candidates", """
SELECT candidate_id, full_name, source, profile_created_date FROM {raw}.raw_candidates"""),
    ("staging", "stg_applications", """
SELECT app_id, candidate_id, role_level, applied_date, decision_date, expected_salary
FROM {raw}.raw_applications"""),
    ("staging", "stg_interviews", """
SELECT min(interview_id) AS interview_id, app_id, interview_date, outcome
FROM {raw}.raw_interviews
GROUP BY app_id, interview_date, outcome"""),
    ("marts", "dm_hiring_process", """
SELECT a.app_id, c.candidate_id, c.full_name, c.source, a.role_level, a.applied_date,
       a.decision_date, a.expected_salary,
       datediff(a.decision_date, a.applied_date) AS time_to_decision_days,
       coalesce(p.passed_interviews_count, 0L) AS passed_interviews_count
FROM staging.stg_applications a
JOIN staging.stg_candidates c ON a.candidate_id = c.candidate_id
LEFT JOIN (SELECT app_id, count_if(outcome = 'Passed') AS passed_interviews_count
           FROM staging.stg_interviews GROUP BY app_id) p ON p.app_id = a.app_id"""),
    ("analytics", "monthly_active_applications", """
WITH a AS (
  SELECT trunc(applied_date, 'MM') AS s,
         trunc(coalesce(decision_date, current_date()), 'MM') AS e
  FROM staging.stg_applications),
ev AS (
  SELECT s AS m, IF(s <= e, 1, 0) AS d, true AS st FROM a WHERE s IS NOT NULL
  UNION ALL
  SELECT add_months(e, 1) AS m, IF(s <= e, -1, 0) AS d, false AS st FROM a WHERE e IS NOT NULL),
d AS (SELECT m, sum(d) AS delta, bool_or(st) AS has_start, bool_or(NOT st) AS has_end
      FROM ev GROUP BY m),
w AS (
  SELECT m, delta,
         min(IF(has_start, m, NULL)) OVER () AS lo,
         greatest(max(IF(has_end, add_months(m, -1), NULL)) OVER (),
                  max(IF(has_start, m, NULL)) OVER ()) AS hi,
         lead(m) OVER (ORDER BY m) AS nxt,
         CAST(sum(delta) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS BIGINT) AS run
  FROM d),
cells AS (
  SELECT lo, hi, explode(transform(
           sequence(m, greatest(m, coalesce(add_months(nxt, -1), hi)), INTERVAL 1 MONTH),
           x -> named_struct('m', x, 'r', run))) AS c
  FROM w)
SELECT c.m AS report_month, c.r AS active_application_count
FROM cells WHERE c.m BETWEEN lo AND hi"""),
    ("analytics", "cumulative_hires_by_source", """
WITH hires AS (
  SELECT dm.source, trunc(dm.decision_date, 'MM') AS m
  FROM marts.dm_hiring_process dm
  LEFT ANTI JOIN (SELECT DISTINCT app_id FROM staging.stg_interviews
                  WHERE outcome = 'Rejected') r ON r.app_id = dm.app_id
  WHERE dm.decision_date IS NOT NULL),
counts AS (
  SELECT source, m, IF(source IS NULL, 0L, count(1)) AS n FROM hires GROUP BY source, m),
w AS (
  SELECT source, m, n,
         trunc(min(m) OVER (), 'YEAR') AS lo, max(m) OVER () AS hi,
         lead(m) OVER (PARTITION BY source ORDER BY m) AS nxt,
         row_number() OVER (PARTITION BY source ORDER BY m) AS rn,
         CAST(sum(n) OVER (PARTITION BY source ORDER BY m
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run
  FROM counts),
cells AS (
  SELECT source, explode(transform(
           sequence(IF(rn = 1, least(lo, m), m), coalesce(add_months(nxt, -1), hi),
                    INTERVAL 1 MONTH),
           x -> named_struct('m', x, 'p', IF(x = m, n, 0L), 'r', IF(x < m, 0L, run)))) AS c
  FROM w)
SELECT source, c.m AS hire_month, c.p AS monthly_hires, c.r AS cumulative_hires FROM cells"""),
]
