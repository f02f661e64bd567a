"""Reference statements (DuckDB dialect) stating what the queries return.

Each constant is named for the query whose rows it states and reads the
landed tables as views named after them. They are written as directly as
the definitions allow (a range join for active months) so that they check
the Spark plans rather than mirror them. The as-of date is the engine's current date.
"""

STG_CANDIDATES = """
SELECT candidate_id, full_name, source, profile_created_date FROM raw_candidates"""

STG_APPLICATIONS = """
SELECT app_id, candidate_id, role_level, applied_date, decision_date, expected_salary
FROM raw_applications"""

_ACTIVE_INPUT = """act AS (
  SELECT CAST(date_trunc('month', applied_date) AS DATE) AS s,
         CAST(date_trunc('month', COALESCE(decision_date, current_date)) AS DATE) AS e{extra}
  FROM {source}),
bounds AS (SELECT min(s) AS lo, greatest(max(e), max(s)) AS hi FROM act),
months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM bounds, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                      INTERVAL 1 MONTH)) AS t(m)
  WHERE lo IS NOT NULL)"""

MONTHLY_ACTIVE_APPLICATIONS = "WITH " + _ACTIVE_INPUT.format(extra="", source="raw_applications") + """
SELECT months.report_month, count(act.s) AS active_application_count
FROM months LEFT JOIN act ON months.report_month BETWEEN act.s AND act.e
GROUP BY months.report_month"""

ACTIVE_MONTH_SPINE = "WITH " + _ACTIVE_INPUT.format(extra="", source="raw_applications") + """
SELECT report_month FROM months"""

APPLICATIONS_BY_MONTH_ROLE = """
SELECT CAST(date_trunc('month', applied_date) AS DATE) AS applied_month, role_level,
       count(*) AS applications
FROM raw_applications GROUP BY 1, 2"""

OPEN_APPLICATION_AGING = """
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE '366+' END AS age_bucket,
       count(*) AS open_applications, min(applied_date) AS oldest_applied_date
FROM (SELECT applied_date, CAST(current_date - applied_date AS INTEGER) AS age
      FROM raw_applications WHERE decision_date IS NULL AND applied_date <= current_date) t
GROUP BY 1"""

DECISION_BEFORE_APPLICATION = """
SELECT 'Decision before application' AS check_name, app_id, applied_date, decision_date
FROM raw_applications WHERE decision_date < applied_date"""

RAW_INTERVIEW_DUPLICATE_KEYS = """
SELECT app_id, interview_date, outcome, count(*) AS cnt FROM raw_interviews
GROUP BY app_id, interview_date, outcome HAVING count(*) > 1"""

INTERVIEW_DEDUP_AUDIT = """
SELECT app_id, interview_date, outcome, min(interview_id) AS kept_interview_id,
       count(*) - 1 AS removed_rows, count(DISTINCT interview_id) - 1 AS removed_ids
FROM raw_interviews GROUP BY app_id, interview_date, outcome HAVING count(*) > 1"""

CONFLICTING_CANDIDATE_PROFILES = """
SELECT candidate_id, count(*) AS versions, sum(n)::BIGINT AS raw_rows FROM (
  SELECT candidate_id, full_name, source, profile_created_date, count(*) AS n
  FROM raw_candidates GROUP BY ALL) v
GROUP BY candidate_id HAVING count(*) >= 2"""

ACCEPTED_VALUES_VIOLATIONS = """
SELECT 'raw_candidates' AS relation_name, 'source' AS column_name, source AS value, count(*) AS cnt
FROM raw_candidates WHERE source NOT IN ('LinkedIn', 'Referral', 'Career Page') GROUP BY source
UNION ALL
SELECT 'raw_interviews', 'outcome', outcome, count(*) FROM raw_interviews
WHERE outcome NOT IN ('Passed', 'Rejected', 'No Show') GROUP BY outcome"""

RELATIONSHIP_VIOLATIONS = """
SELECT 'raw_applications' AS relation_name, 'candidate_id' AS column_name, a.app_id AS row_id,
       a.candidate_id AS missing_key
FROM raw_applications a
WHERE a.candidate_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_candidates c WHERE c.candidate_id = a.candidate_id)
UNION ALL
SELECT 'raw_interviews', 'app_id', i.interview_id, i.app_id FROM raw_interviews i
WHERE i.app_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_applications a WHERE a.app_id = i.app_id)"""

_LOAD_SINGLE = """
SELECT '{t}' AS table_name, '{k}' AS constraint_name, '{c}' AS column_name, CAST(({e}) AS BIGINT)
  AS violations FROM {t}"""


def _load_constraints() -> str:
    parts = []
    rows = [
        ("raw_candidates", "primary_key", "candidate_id",
         "count(*) - count(DISTINCT candidate_id)"),
        ("raw_candidates", "not_null", "full_name", "count(*) FILTER (WHERE full_name IS NULL)"),
        ("raw_candidates", "not_null", "source", "count(*) FILTER (WHERE source IS NULL)"),
        ("raw_candidates", "not_null", "profile_created_date",
         "count(*) FILTER (WHERE profile_created_date IS NULL)"),
        ("raw_candidates", "max_length", "full_name", "count(*) FILTER (WHERE length(full_name) > 150)"),
        ("raw_candidates", "max_length", "source", "count(*) FILTER (WHERE length(source) > 50)"),
        ("raw_applications", "primary_key", "app_id", "count(*) - count(DISTINCT app_id)"),
        ("raw_applications", "not_null", "candidate_id",
         "count(*) FILTER (WHERE candidate_id IS NULL)"),
        ("raw_applications", "not_null", "role_level", "count(*) FILTER (WHERE role_level IS NULL)"),
        ("raw_applications", "not_null", "applied_date",
         "count(*) FILTER (WHERE applied_date IS NULL)"),
        ("raw_applications", "not_null", "expected_salary",
         "count(*) FILTER (WHERE expected_salary IS NULL)"),
        ("raw_applications", "foreign_key", "candidate_id",
         "count(*) FILTER (WHERE candidate_id IS NOT NULL AND candidate_id NOT IN "
         "(SELECT candidate_id FROM raw_candidates WHERE candidate_id IS NOT NULL))"),
        ("raw_applications", "max_length", "role_level",
         "count(*) FILTER (WHERE length(role_level) > 30)"),
        ("raw_interviews", "primary_key", "interview_id",
         "count(*) - count(DISTINCT interview_id)"),
        ("raw_interviews", "not_null", "app_id", "count(*) FILTER (WHERE app_id IS NULL)"),
        ("raw_interviews", "not_null", "interview_date",
         "count(*) FILTER (WHERE interview_date IS NULL)"),
        ("raw_interviews", "not_null", "outcome", "count(*) FILTER (WHERE outcome IS NULL)"),
        ("raw_interviews", "foreign_key", "app_id",
         "count(*) FILTER (WHERE app_id IS NOT NULL AND app_id NOT IN "
         "(SELECT app_id FROM raw_applications WHERE app_id IS NOT NULL))"),
        ("raw_interviews", "max_length", "outcome", "count(*) FILTER (WHERE length(outcome) > 20)"),
    ]
    for t, k, c, e in rows:
        parts.append(_LOAD_SINGLE.format(t=t, k=k, c=c, e=e))
    return "\nUNION ALL".join(parts)


LOAD_CONSTRAINT_VIOLATIONS = _load_constraints()

_CHANGES = """chg AS (SELECT DISTINCT * FROM application_changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM chg {where}),
last AS (SELECT * FROM ranked WHERE rn = 1),
base AS (SELECT DISTINCT * FROM raw_applications),
merged AS (
  SELECT app_id, candidate_id, role_level, applied_date, decision_date, expected_salary FROM base
  WHERE app_id NOT IN (SELECT app_id FROM last)
  UNION ALL
  SELECT app_id, candidate_id, role_level, applied_date, decision_date, expected_salary FROM last
  WHERE op <> 'delete')"""

APPLICATION_CHANGES_MERGE = "WITH " + _CHANGES.format(where="") + "\nSELECT * FROM merged"

APPLICATION_SNAPSHOT_AS_OF = ("WITH " + _CHANGES.format(where="WHERE changed_at <= current_timestamp")
                              + "\nSELECT * FROM merged")

APPLICATION_HISTORY = """
WITH chg AS (SELECT DISTINCT * FROM application_changes)
SELECT change_id, app_id, op, candidate_id, role_level, applied_date, decision_date, expected_salary,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY app_id ORDER BY changed_at, change_id) AS valid_to,
       (lead(change_id) OVER (PARTITION BY app_id ORDER BY changed_at, change_id) IS NULL
        AND op <> 'delete') AS is_current
FROM chg"""

CHANGE_FEED_FAULTS = """
WITH chg AS (SELECT DISTINCT * FROM application_changes)
SELECT change_id, app_id, 'unknown_app' AS fault FROM chg c
WHERE op IN ('update', 'delete')
  AND NOT EXISTS (SELECT 1 FROM raw_applications a WHERE a.app_id = c.app_id)
  AND NOT EXISTS (SELECT 1 FROM application_changes i WHERE i.op = 'insert' AND i.app_id = c.app_id)
UNION ALL
SELECT change_id, app_id, 'same_instant' FROM chg c
WHERE EXISTS (SELECT 1 FROM chg o WHERE o.app_id = c.app_id AND o.changed_at = c.changed_at
              AND o.change_id <> c.change_id)
UNION ALL
SELECT change_id, app_id, 'late' FROM chg WHERE ingested_at > changed_at + INTERVAL 24 HOURS
UNION ALL
SELECT change_id, app_id, 'redelivered' FROM chg c
WHERE (SELECT count(*) FROM application_changes r WHERE r.change_id = c.change_id) > 1"""

MONTHLY_ACTIVE_AFTER_CHANGES = (("WITH " + _CHANGES.format(where="") + ", "
                                 + _ACTIVE_INPUT.format(extra="", source="merged")) + """
SELECT months.report_month, count(act.s) AS active_application_count
FROM months LEFT JOIN act ON months.report_month BETWEEN act.s AND act.e
GROUP BY months.report_month""")


CANDIDATE_INTAKE_CONFORM = """
WITH t AS (
  SELECT *, trim(profile_created) AS p FROM candidate_intake),
d AS (
  SELECT *, CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(p, '%Y-%m-%d')::DATE END AS profile_created_date FROM t)
SELECT intake_id, received_at, full_name, source, profile_created_date,
       CASE WHEN full_name IS NULL THEN 'null_name'
            WHEN length(full_name) > 150 THEN 'long_name'
            WHEN source IS NULL THEN 'null_source'
            WHEN length(source) > 50 THEN 'long_source'
            WHEN profile_created_date IS NULL THEN 'bad_date' END AS reject_reason
FROM d"""

CANDIDATE_ID_ASSIGNMENT = f"""
WITH c AS ({CANDIDATE_INTAKE_CONFORM}),
acc AS (SELECT DISTINCT intake_id, received_at FROM c WHERE reject_reason IS NULL)
SELECT intake_id,
       CAST((SELECT COALESCE(max(candidate_id), 0) FROM raw_candidates)
            + row_number() OVER (ORDER BY received_at, intake_id) AS BIGINT) AS candidate_id
FROM acc"""

CANDIDATE_INTAKE_APPEND = f"""
WITH c AS ({CANDIDATE_INTAKE_CONFORM}),
acc AS (SELECT DISTINCT * FROM c WHERE reject_reason IS NULL),
ids AS ({CANDIDATE_ID_ASSIGNMENT})
SELECT ids.candidate_id, acc.full_name, acc.source, acc.profile_created_date
FROM acc JOIN ids USING (intake_id)"""

CANDIDATES_AFTER_INTAKE = f"""
SELECT candidate_id, full_name, source, profile_created_date FROM raw_candidates
UNION ALL
SELECT * FROM ({CANDIDATE_INTAKE_APPEND}) appended"""

_MONTHLY_ACTIVE_WITH = "monthly_active_applications AS (" + MONTHLY_ACTIVE_APPLICATIONS + ")"


_NN = "SELECT '{r}' AS relation_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {src}"


REOPENED_APPLICATIONS = """
WITH v AS (
  SELECT app_id, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS change_id, 'landed' AS op,
         decision_date, 0 AS k
  FROM (SELECT DISTINCT * FROM raw_applications) a
  UNION ALL
  SELECT app_id, changed_at, change_id, op, decision_date, 1 AS k
  FROM (SELECT DISTINCT * FROM application_changes) c),
o AS (
  SELECT *, lead(change_id) OVER w AS n_id, lead(changed_at) OVER w AS n_at,
         lead(op) OVER w AS n_op, lead(decision_date) OVER w AS n_dec,
         lead(k) OVER w AS n_k
  FROM v WINDOW w AS (PARTITION BY app_id ORDER BY k, changed_at, change_id))
SELECT app_id, n_id AS change_id, n_at AS reopened_at, decision_date AS removed_decision_date,
       CAST(CAST(n_at AS DATE) - decision_date AS INTEGER) AS days_decided
FROM o
WHERE decision_date IS NOT NULL AND n_k IS NOT NULL AND n_op = 'update' AND n_dec IS NULL"""

PROCESS_TRANSITIONS = """
WITH a AS (SELECT DISTINCT * FROM raw_applications),
s AS (SELECT app_id, interview_date, outcome, min(interview_id) AS interview_id FROM raw_interviews GROUP BY 1, 2, 3),
e AS (
  SELECT app_id, applied_date AS d, 0 AS k, 0 AS i, 'Applied' AS step FROM a
  UNION ALL SELECT app_id, decision_date, 2, 0, 'Decided' FROM a WHERE decision_date IS NOT NULL
  UNION ALL SELECT app_id, interview_date, 1, interview_id, CASE WHEN outcome IS NULL THEN 'Interview' ELSE 'Interview ' || outcome END
  FROM s WHERE app_id IN (SELECT app_id FROM a)),
n AS (SELECT app_id, d, step, lead(step) OVER w AS after, lead(d) OVER w AS d2
      FROM e WINDOW w AS (PARTITION BY app_id ORDER BY d, k, i))
SELECT step AS from_step, after AS to_step, count(*) AS transitions, count(DISTINCT app_id) AS applications,
       avg(d2 - d) AS avg_days
FROM n GROUP BY 1, 2"""

_MART = """m AS (
  SELECT a.*, c.source FROM raw_applications a JOIN raw_candidates c USING (candidate_id)),
hired AS (
  SELECT DISTINCT app_id FROM m WHERE decision_date IS NOT NULL
  AND app_id NOT IN (SELECT app_id FROM raw_interviews WHERE outcome = 'Rejected' AND app_id IS NOT NULL))"""

UNDECIDED_SHARE_BY_AGE = "WITH " + _MART + """,
t AS (
  SELECT source, coalesce(decision_date <= current_date, false) AS done,
         CASE WHEN decision_date <= current_date THEN decision_date - applied_date ELSE current_date - applied_date END AS days
  FROM m),
r AS (
  SELECT d.source, d.days, d.decided, count(*) AS at_risk
  FROM (SELECT source, days, count(*) AS decided FROM t WHERE done AND days >= 0 GROUP BY 1, 2) d
  JOIN t ON t.source IS NOT DISTINCT FROM d.source AND t.days >= d.days
  GROUP BY 1, 2, 3)
SELECT source, days, at_risk, decided,
       product(1 - decided / at_risk) OVER (PARTITION BY source ORDER BY days) AS undecided_share
FROM r"""

HIRE_REPORT_RESTATEMENTS = """
WITH p AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(ingested_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS TIMESTAMPTZ) AS published
  FROM application_changes),
reports AS (SELECT published FROM p UNION ALL SELECT TIMESTAMPTZ '1900-01-01'),
c AS (
  SELECT r.published, c.app_id, max_by(struct_pack(op, candidate_id, decision_date), (changed_at, change_id)) AS x
  FROM reports r JOIN application_changes c ON c.ingested_at < r.published GROUP BY 1, 2),
s AS (
  SELECT r.published, a.app_id, a.candidate_id, a.decision_date
  FROM reports r CROSS JOIN (SELECT DISTINCT * FROM raw_applications) a
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.published = r.published AND c.app_id = a.app_id)
  UNION ALL SELECT published, app_id, x.candidate_id, x.decision_date FROM c WHERE x.op <> 'delete'),
h AS (
  SELECT published, CAST(date_trunc('month', decision_date) AS DATE) AS hire_month, count(*) AS hires
  FROM s WHERE decision_date IS NOT NULL AND candidate_id IN (SELECT candidate_id FROM raw_candidates)
  AND app_id NOT IN (SELECT app_id FROM raw_interviews WHERE outcome = 'Rejected' AND app_id IS NOT NULL)
  GROUP BY 1, 2),
f AS (
  SELECT r.published, m.hire_month, coalesce(h.hires, 0) AS hires
  FROM reports r CROSS JOIN (SELECT DISTINCT hire_month FROM h) m LEFT JOIN h USING (published, hire_month)),
d AS (SELECT *, lag(hires) OVER (PARTITION BY hire_month ORDER BY published) AS previous_hires FROM f)
SELECT CAST(published AS DATE) AS published_on, hire_month, hires, previous_hires FROM d WHERE hires <> previous_hires"""

MART_ANONYMOUS_RELEASE = "WITH " + _MART + """,
i AS (SELECT app_id, count(*) AS passed FROM (SELECT DISTINCT app_id, interview_date FROM raw_interviews WHERE outcome = 'Passed') t GROUP BY 1),
r AS (
  SELECT candidate_id, source, role_level, year(applied_date) AS applied_year,
         CAST(floor(expected_salary / 10000) * 10000 AS BIGINT) AS salary_from, decision_date - applied_date AS time_to_decision_days,
         coalesce(passed, 0) AS passed_interviews_count, app_id IN (SELECT app_id FROM hired) AS hired
  FROM m LEFT JOIN i USING (app_id)),
g AS (SELECT source, role_level, applied_year, salary_from FROM r GROUP BY ALL HAVING count(DISTINCT candidate_id) >= 5)
SELECT r.* EXCLUDE (candidate_id) FROM r JOIN g
ON r.source IS NOT DISTINCT FROM g.source AND r.role_level IS NOT DISTINCT FROM g.role_level
AND r.applied_year = g.applied_year AND r.salary_from = g.salary_from"""

APPLICATION_CHANGES_STREAM_MERGE = APPLICATION_CHANGES_MERGE


def statements() -> dict[str, str]:
    """Query name -> reference statement."""
    return {name.lower(): value for name, value in globals().items() if name.isupper() and not name.startswith("_")}
