r"""Reference SQL for the table jobs, written for DuckDB.

Each constant states what one job returns, over views named after the tables
(``trial_visits``, ``doctor_registry``, ``visit_flag_updates``).  The tests run
them next to the Spark jobs and compare the rows.  They are written
independently of the Spark code: the typing rules are restated in SQL.
"""

from __future__ import annotations

# Typed visit lines: distinct raw rows, dates and fees read, month derived.
_TYPED_CTE = r"""
raw_distinct AS (SELECT DISTINCT * FROM trial_visits),
cells AS (SELECT *, trim(performed_on) AS d_txt, trim(fee) AS f_txt FROM raw_distinct),
dated AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_matches(d_txt, '^\d{4}-\d{2}-\d{2}$')
           THEN CAST(try_strptime(d_txt, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches(d_txt, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
           THEN CAST(try_strptime(d_txt, '%Y-%m-%d %H:%M:%S') AS DATE) END,
      CASE WHEN regexp_matches(d_txt, '^\d{1,2}/\d{1,2}/\d{4}$')
           THEN CAST(try_strptime(d_txt, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_matches(d_txt, '^\d{1,2}/\d{1,2}/\d{4}$')
           THEN CAST(try_strptime(d_txt, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_matches(d_txt, '^\d+$')
                AND TRY_CAST(d_txt AS DECIMAL(38,0)) BETWEEN 1 AND 2958465
           THEN CAST(DATE '1899-12-30' + TRY_CAST(TRY_CAST(d_txt AS DECIMAL(38,0)) AS INTEGER) AS DATE) END
    ) AS d_val,
    CASE WHEN regexp_matches(f_txt, '^-?\d+(\.\d+)?$')
         THEN TRY_CAST(ROUND(TRY_CAST(regexp_replace(f_txt, '^(-?\d+\.\d{1,3})\d*$', '\1')
                                       AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END AS f_val
  FROM cells
),
typed AS (
  SELECT src_file, src_row, doctor, site, study, visit_type,
         d_val AS performed_on, strftime(d_val, '%Y-%m') AS month,
         participant_id, visit_desc, f_val AS fee, sent, confirmed, loaded_at
  FROM dated
),
payable AS (SELECT * FROM typed WHERE sent = 'NAO' AND confirmed = 'SIM'),
paid AS (
  SELECT * FROM payable
  WHERE doctor IS NOT NULL AND site IS NOT NULL AND study IS NOT NULL
    AND month IS NOT NULL AND visit_type IS NOT NULL AND fee IS NOT NULL
)"""

# Line order with SQL's null placement made explicit (nulls first).
_LINE_ORDER = ("src_file NULLS FIRST, src_row NULLS FIRST, loaded_at NULLS FIRST, "
               "doctor NULLS FIRST, site NULLS FIRST, study NULLS FIRST, "
               "visit_type NULLS FIRST, performed_on NULLS FIRST, month NULLS FIRST, "
               "participant_id NULLS FIRST, visit_desc NULLS FIRST, fee NULLS FIRST, "
               "sent NULLS FIRST, confirmed NULLS FIRST")

_TOTALS_CTE = f"""
firsts AS (
  SELECT doctor, src_file AS first_src_file, src_row AS first_src_row,
         ROW_NUMBER() OVER (ORDER BY {_LINE_ORDER}) AS statement_order
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY doctor ORDER BY {_LINE_ORDER}) AS rn
        FROM payable WHERE doctor IS NOT NULL) WHERE rn = 1
),
totals AS (
  SELECT f.doctor,
         CAST(COALESCE((SELECT sum(p.fee) FROM paid p WHERE p.doctor = f.doctor), 0)
              AS DECIMAL(28,2)) AS amount_due,
         f.first_src_file, f.first_src_row, f.statement_order
  FROM firsts f
)"""

_SUMMARY_CTE = f"""
summary_rows AS (
  SELECT doctor, site, study, month, visit_type, fee,
         count(*) AS quantity, CAST(sum(fee) AS DECIMAL(28,2)) AS total,
         string_agg(coalesce(visit_desc, ''), ', ' ORDER BY {_LINE_ORDER}) AS visits,
         string_agg(coalesce(participant_id, ''), ', ' ORDER BY {_LINE_ORDER}) AS participants
  FROM paid GROUP BY doctor, site, study, month, visit_type, fee
),
summary AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY doctor, site, study, month, visit_type, fee) AS seq
  FROM summary_rows
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


TYPED_VISIT_LINES_SQL = _with(_TYPED_CTE) + "\nSELECT * FROM typed"

FILTER_PAYABLE_SQL = _with(_TYPED_CTE) + "\nSELECT * FROM payable"

FILTER_UNSENT_SQL = _with(_TYPED_CTE) + "\nSELECT * FROM typed WHERE sent = 'NAO'"

PROJECT_PAYMENT_LINES_SQL = _with(_TYPED_CTE) + """
SELECT src_file, src_row, doctor, site, study, visit_type, month, participant_id,
       visit_desc, fee
FROM payable"""

PAID_LINES_SQL = _with(_TYPED_CTE) + "\nSELECT * FROM paid"

VISIT_REJECTS_SQL = _with(_TYPED_CTE) + """
SELECT src_file, src_row,
       CASE WHEN doctor IS NULL THEN 'doctor' WHEN site IS NULL THEN 'site'
            WHEN study IS NULL THEN 'study' WHEN month IS NULL THEN 'month'
            WHEN visit_type IS NULL THEN 'visit_type' ELSE 'fee' END AS reason
FROM payable
WHERE doctor IS NULL OR site IS NULL OR study IS NULL OR month IS NULL
   OR visit_type IS NULL OR fee IS NULL"""

PARSE_SERVICE_DATE_SQL = r"""
WITH texts AS (SELECT performed_on, count(*) AS lines FROM trial_visits
               WHERE performed_on IS NOT NULL GROUP BY performed_on),
t AS (SELECT *, trim(performed_on) AS d FROM texts),
f AS (
  SELECT *,
    CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$')
         THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS iso,
    CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN CAST(try_strptime(d, '%Y-%m-%d %H:%M:%S') AS DATE) END AS iso_time,
    CASE WHEN regexp_matches(d, '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS month_first,
    CASE WHEN regexp_matches(d, '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS day_first,
    CASE WHEN regexp_matches(d, '^\d+$') AND TRY_CAST(d AS DECIMAL(38,0)) BETWEEN 1 AND 2958465
         THEN CAST(DATE '1899-12-30' + TRY_CAST(TRY_CAST(d AS DECIMAL(38,0)) AS INTEGER) AS DATE)
    END AS serial
  FROM t
)
SELECT performed_on,
       COALESCE(iso, iso_time, month_first, day_first, serial) AS performed_on_date,
       strftime(COALESCE(iso, iso_time, month_first, day_first, serial), '%Y-%m') AS month,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN iso_time IS NOT NULL THEN 'iso_time'
            WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN serial IS NOT NULL THEN 'serial' END AS form,
       lines
FROM f"""

PARSE_FEE_SQL = r"""
WITH texts AS (SELECT fee, count(*) AS lines FROM trial_visits
               WHERE fee IS NOT NULL GROUP BY fee),
v AS (
  SELECT fee, lines,
    CASE WHEN regexp_matches(trim(fee), '^-?\d+(\.\d+)?$')
         THEN TRY_CAST(ROUND(TRY_CAST(regexp_replace(trim(fee), '^(-?\d+\.\d{1,3})\d*$', '\1')
                                       AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END AS fee_value
  FROM texts
)
SELECT fee, fee_value, fee_value IS NOT NULL AS readable, lines FROM v"""

PAYMENT_SUMMARY_SQL = _with(_TYPED_CTE, _SUMMARY_CTE) + "\nSELECT * FROM summary"

MONTH_PAYMENT_SUMMARY_SQL = _with(_TYPED_CTE) + f"""
, month_paid AS (SELECT * FROM paid WHERE month = (SELECT max(month) FROM paid))
SELECT doctor, site, study, month, visit_type, fee,
       count(*) AS quantity, CAST(sum(fee) AS DECIMAL(28,2)) AS total,
       string_agg(coalesce(visit_desc, ''), ', ' ORDER BY {_LINE_ORDER}) AS visits,
       string_agg(coalesce(participant_id, ''), ', ' ORDER BY {_LINE_ORDER}) AS participants,
       ROW_NUMBER() OVER (ORDER BY doctor, site, study, month, visit_type, fee) AS seq
FROM month_paid GROUP BY doctor, site, study, month, visit_type, fee"""

DOCTOR_TOTALS_SQL = _with(_TYPED_CTE, _TOTALS_CTE) + "\nSELECT * FROM totals"

DISTINCT_DOCTORS_SQL = _with(_TYPED_CTE, _TOTALS_CTE) + \
    "\nSELECT doctor, statement_order FROM totals"

PAYABLE_DETAIL_LINES_SQL = _with(_TYPED_CTE) + f"""
SELECT doctor,
       ROW_NUMBER() OVER (PARTITION BY doctor ORDER BY {_LINE_ORDER}) AS line_no,
       src_file, src_row, site, study, visit_type, month, participant_id, visit_desc, fee
FROM payable WHERE doctor IS NOT NULL"""

SUMMARY_WITH_TOTAL_SQL = _with(_TYPED_CTE, _TOTALS_CTE, _SUMMARY_CTE) + """
SELECT doctor, ROW_NUMBER() OVER (PARTITION BY doctor ORDER BY seq) AS row_in_doctor,
       false AS is_total, site, study, month, visit_type, fee, quantity, total,
       visits, participants, CAST(NULL AS VARCHAR) AS label
FROM summary
UNION ALL
SELECT t.doctor,
       (SELECT count(*) FROM summary s WHERE s.doctor = t.doctor) + 1 AS row_in_doctor,
       true, NULL, NULL, NULL, NULL, NULL, NULL, t.amount_due, NULL, NULL, 'Total a pagar:'
FROM totals t"""

SUMMARY_MERGE_RANGES_SQL = _with(_TYPED_CTE, _SUMMARY_CTE) + """
, r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY doctor ORDER BY seq) + 1 AS INTEGER)
              AS sheet_row FROM summary),
runs AS (
  SELECT doctor, 'A' AS "column", min(sheet_row) AS first_row, max(sheet_row) AS last_row,
         count(*) AS n FROM r GROUP BY doctor
  UNION ALL
  SELECT doctor, 'B', min(sheet_row), max(sheet_row), count(*) FROM r GROUP BY doctor, site
  UNION ALL
  SELECT doctor, 'C', min(sheet_row), max(sheet_row), count(*) FROM r
  GROUP BY doctor, site, study
  UNION ALL
  SELECT doctor, 'D', min(sheet_row), max(sheet_row), count(*) FROM r
  GROUP BY doctor, site, study, month
  UNION ALL
  SELECT doctor, 'E', min(sheet_row), max(sheet_row), count(*) FROM r
  GROUP BY doctor, site, study, month, visit_type
)
SELECT doctor, "column", first_row, last_row FROM runs WHERE n >= 2"""

PAYABLE_COUNT_SQL = _with(_TYPED_CTE) + """
SELECT (SELECT count(*) FROM payable) AS payable_lines,
       (SELECT count(*) FROM paid) AS paid_lines,
       (SELECT count(*) FROM payable) - (SELECT count(*) FROM paid) AS rejected_lines,
       (SELECT count(DISTINCT doctor) FROM payable) AS doctors,
       CAST(COALESCE((SELECT sum(fee) FROM paid), 0) AS DECIMAL(28,2)) AS amount_total"""

DOCTOR_MONTH_TOTALS_SQL = _with(_TYPED_CTE, _SUMMARY_CTE) + """
SELECT doctor, month, CAST(sum(quantity) AS BIGINT) AS visits,
       CAST(sum(total) AS DECIMAL(28,2)) AS amount, count(*) AS "rows"
FROM summary GROUP BY doctor, month"""

FEE_VARIANTS_SQL = _with(_TYPED_CTE, _SUMMARY_CTE) + """
SELECT doctor, site, study, month, visit_type, count(*) AS fees,
       min(fee) AS min_fee, max(fee) AS max_fee, CAST(sum(quantity) AS BIGINT) AS quantity
FROM summary GROUP BY doctor, site, study, month, visit_type HAVING count(*) >= 2"""

SITE_MONTH_TOTALS_SQL = _with(_TYPED_CTE, _SUMMARY_CTE) + """
SELECT site, month, CAST(sum(quantity) AS BIGINT) AS visits,
       count(DISTINCT doctor) AS doctors, CAST(sum(total) AS DECIMAL(28,2)) AS amount
FROM summary GROUP BY site, month"""

STUDY_VISIT_TYPE_TOTALS_SQL = _with(_TYPED_CTE, _SUMMARY_CTE) + """
SELECT study, visit_type, CAST(sum(quantity) AS BIGINT) AS visits,
       CAST(sum(total) AS DECIMAL(28,2)) AS amount, count(DISTINCT fee) AS fees,
       CAST(sign(sum(total)) * ((abs(CAST(sum(total) * 100 AS HUGEINT)) * 2 + sum(quantity))
                                // (2 * sum(quantity))) * 0.01 AS DECIMAL(18,2)) AS avg_fee
FROM summary GROUP BY study, visit_type"""

TOP_DOCTORS_BY_AMOUNT_SQL = _with(_TYPED_CTE, _TOTALS_CTE) + """
SELECT CAST(rank AS INTEGER) AS rank, doctor, amount_due, share FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY amount_due DESC, doctor ASC) AS rank, doctor,
         amount_due,
         CASE WHEN (SELECT sum(amount_due) FROM totals) = 0 THEN NULL
              ELSE CAST(amount_due AS DOUBLE) / CAST((SELECT sum(amount_due) FROM totals)
                                                   AS DOUBLE) END AS share
  FROM totals) WHERE rank <= 10"""

SUMMARY_RECONCILIATION_SQL = _with(_TYPED_CTE, _TOTALS_CTE, _SUMMARY_CTE) + """
, d AS (SELECT doctor, count(*) AS detail_lines,
               count(*) FILTER (WHERE site IS NULL OR study IS NULL OR month IS NULL
                                 OR visit_type IS NULL OR fee IS NULL) AS rejected_lines
        FROM payable WHERE doctor IS NOT NULL GROUP BY doctor),
s AS (SELECT doctor, CAST(sum(quantity) AS BIGINT) AS summarised_lines,
             CAST(sum(total) AS DECIMAL(28,2)) AS summary_total,
             bool_and(total = fee * quantity) AS exact
      FROM summary GROUP BY doctor)
SELECT t.doctor, COALESCE(d.detail_lines, 0) AS detail_lines,
       COALESCE(s.summarised_lines, 0) AS summarised_lines,
       COALESCE(d.rejected_lines, 0) AS rejected_lines,
       CAST(COALESCE(s.summary_total, 0) AS DECIMAL(28,2)) AS summary_total, t.amount_due,
       (COALESCE(d.detail_lines, 0) = COALESCE(s.summarised_lines, 0) + COALESCE(d.rejected_lines, 0)
        AND COALESCE(s.summary_total, 0) = t.amount_due AND COALESCE(s.exact, true)) AS balanced
FROM totals t LEFT JOIN d USING (doctor) LEFT JOIN s USING (doctor)"""

FLAG_VALUE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM trial_visits)
SELECT 'sent' AS flag, sent AS value, count(*) AS lines,
       COALESCE(sent = 'NAO', false) AS accepted FROM r GROUP BY sent
UNION ALL
SELECT 'confirmed', confirmed, count(*), COALESCE(confirmed = 'SIM', false)
FROM r GROUP BY confirmed"""

DUPLICATE_DELIVERIES_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM trial_visits GROUP BY ALL)
SELECT src_file, src_row, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY src_file, src_row HAVING sum(c) > 1"""

POSSIBLE_DOUBLE_BILLING_SQL = _with(_TYPED_CTE) + """
SELECT doctor, study, participant_id, visit_desc, performed_on, count(*) AS lines,
       count(DISTINCT src_file) AS files, CAST(sum(fee) AS DECIMAL(28,2)) AS amount
FROM paid
WHERE participant_id IS NOT NULL AND visit_desc IS NOT NULL AND performed_on IS NOT NULL
GROUP BY doctor, study, participant_id, visit_desc, performed_on HAVING count(*) >= 2"""

LATE_LINES_SQL = _with(_TYPED_CTE) + """
SELECT src_file, src_row, doctor, performed_on, loaded_at,
       CAST(CAST(loaded_at AS DATE) - performed_on AS INTEGER) AS lag_days_actual
FROM payable
WHERE doctor IS NOT NULL AND performed_on IS NOT NULL
  AND loaded_at > CAST(performed_on AS TIMESTAMP) + INTERVAL 60 DAY"""

REJECTS_BY_REASON_SQL = _with(_TYPED_CTE) + """
, rj AS (
  SELECT *, CASE WHEN doctor IS NULL THEN 'doctor' WHEN site IS NULL THEN 'site'
                 WHEN study IS NULL THEN 'study' WHEN month IS NULL THEN 'month'
                 WHEN visit_type IS NULL THEN 'visit_type' ELSE 'fee' END AS reason
  FROM payable
  WHERE doctor IS NULL OR site IS NULL OR study IS NULL OR month IS NULL
     OR visit_type IS NULL OR fee IS NULL)
SELECT reason, doctor, count(*) AS lines, CAST(sum(fee) AS DECIMAL(28,2)) AS fee_known
FROM rj GROUP BY reason, doctor"""

WORKBOOK_LINE_TOTALS_SQL = _with(_TYPED_CTE) + """
, flagged AS (
  SELECT *, COALESCE(sent = 'NAO' AND confirmed = 'SIM', false) AS is_payable,
         (doctor IS NOT NULL AND site IS NOT NULL AND study IS NOT NULL AND month IS NOT NULL
          AND visit_type IS NOT NULL AND fee IS NOT NULL) AS complete
  FROM typed)
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE is_payable) AS payable_lines,
       count(*) FILTER (WHERE is_payable AND complete) AS paid_lines,
       count(*) FILTER (WHERE is_payable AND NOT complete) AS rejected_lines,
       CAST(COALESCE(sum(fee) FILTER (WHERE is_payable AND complete), 0) AS DECIMAL(28,2))
         AS paid_amount,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM flagged GROUP BY src_file"""

DOCTOR_STATUS_TOTALS_SQL = _with(_TYPED_CTE) + """
, s AS (
  SELECT *, CASE WHEN sent = 'SIM' THEN 'sent'
                 WHEN sent = 'NAO' AND confirmed = 'SIM' THEN 'payable'
                 WHEN sent = 'NAO' THEN 'awaiting' ELSE 'unknown' END AS status
  FROM typed WHERE doctor IS NOT NULL)
SELECT doctor,
  count(*) FILTER (WHERE status = 'sent') AS sent_lines,
  CAST(COALESCE(sum(fee) FILTER (WHERE status = 'sent'), 0) AS DECIMAL(28,2)) AS sent_amount,
  count(*) FILTER (WHERE status = 'payable') AS payable_lines,
  CAST(COALESCE(sum(fee) FILTER (WHERE status = 'payable'), 0) AS DECIMAL(28,2))
    AS payable_amount,
  count(*) FILTER (WHERE status = 'awaiting') AS awaiting_lines,
  CAST(COALESCE(sum(fee) FILTER (WHERE status = 'awaiting'), 0) AS DECIMAL(28,2))
    AS awaiting_amount,
  count(*) FILTER (WHERE status = 'unknown') AS unknown_lines,
  CAST(COALESCE(sum(fee) FILTER (WHERE status = 'unknown'), 0) AS DECIMAL(28,2))
    AS unknown_amount
FROM s GROUP BY doctor"""

UNCONFIRMED_BACKLOG_SQL = _with(_TYPED_CTE) + """
SELECT doctor, month, count(*) AS lines,
       CAST(COALESCE(sum(fee), 0) AS DECIMAL(28,2)) AS amount, min(performed_on) AS oldest
FROM typed
WHERE sent = 'NAO' AND (confirmed IS NULL OR confirmed <> 'SIM') AND doctor IS NOT NULL
GROUP BY doctor, month"""

PARTICIPANT_PAID_VISITS_SQL = _with(_TYPED_CTE) + """
SELECT study, participant_id, count(*) AS visits, count(DISTINCT doctor) AS doctors,
       CAST(sum(fee) AS DECIMAL(28,2)) AS amount, min(performed_on) AS first_visit,
       max(performed_on) AS last_visit,
       COALESCE(string_agg(DISTINCT visit_desc, ', ' ORDER BY visit_desc), '') AS labels
FROM paid WHERE participant_id IS NOT NULL GROUP BY study, participant_id"""

STUDY_TOTALS_SQL = _with(_TYPED_CTE) + """
SELECT study, count(*) AS visits, count(DISTINCT doctor) AS doctors,
       count(DISTINCT participant_id) AS participants,
       CAST(sum(fee) AS DECIMAL(28,2)) AS amount, min(month) AS first_month,
       max(month) AS last_month
FROM paid GROUP BY study"""

PROJECT_DOCTOR_IDENTITY_SQL = """
WITH ids AS (SELECT DISTINCT doctor, cpf, company_name, cnpj FROM doctor_registry
             WHERE doctor IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY doctor) AS identities_for_name FROM ids"""

REGISTRY_CONFLICTS_SQL = """
WITH ids AS (SELECT DISTINCT doctor, cpf, company_name, cnpj FROM doctor_registry
             WHERE doctor IS NOT NULL)
SELECT doctor, count(*) AS identities,
       COALESCE(string_agg(DISTINCT cpf, ', ' ORDER BY cpf), '') AS cpfs
FROM ids GROUP BY doctor HAVING count(*) >= 2"""

JOIN_DOCTOR_REGISTRY_SQL = _with(_TYPED_CTE) + """
, ids AS (SELECT DISTINCT doctor, cpf, company_name, cnpj FROM doctor_registry
          WHERE doctor IS NOT NULL)
SELECT p.src_file, p.src_row, p.doctor, p.fee, i.cpf, i.company_name, i.cnpj
FROM payable p JOIN ids i ON p.doctor = i.doctor"""

UNREGISTERED_PAYEES_SQL = _with(_TYPED_CTE, _TOTALS_CTE) + """
SELECT t.doctor, t.amount_due,
       (SELECT count(*) FROM payable p WHERE p.doctor = t.doctor) AS payable_lines,
       t.statement_order
FROM totals t
WHERE t.doctor NOT IN (SELECT doctor FROM doctor_registry WHERE doctor IS NOT NULL)"""

DOCTOR_PAYMENT_IDENTITY_SQL = _with(_TYPED_CTE, _TOTALS_CTE) + """
, ids AS (SELECT DISTINCT doctor, cpf, company_name, cnpj FROM doctor_registry
          WHERE doctor IS NOT NULL),
n AS (SELECT doctor, count(*) AS k FROM ids GROUP BY doctor)
SELECT t.doctor, t.amount_due, t.statement_order,
       CASE WHEN n.k = 1 THEN i.cpf END AS cpf,
       CASE WHEN n.k = 1 THEN i.company_name END AS company_name,
       CASE WHEN n.k = 1 THEN i.cnpj END AS cnpj,
       CASE WHEN n.k IS NULL THEN 'unregistered' WHEN n.k = 1 THEN 'registered'
            ELSE 'conflict' END AS status
FROM totals t LEFT JOIN n USING (doctor)
LEFT JOIN ids i ON n.k = 1 AND i.doctor = t.doctor"""

_LATEST_FLAGS_CTE = """
upd AS (SELECT DISTINCT ON (update_id) * FROM visit_flag_updates),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY src_file, src_row, field
                               ORDER BY changed_at DESC, update_id DESC) AS rn
  FROM upd WHERE field IN ('Enviado', 'Confirmado')),
latest AS (
  SELECT src_file, src_row,
         bool_or(field = 'Enviado') AS has_sent,
         max(new_value) FILTER (WHERE field = 'Enviado') AS new_sent,
         bool_or(field = 'Confirmado') AS has_conf,
         max(new_value) FILTER (WHERE field = 'Confirmado') AS new_conf
  FROM ranked WHERE rn = 1 GROUP BY src_file, src_row)"""

APPLY_FLAG_UPDATES_SQL = "WITH" + _LATEST_FLAGS_CTE + """
SELECT r.src_file, r.src_row, r.doctor, r.site, r.study, r.visit_type, r.performed_on,
       r.participant_id, r.visit_desc, r.fee,
       CASE WHEN l.has_sent THEN l.new_sent ELSE r.sent END AS sent,
       CASE WHEN l.has_conf THEN l.new_conf ELSE r.confirmed END AS confirmed,
       r.loaded_at
FROM (SELECT DISTINCT * FROM trial_visits) r
LEFT JOIN latest l ON r.src_file = l.src_file AND r.src_row = l.src_row"""

PAYABLE_AS_OF_SQL = "WITH" + _LATEST_FLAGS_CTE + """,
merged AS (
  SELECT r.src_file, r.src_row, r.doctor, r.site, r.study, r.visit_type, r.performed_on,
         r.participant_id, r.visit_desc, r.fee,
         CASE WHEN l.has_sent THEN l.new_sent ELSE r.sent END AS sent,
         CASE WHEN l.has_conf THEN l.new_conf ELSE r.confirmed END AS confirmed,
         r.loaded_at
  FROM (SELECT DISTINCT * FROM trial_visits) r
  LEFT JOIN latest l ON r.src_file = l.src_file AND r.src_row = l.src_row),
""" + _TYPED_CTE.replace("SELECT DISTINCT * FROM trial_visits",
                         "SELECT DISTINCT * FROM merged", 1) + "," + _TOTALS_CTE + """
SELECT doctor, amount_due, statement_order FROM totals"""

MARK_PAID_LINES_SENT_SQL = _with(_TYPED_CTE) + """
SELECT src_file, src_row, doctor, fee, 'SIM' AS sent FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY src_file, src_row
    ORDER BY doctor NULLS FIRST, site NULLS FIRST, study NULLS FIRST,
             visit_type NULLS FIRST, performed_on NULLS FIRST, month NULLS FIRST,
             participant_id NULLS FIRST, visit_desc NULLS FIRST, fee NULLS FIRST,
             sent NULLS FIRST, confirmed NULLS FIRST, loaded_at NULLS FIRST) AS rn
  FROM paid) WHERE rn = 1"""

NAME_VARIANT_GROUPS_SQL = _with(_TYPED_CTE, _TOTALS_CTE) + r"""
, names AS (SELECT doctor FROM totals
            UNION SELECT doctor FROM doctor_registry WHERE doctor IS NOT NULL),
f AS (SELECT doctor,
             lower(strip_accents(regexp_replace(trim(doctor, E' \t\n\r\x0b\x0c'),
                                               '\s+', ' ', 'g'))) AS folded
      FROM names),
g AS (SELECT *, count(*) OVER (PARTITION BY folded) AS variants FROM f)
SELECT g.doctor, g.folded, g.variants,
       g.doctor IN (SELECT doctor FROM doctor_registry WHERE doctor IS NOT NULL) AS in_registry,
       t.amount_due
FROM g LEFT JOIN totals t USING (doctor) WHERE g.variants >= 2"""

# Job name -> reference SQL, for the jobs whose result SQL can state exactly.
REFERENCE_SQL = {
    "type_visit_lines": TYPED_VISIT_LINES_SQL,
    "filter_payable": FILTER_PAYABLE_SQL,
    "filter_unsent": FILTER_UNSENT_SQL,
    "visit_rejects": VISIT_REJECTS_SQL,
    "project_payment_lines": PROJECT_PAYMENT_LINES_SQL,
    "paid_lines": PAID_LINES_SQL,
    "parse_service_date": PARSE_SERVICE_DATE_SQL,
    "parse_fee": PARSE_FEE_SQL,
    "payment_summary": PAYMENT_SUMMARY_SQL,
    "month_payment_summary": MONTH_PAYMENT_SUMMARY_SQL,
    "doctor_totals": DOCTOR_TOTALS_SQL,
    "distinct_doctors": DISTINCT_DOCTORS_SQL,
    "payable_detail_lines": PAYABLE_DETAIL_LINES_SQL,
    "summary_with_total": SUMMARY_WITH_TOTAL_SQL,
    "summary_merge_ranges": SUMMARY_MERGE_RANGES_SQL,
    "payable_count": PAYABLE_COUNT_SQL,
    "doctor_month_totals": DOCTOR_MONTH_TOTALS_SQL,
    "fee_variants": FEE_VARIANTS_SQL,
    "site_month_totals": SITE_MONTH_TOTALS_SQL,
    "study_visit_type_totals": STUDY_VISIT_TYPE_TOTALS_SQL,
    "top_doctors_by_amount": TOP_DOCTORS_BY_AMOUNT_SQL,
    "summary_reconciliation": SUMMARY_RECONCILIATION_SQL,
    "flag_value_audit": FLAG_VALUE_AUDIT_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "possible_double_billing": POSSIBLE_DOUBLE_BILLING_SQL,
    "late_lines": LATE_LINES_SQL,
    "rejects_by_reason": REJECTS_BY_REASON_SQL,
    "workbook_line_totals": WORKBOOK_LINE_TOTALS_SQL,
    "doctor_status_totals": DOCTOR_STATUS_TOTALS_SQL,
    "unconfirmed_backlog": UNCONFIRMED_BACKLOG_SQL,
    "participant_paid_visits": PARTICIPANT_PAID_VISITS_SQL,
    "study_totals": STUDY_TOTALS_SQL,
    "project_doctor_identity": PROJECT_DOCTOR_IDENTITY_SQL,
    "registry_conflicts": REGISTRY_CONFLICTS_SQL,
    "join_doctor_registry": JOIN_DOCTOR_REGISTRY_SQL,
    "unregistered_payees": UNREGISTERED_PAYEES_SQL,
    "doctor_payment_identity": DOCTOR_PAYMENT_IDENTITY_SQL,
    "apply_flag_updates": APPLY_FLAG_UPDATES_SQL,
    "payable_as_of": PAYABLE_AS_OF_SQL,
    "mark_paid_lines_sent": MARK_PAID_LINES_SENT_SQL,
    "name_variant_groups": NAME_VARIANT_GROUPS_SQL,
}
