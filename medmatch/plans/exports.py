"""Jobs over the three exports: parsing, auditing and record filters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medmatch.operators import records
from medmatch.plans import inputs
from medmatch.session import new_run_dir
from medmatch.sources import exports
from medmatch.sources.tables import read_table, write_table

EXPORT_TABLES = (
    (exports.ORDER_LAYOUT, inputs.ORDER_LINES),
    (exports.FEEDBACK_LAYOUT, inputs.FEEDBACK_LINES),
    (exports.DOCTOR_LAYOUT, inputs.DOCTOR_LINES),
)


def read_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exactly 36 fields, as named columns."""
    return inputs.orders(spark, data_dir)


def read_feedback_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback lines with exactly 18 fields, as named columns."""
    return inputs.feedback(spark, data_dir)


def read_doctor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor lines with exactly 43 fields, as named columns."""
    return inputs.doctors(spark, data_dir)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose latest exported version is valid, one row per order id."""
    return records.current_orders(exports.read_export(read_table(spark, data_dir, inputs.ORDER_LINES), exports.ORDER_VERSIONS_LAYOUT))


def feedback_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its order each feedback was written; feedback dated before its order is flagged."""
    feedback = exports.read_export(read_table(spark, data_dir, inputs.FEEDBACK_LINES), exports.FEEDBACK_TIMES_LAYOUT)
    orders = exports.read_export(read_table(spark, data_dir, inputs.ORDER_LINES), exports.ORDER_TIMES_LAYOUT)
    return records.feedback_time_lag(feedback, orders)


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [exports.malformed_lines(read_table(spark, data_dir, table), layout) for layout, table in EXPORT_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every export line with a wrong field count to its own table and return it."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    return write_table(malformed_export_lines(spark, data_dir), os.path.join(out_dir, "quarantined_lines"))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per export and outcome: malformed, filtered out, or valid (zeros included).

    One scan and one global aggregate per export; the three counts of an
    export always sum to its number of lines.
    """
    conditions = {
        exports.ORDER_LAYOUT.name: records.valid_order_condition(),
        exports.FEEDBACK_LAYOUT.name: records.valid_feedback_condition(),
        exports.DOCTOR_LAYOUT.name: records.active_doctor_condition(),
    }
    tallies = []
    for layout, table in EXPORT_TABLES:
        parsed = exports.parse_export(read_table(spark, data_dir, table), layout)
        ok = F.col("_well_formed")
        valid = ok & F.coalesce(conditions[layout.name], F.lit(False))
        tally = parsed.agg(
            F.sum(F.when(~ok, 1).otherwise(0)).alias("malformed"),
            F.sum(F.when(ok & ~valid, 1).otherwise(0)).alias("filtered"),
            F.sum(F.when(valid, 1).otherwise(0)).alias("valid"),
        )
        tallies.append(
            tally.select(
                F.lit(layout.name).alias("export"),
                F.expr("stack(3, 'malformed', malformed, 'filtered', filtered, 'valid', valid) as (outcome, lines)"),
            )
        )
    out = tallies[0]
    for t in tallies[1:]:
        out = out.unionByName(t)
    return out.select("export", "outcome", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.valid_orders(spark, data_dir)


def valid_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.valid_feedback(spark, data_dir)


def requester_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.requester_feedback(inputs.valid_feedback(spark, data_dir))


def expert_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.expert_feedback(inputs.valid_feedback(spark, data_dir))


def expert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.expert_profiles(inputs.doctors(spark, data_dir))


def ordinary_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.ordinary_doctors(inputs.doctors(spark, data_dir))


def feedback_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.feedback_triples(requester_feedback(spark, data_dir))


def order_expert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.order_expert_pairs(inputs.valid_orders(spark, data_dir))


def order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.order_text(inputs.valid_orders(spark, data_dir))


def grade_to_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.grade_to_rating(feedback_triples(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return records.head_rows(inputs.valid_orders(spark, data_dir), n)


# --- Reference SQL ---------------------------------------------------------------------------
# DuckDB statements over the raw line tables (registered as views under their
# table names) that state what the jobs above return.  They are independent
# restatements of the same rules, used by the tests to check the Spark plans.

# Fields of a line: split on every comma, trailing empty pieces dropped; a
# line made only of commas has no field and a blank line has one empty field.
EXPORT_FIELDS_SQL = (
    "CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"
)

PARSED_EXPORTS_SQL = f"""
orders AS (
  SELECT line_no,
         nullif(f[1], 'NULL') AS order_id, nullif(f[3], 'NULL') AS user_id,
         nullif(f[12], 'NULL') AS purpose, nullif(f[13], 'NULL') AS hospital_id,
         nullif(f[26], 'NULL') AS status, nullif(f[31], 'NULL') AS diagnosis,
         nullif(f[32], 'NULL') AS direction, nullif(f[36], 'NULL') AS expert_id
  FROM (SELECT line_no, {EXPORT_FIELDS_SQL} AS f FROM consult_order_lines)
  WHERE len(f) = 36
),
feedback AS (
  SELECT line_no,
         nullif(f[2], 'NULL') AS user_id, nullif(f[3], 'NULL') AS role,
         nullif(f[8], 'NULL') AS comment, nullif(f[9], 'NULL') AS order_id,
         nullif(f[10], 'NULL') AS target, nullif(f[11], 'NULL') AS grade
  FROM (SELECT line_no, {EXPORT_FIELDS_SQL} AS f FROM feedback_lines)
  WHERE len(f) = 18
),
doctors AS (
  SELECT line_no,
         nullif(f[1], 'NULL') AS doctor_id, nullif(f[12], 'NULL') AS specialty,
         nullif(f[20], 'NULL') AS department, nullif(f[21], 'NULL') AS std_department,
         nullif(f[24], 'NULL') AS bio, nullif(f[28], 'NULL') AS sub_direction,
         nullif(f[29], 'NULL') AS diseases, nullif(f[32], 'NULL') AS expert_code,
         nullif(f[34], 'NULL') AS status
  FROM (SELECT line_no, {EXPORT_FIELDS_SQL} AS f FROM doctor_lines)
  WHERE len(f) = 43
),
valid_orders AS (
  SELECT line_no, order_id, user_id, purpose, hospital_id, diagnosis, direction, expert_id
  FROM orders
  WHERE diagnosis IS NOT NULL AND direction IS NOT NULL AND status = '0'
),
valid_feedback AS (
  SELECT * FROM feedback
  WHERE order_id IS NOT NULL AND grade IN ('3', '4', '5', '6', '7') AND target = '2'
),
requester_feedback AS (
  SELECT line_no, user_id, comment, order_id, grade FROM valid_feedback WHERE role = '1'
),
feedback_triples AS (
  SELECT line_no, order_id, user_id, grade FROM requester_feedback
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND grade IS NOT NULL
),
order_expert_pairs AS (
  SELECT line_no, order_id, expert_id FROM valid_orders
  WHERE order_id IS NOT NULL AND expert_id IS NOT NULL
),
expert_profiles AS (
  SELECT line_no, doctor_id, specialty, department, std_department, bio, sub_direction, diseases
  FROM doctors WHERE status = '0' AND expert_code IS DISTINCT FROM '-1'
)"""

READ_ORDER_EXPORT_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM orders"
READ_FEEDBACK_EXPORT_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM feedback"
READ_DOCTOR_EXPORT_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM doctors"

QUARANTINED_LINES_SQL = f"""
SELECT export, line_no, field_count, line FROM (
  SELECT 'orders' AS export, line_no, len({EXPORT_FIELDS_SQL})::INT AS field_count, line, 36 AS expected
  FROM consult_order_lines
  UNION ALL
  SELECT 'feedback', line_no, len({EXPORT_FIELDS_SQL})::INT, line, 18 FROM feedback_lines
  UNION ALL
  SELECT 'doctors', line_no, len({EXPORT_FIELDS_SQL})::INT, line, 43 FROM doctor_lines
) WHERE field_count <> expected
"""

EXPORT_OUTCOME_COUNTS_SQL = f"""
WITH {PARSED_EXPORTS_SQL},
line_counts AS (
  SELECT 'orders' AS export, count(*) AS n FROM consult_order_lines
  UNION ALL SELECT 'feedback', count(*) FROM feedback_lines
  UNION ALL SELECT 'doctors', count(*) FROM doctor_lines
),
kept AS (
  SELECT 'orders' AS export, count(*) AS parsed, (SELECT count(*) FROM valid_orders) AS valid FROM orders
  UNION ALL SELECT 'feedback', count(*), (SELECT count(*) FROM valid_feedback) FROM feedback
  UNION ALL SELECT 'doctors', count(*), count(*) FILTER (WHERE status = '0') FROM doctors
)
SELECT l.export, o.outcome,
       CASE o.outcome WHEN 'malformed' THEN l.n - k.parsed
                      WHEN 'filtered' THEN k.parsed - k.valid
                      ELSE k.valid END::BIGINT AS lines
FROM line_counts l JOIN kept k USING (export)
CROSS JOIN (VALUES ('malformed'), ('filtered'), ('valid')) AS o(outcome)
"""

VALID_ORDERS_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM valid_orders"
VALID_FEEDBACK_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM valid_feedback"
REQUESTER_FEEDBACK_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM requester_feedback"
EXPERT_FEEDBACK_SQL = f"""WITH {PARSED_EXPORTS_SQL}
SELECT line_no, user_id, comment, order_id, grade FROM valid_feedback WHERE role = '2'"""
EXPERT_PROFILES_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM expert_profiles"
ORDINARY_DOCTORS_SQL = f"""WITH {PARSED_EXPORTS_SQL}
SELECT line_no, doctor_id, expert_code, status FROM doctors WHERE expert_code = '-1' AND status = '0'"""
FEEDBACK_TRIPLES_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM feedback_triples"
ORDER_EXPERT_PAIRS_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM order_expert_pairs"
ORDER_TEXT_SQL = f"""WITH {PARSED_EXPORTS_SQL}
SELECT line_no, order_id, concat_ws(' ', purpose, diagnosis, direction) AS text FROM valid_orders"""
GRADE_TO_RATING_SQL = f"""WITH {PARSED_EXPORTS_SQL}
SELECT line_no, order_id, user_id, (8 - CAST(grade AS INT))::INT AS rating FROM feedback_triples"""
CURRENT_ORDERS_SQL = f"""WITH {PARSED_EXPORTS_SQL},
versions AS (
  SELECT o.order_id, o.line_no, nullif(split_part(l.line, ',', 6), 'NULL') AS update_time
  FROM orders o JOIN consult_order_lines l USING (line_no) WHERE o.order_id IS NOT NULL
),
latest AS (
  SELECT line_no, update_time FROM versions
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY try_strptime(update_time, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, line_no DESC) = 1
)
SELECT v.*, l.update_time FROM valid_orders v JOIN latest l USING (line_no)"""
FEEDBACK_TIME_LAG_SQL = f"""WITH {PARSED_EXPORTS_SQL},
created AS (
  SELECT o.order_id, min(try_strptime(split_part(l.line, ',', 5), '%Y-%m-%d %H:%M:%S')) AS created
  FROM orders o JOIN consult_order_lines l USING (line_no) WHERE o.order_id IS NOT NULL GROUP BY o.order_id
),
lags AS (
  SELECT f.order_id, f.line_no,
         date_diff('second', c.created, try_strptime(split_part(l.line, ',', 4), '%Y-%m-%d %H:%M:%S')) AS lag_seconds
  FROM feedback f JOIN feedback_lines l USING (line_no) JOIN created c ON c.order_id = f.order_id
)
SELECT *, lag_seconds < 0 AS before_order FROM lags"""
HEAD_ROWS_SQL = f"WITH {PARSED_EXPORTS_SQL} SELECT * FROM valid_orders ORDER BY line_no LIMIT 7"
