"""Queries for classifying logged errors and maintaining the classification rules."""

from pyspark.sql import DataFrame, SparkSession

from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.run_logs import build_failure_rows, run_outcomes
from ferryline.plans.setup import seed_rules
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import create_sandbox
from ferryline.sources.tables import read_tables


def error_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applied rule, fatal flag and scope for each logged error."""
    errors_df, rules_df = read_tables(spark, data_dir, "run_errors", "error_rules")
    return (
        ErrorClassifier(rules_df)
        .classify(errors_df)
        .select("error_id", "rule_id", "is_fatal", "error_scope")
    )


ERROR_CLASSIFY_SQL = f"""
SELECT error_id, rule_id, is_fatal,
       coalesce(ruled_scope, if(step_number IN (1, 2, 3), 'Batch', 'Table')) AS error_scope
FROM {sql.CLASSIFIED_ERRORS}
"""


def like_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match errors to rules by message pattern, ignoring all other rule conditions."""
    errors_df, rules_df = read_tables(spark, data_dir, "run_errors", "error_rules")
    return (
        ErrorClassifier(rules_df)
        .pattern_matches(errors_df)
        .select("error_id", "rule_id")
    )


LIKE_MATCH_SQL = """
SELECT error_id, rule_id FROM run_errors JOIN error_rules ON error_message ILIKE message_pattern
"""


def error_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors each rule matches and classifies, to identify unused or shadowed rules."""
    errors_df, rules_df = read_tables(spark, data_dir, "run_errors", "error_rules")
    return ErrorClassifier(rules_df).coverage(errors_df)


ERROR_RULE_COVERAGE_SQL = f"""
SELECT rule_id, count(error_id) AS matched, count(*) FILTER (decides) AS won,
       max(occurred_at) FILTER (decides) AS last_won_at
FROM error_rules LEFT JOIN {sql.RULE_MATCHES} USING (rule_id) GROUP BY ALL
"""


def unmatched_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message patterns of unmatched errors as candidates for new rules."""
    errors_df, rules_df = read_tables(spark, data_dir, "run_errors", "error_rules")
    return ErrorClassifier(rules_df).unmatched_patterns(errors_df)


UNMATCHED_ERROR_PATTERNS_SQL = f"""
SELECT error_number,
       regexp_replace(regexp_replace(error_message, '''[^'']*''', '%', 'g'), '[0-9]+', '%', 'g')
           AS candidate_pattern,
       count(*) AS error_count, count(DISTINCT run_id) AS run_count, max(occurred_at) AS last_seen
FROM {sql.CLASSIFIED_ERRORS} WHERE rule_id IS NULL GROUP BY ALL
"""


def run_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's status and error message using the current rules."""
    runs_df, errors_df, rules_df = read_tables(
        spark, data_dir, "runs", "run_errors", "error_rules"
    )
    return run_outcomes(runs_df, errors_df, ErrorClassifier(rules_df))


RUN_OUTCOME_SQL = f"""
SELECT run_id,
       CASE WHEN bool_or(is_fatal) THEN 'Failed' WHEN count(error_id) > 0 THEN 'SucceededWithErrors'
            ELSE 'Succeeded' END AS outcome,
       count(*) FILTER (is_fatal) AS fatal_errors,
       string_agg(e.error_message, '; ' ORDER BY error_id) FILTER (is_fatal AND is_first)
           AS fatal_messages
FROM runs LEFT JOIN (
    SELECT *,
           error_id = min(error_id) OVER (PARTITION BY run_id, is_fatal, error_message) AS is_first
    FROM {sql.CLASSIFIED_ERRORS}) e USING (run_id)
GROUP BY run_id
"""


def failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert classified errors to progress log rows, one per skipped batch or failed step."""
    errors_df, rules_df, steps_df = read_tables(
        spark, data_dir, "run_errors", "error_rules", "run_steps"
    )
    return build_failure_rows(errors_df, ErrorClassifier(rules_df), steps_df)


FAILURE_LOG_SQL = f"""
WITH placed AS (
    SELECT * REPLACE (coalesce(step_number, 0)::TINYINT AS step_number),
           error_scope = 'Batch' AND NOT is_fatal AS skipped,
           if(skipped, coalesce(batch_number, 0), 999999) AS logged_batch
    FROM {sql.CLASSIFIED_ERRORS} WHERE table_name IS NOT NULL)
SELECT run_id, table_name, step_number, logged_batch AS batch_number,
       CASE WHEN skipped THEN 'Error' WHEN is_fatal THEN 'Failed'
            ELSE 'FailedNonFatal' END AS status,
       (SELECT coalesce(max(total_rows_processed), 0) FROM run_steps s
        WHERE s.run_id = e.run_id AND s.table_name = e.table_name AND s.step_number = e.step_number
          AND s.status = 'InProgress' AND s.batch_number < coalesce(e.batch_number, 0))
           AS total_rows_processed,
       error_id, error_message
FROM placed e
WHERE error_id IN (SELECT min(error_id) FROM placed
                   GROUP BY run_id, table_name, step_number, logged_batch)
"""


def seed_error_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the standard error rules and return all rules with their merge action."""
    rules_df = seed_rules(create_sandbox(spark, data_dir, ["error_rules"]))
    return rules_df.select(
        "rule_id", "action", *rules_df.drop("rule_id", "action").columns
    )


SEED_ERROR_RULES_SQL = """
WITH standard(place, number, pattern, step, fatal, scope) AS (VALUES
    (1, 207, 'unknown column%', NULL, true, 'Table'),
    (2, 1205, NULL, NULL, false, 'Batch'),
    (3, 824, NULL, NULL, true, 'Table'),
    (4, 50000, 'No template%', 3::TINYINT, true, 'Table'),
    (5, NULL, '%disk quota%', NULL, false, 'Batch')),
pairs AS (
    SELECT rule_id, s.* FROM error_rules JOIN standard s
      ON coalesce(error_number, -1) = coalesce(number, -1)
     AND coalesce(message_pattern, '') = coalesce(pattern, '')
     AND coalesce(applies_to_step, -1) = coalesce(step, -1) AND coalesce(applies_to_table, '') = '')
SELECT rule_id, if(place IS NULL, 'keep', 'update') AS action, error_number, message_pattern,
       applies_to_step, applies_to_table, coalesce(fatal, is_fatal) AS is_fatal,
       coalesce(scope, error_scope) AS error_scope, if(place IS NULL, notes, 'standard') AS notes
FROM error_rules LEFT JOIN pairs USING (rule_id)
UNION ALL
SELECT (SELECT coalesce(max(rule_id), 0) FROM error_rules) + row_number() OVER (ORDER BY place),
       'insert', number, pattern, step, NULL, fatal, scope, 'standard'
FROM standard ANTI JOIN pairs USING (place)
"""
