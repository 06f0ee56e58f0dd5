"""Classify errors as fatal or non-fatal using wildcard rules, and report on rule coverage."""

from functools import cached_property, reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.functions.text import like, message_template
from ferryline.operators.merges import upsert
from ferryline.operators.ordering import with_row_numbers
from ferryline.schemas import COPY_STEPS, SETUP_STEP

# Rule conditions in precedence order: specifying one outranks specifying all later ones.
CONDITION_COLUMNS = (
    "applies_to_table",
    "applies_to_step",
    "error_number",
    "message_pattern",
)
# Rule sets up to this size compile to one expression. Larger sets use joins, with the same results.
MAX_COMPILED_RULES = 200

# Error-side expressions that the first three rule conditions are matched against.
_MATCH_KEY_EXPRS = (
    "table_name",
    f"coalesce(step_number, {SETUP_STEP})",
    "error_number",
)
_CLASSIFICATION_TYPE = "struct<rule_id: bigint, is_fatal: boolean, error_scope: string>"


class ErrorClassifier:
    """Classifies error rows against a set of rules.

    A null condition is a wildcard. The most specific matching rule applies, with ties broken by
    the lowest rule id. Errors that match no rule are fatal.
    """

    def __init__(self, rules: DataFrame):
        self._table = rules
        self._first = rules.take(MAX_COMPILED_RULES + 1)

    def classify(self, errors: DataFrame) -> DataFrame:
        """Set ``rule_id``, ``is_fatal`` and ``error_scope`` from the best matching rule."""
        default_scope = f"if(step_number IN {COPY_STEPS}, 'Batch', 'Table')"
        classification_cols = {
            "rule_id": expr("_rule.rule_id"),
            "is_fatal": expr("coalesce(_rule.is_fatal, true)"),
            "error_scope": expr(f"coalesce(_rule.error_scope, {default_scope})"),
        }
        return (
            self._with_rules(errors, only_first=True)
            .withColumns(classification_cols)
            .drop("_rule")
        )

    def matches(self, errors: DataFrame) -> DataFrame:
        """Return one row per error and matching ``rule_id``, ranked by ``place`` (0 is applied)."""
        ranked_rule_ids = posexplode("_rule.rule_id").alias("place", "rule_id")
        return self._with_rules(errors, only_first=False).select(
            *errors.columns, ranked_rule_ids
        )

    def pattern_matches(self, errors: DataFrame) -> DataFrame:
        """Return one row per error and ``rule_id``, matching on the message pattern alone."""
        null_conditions = {
            name: when(lit(False), F.col(name)) for name in CONDITION_COLUMNS[:-1]
        }
        pattern_rules = self._table.dropna(subset="message_pattern").withColumns(
            null_conditions
        )
        return ErrorClassifier(pattern_rules).matches(errors)

    def coverage(self, errors: DataFrame) -> DataFrame:
        """Report how often each rule matched, how often it applied, and when it last applied."""
        rule_stats = (
            self.matches(errors)
            .groupBy("rule_id")
            .agg(
                expr("count(*) AS matched"),
                expr("count_if(place = 0) AS won"),
                expr("max(occurred_at) FILTER (WHERE place = 0) AS last_won_at"),
            )
        )
        rule_ids = self._table.select("rule_id")
        return rule_ids.join(rule_stats, "rule_id", "left").fillna(
            0, ["matched", "won"]
        )

    def unmatched_patterns(self, errors: DataFrame) -> DataFrame:
        """Group errors that match no rule into candidate patterns for new rules."""
        return (
            self.classify(errors)
            .filter("rule_id IS NULL")
            .groupBy(
                "error_number",
                message_template("error_message").alias("candidate_pattern"),
            )
            .agg(
                expr("count(*) AS error_count"),
                expr("count(DISTINCT run_id) AS run_count"),
                expr("max(occurred_at) AS last_seen"),
            )
        )

    def _with_rules(self, errors: DataFrame, only_first: bool) -> DataFrame:
        """Add ``_rule``: all matching classifications in precedence order, or only the first."""
        if len(self._first) > MAX_COMPILED_RULES:
            joined, classifications = _join_rules(errors, self._table)
            return joined.select(
                *errors.columns,
                (get(classifications, 0) if only_first else classifications).alias(
                    "_rule"
                ),
            )
        rule_col = (
            coalesce(*self._verdicts)
            if only_first
            else array_compact(array(self._verdicts))
        )
        return errors.withColumn("_rule", rule_col)

    @cached_property
    def _verdicts(self) -> list[Column]:
        """Classification expressions in precedence order, each null unless its rule matches."""
        rules = sorted(
            self._first,
            key=lambda rule: (
                [rule[name] is None for name in CONDITION_COLUMNS],
                rule.rule_id,
            ),
        )
        classifications = (
            struct(*map(lit, (rule.rule_id, rule.is_fatal, rule.error_scope)))
            for rule in rules
        )
        cases = (
            when(_matches_rule(rule), col.cast(_CLASSIFICATION_TYPE))
            for rule, col in zip(rules, classifications)
        )
        return [*cases, lit(None).cast(_CLASSIFICATION_TYPE)]


def _matches_rule(rule: Row) -> Column:
    predicates = [
        expr(key_expr) == rule[condition]
        for condition, key_expr in zip(CONDITION_COLUMNS, _MATCH_KEY_EXPRS)
        if rule[condition] is not None
    ]
    if rule.message_pattern is not None:
        predicates.append(like("error_message", lit(rule.message_pattern)))
    return reduce(and_, predicates) if predicates else lit(True)


def _join_rules(errors: DataFrame, rules: DataFrame) -> tuple[DataFrame, Column]:
    """Join rules once per wildcard combination of table, step and number, most specific first.

    Each join matches at most one row per error, as rules that share those keys are grouped first.
    """
    rule_struct = "(message_pattern IS NULL, (rule_id, is_fatal, error_scope) AS verdict, message_pattern)"
    grouped_rules = checkpoint_with_metrics(
        rules.groupBy(*CONDITION_COLUMNS[:-1]).agg(
            expr(f"sort_array(collect_list({rule_struct}))")
        )
    )
    candidate_arrays = []
    for i, key_mask in enumerate(product((True, False), repeat=len(_MATCH_KEY_EXPRS))):
        *keys, candidates_col = (f"_{column}_{i}" for column in CONDITION_COLUMNS)
        predicates = (
            f"{key} = {key_expr}" if is_specified else f"{key} IS NULL"
            for key, key_expr, is_specified in zip(keys, _MATCH_KEY_EXPRS, key_mask)
        )
        lookup = grouped_rules.side.toDF(*keys, candidates_col)
        condition = expr(" AND ".join(predicates))
        if any(key_mask):
            errors = errors.join(lookup, condition, "left")
        else:
            errors = errors.withColumn(
                candidates_col, lookup.filter(condition).select(candidates_col).scalar()
            )
        candidate_arrays.append(coalesce(candidates_col, array()))
    matching_rules = F.filter(
        concat(*candidate_arrays),
        lambda rule: rule.message_pattern.isNull()
        | like("error_message", rule.message_pattern),
    )
    return errors, matching_rules["verdict"]


def merge_rules(rules: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rules keyed on their conditions, assigning new ids in ``position`` order.

    Every existing rule with the same conditions gets the new classification. In the merge key, -1
    and the empty string are equivalent to null.
    """
    merge_key = [
        "coalesce(error_number, -1)",
        "coalesce(message_pattern, '')",
        "coalesce(applies_to_step, -1)",
        "coalesce(applies_to_table, '')",
    ]
    existing = rules.withColumn("position", lit(None).cast("int"))
    merged = checkpoint(
        upsert(existing, incoming, merge_key, ["is_fatal", "error_scope", "notes"])
    )
    (max_id,) = rules.selectExpr("zeroifnull(max(rule_id))").first()
    numbered = with_row_numbers(merged, ["action"], ["position", "rule_id"], "place")
    rule_id = coalesce("rule_id", F.col("place") + max_id)
    return numbered.withColumn("rule_id", rule_id).select(*rules.columns, "action")
