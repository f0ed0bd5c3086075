"""Declarative data quality rules, evaluated in one scan per model.

Nulls violate only :class:`NotNull`; all other rules ignore them.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar

from pyspark.sql import DataFrame, Row

from tracklake.functions.text import literal
from tracklake.operators.frames import literal_rows, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.scratch import checkpoint

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule:
    """A constraint on a model's column; ``where`` is a SQL predicate selecting rows to check."""

    model: str
    column: str
    where: str = field(default="true", kw_only=True)

    name: ClassVar[str]
    # SQL for the failure count of one value, where ``rows`` is its number of candidate violations.
    failures: ClassVar[str] = "rows"

    def suspect(self) -> str:
        """Return a SQL predicate for rows that violate the rule, or would if the value repeats."""
        return f"{self.column} IS NOT NULL"

    def evidence(self) -> dict[str, str]:
        """Return SQL for a candidate violation's ``bad_text``, ``bad_number`` or ``scope``."""
        return {"bad_text": self.column}


@dataclass(frozen=True)
class NotNull(Rule):
    """Fails once for each row with a null value."""

    name: ClassVar[str] = "not_null"

    def suspect(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class Unique(Rule):
    """Fails once for each duplicated value in each group defined by the ``within`` columns."""

    within: Sequence[str] = ()

    name: ClassVar[str] = "unique"
    failures: ClassVar[str] = "if(rows > 1, 1, 0)"

    def evidence(self) -> dict[str, str]:
        scope = f"to_json(struct({', '.join(self.within)}))" if self.within else "''"
        return {"bad_text": self.column, "scope": scope}


@dataclass(frozen=True)
class AcceptedRange(Rule):
    """Fails once for each row outside the bounds, either of which may be omitted."""

    low: float | None = None
    high: float | None = None
    inclusive: bool = True

    name: ClassVar[str] = "accepted_range"

    def suspect(self) -> str:
        low_op, high_op = ("<", ">") if self.inclusive else ("<=", ">=")
        bounds = [(low_op, self.low), (high_op, self.high)]
        predicates = [
            f"{self.column} {op} {bound}" for op, bound in bounds if bound is not None
        ]
        return " OR ".join(predicates) or "false"

    def evidence(self) -> dict[str, str]:
        return {"bad_number": self.column}


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Fails once for each distinct value that is not in ``values``."""

    values: Sequence[str | bool | int]

    name: ClassVar[str] = "accepted_values"
    failures: ClassVar[str] = "1"

    def suspect(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(literal, self.values))})"


@dataclass(frozen=True)
class Relationship(Rule):
    """Fails once for each row whose value is missing from a column of the ``parent`` model."""

    parent: str
    parent_column: str

    name: ClassVar[str] = "relationships"

    def orphans(self, models: Models) -> DataFrame:
        parent_keys = (
            models[self.parent]
            .selectExpr(f"{self.parent_column} AS {self.column}")
            .distinct()
        )
        child_rows = models[self.model].filter(self.suspect())
        return skew_safe_join(child_rows, parent_keys, [self.column], "left_anti")


_RULE_TYPES = {
    rule_cls.name: rule_cls
    for rule_cls in (NotNull, Unique, AcceptedRange, AcceptedValues, Relationship)
}
_EVIDENCE_COLUMNS = {"bad_text": "string", "bad_number": "double", "scope": "string"}
_VALUE_GROUP_KEY = ["number", "scope", "bad_text"]


def parse_rules(rule_configs: Iterable[Mapping[str, Any]]) -> list[Rule]:
    """Parse rules from mappings such as ``{"rule": "not_null", "model": ..., "column": ...}``."""
    rules = []
    for config in rule_configs:
        kwargs = dict(config)
        rule_type = kwargs.pop("rule", None)
        if rule_type not in _RULE_TYPES:
            raise ValueError(
                f"unknown rule {rule_type!r}; choose from {', '.join(_RULE_TYPES)}"
            )
        rules.append(_RULE_TYPES[rule_type](**kwargs))
    return rules


def _candidate_violation_expr(rule_index: int, rule: Rule) -> str:
    """Build SQL giving the rule index and evidence for a candidate violation, otherwise null."""
    evidence = dict.fromkeys(_EVIDENCE_COLUMNS, "NULL") | rule.evidence()
    field_exprs = (
        f"cast({evidence[name]} AS {data_type}) AS {name}"
        for name, data_type in _EVIDENCE_COLUMNS.items()
    )
    struct_expr = f"struct({rule_index} AS number, {', '.join(field_exprs)})"
    return f"CASE WHEN ({rule.where}) AND ({rule.suspect()}) THEN {struct_expr} END"


def _find_candidate_violations(
    models: Models, rules: Sequence[Rule], row_keys: Mapping[str, str]
) -> DataFrame:
    """Return one row per candidate row and rule; ``number`` is the rule's index in ``rules``."""

    def scan(df: DataFrame, model: str, violation_exprs: Sequence[str]) -> DataFrame:
        row_key_expr = f"cast({row_keys.get(model, 'NULL')} AS string) AS row_key"
        return df.selectExpr(
            row_key_expr, f"inline(array({', '.join(violation_exprs)}))"
        )

    orphan_scans = []
    exprs_by_model = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        if isinstance(rule, Relationship):
            orphan_scans.append(
                scan(
                    rule.orphans(models),
                    rule.model,
                    [_candidate_violation_expr(rule_index, rule)],
                )
            )
        else:
            exprs_by_model[rule.model].append(
                _candidate_violation_expr(rule_index, rule)
            )
    model_scans = [
        scan(models[model], model, exprs) for model, exprs in exprs_by_model.items()
    ]
    return union_by_name([*model_scans, *orphan_scans]).filter("number IS NOT NULL")


def _build_rule_labels(models: Models, rules: Sequence[Rule]) -> DataFrame:
    labels = (
        {
            "number": rule_index,
            "model": rule.model,
            "column_name": rule.column,
            "rule": rule.name,
        }
        for rule_index, rule in enumerate(rules)
    )
    spark = next(iter(models.values())).sparkSession
    return literal_rows(
        spark, labels, "number int, model string, column_name string, rule string"
    )


def report(models: Models, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, with its number of ``failures`` and whether it ``passed``."""
    value_counts = summarise(
        _find_candidate_violations(models, rules, {}), _VALUE_GROUP_KEY, rows="count(*)"
    )
    decode_args = ", ".join(
        f"{rule_index}, {rule.failures}" for rule_index, rule in enumerate(rules)
    )
    totals = summarise(
        value_counts, ["number"], failures=f"sum(decode(number, {decode_args}, 0L))"
    )
    results = (
        _build_rule_labels(models, rules)
        .join(totals, "number", "left")
        .fillna({"failures": 0})
    )
    return results.selectExpr("* EXCEPT (number)", "failures = 0 AS passed")


def find_violations(
    models: Models, rules: Sequence[Rule], row_keys: Mapping[str, str]
) -> DataFrame:
    """Return one row per violating row and rule; ``row_keys`` names each model's key column."""
    candidates = checkpoint(_find_candidate_violations(models, rules, row_keys))
    # Only uniqueness rules have a scope, and only their candidates can turn out to be valid.
    uniqueness_candidates = candidates.filter("scope IS NOT NULL")
    duplicate_values = summarise(
        uniqueness_candidates, _VALUE_GROUP_KEY, rows="count(*)"
    ).filter("rows > 1")
    duplicate_rows = skew_safe_join(
        uniqueness_candidates, duplicate_values, _VALUE_GROUP_KEY, "left_semi"
    )
    violations = union_by_name([candidates.filter("scope IS NULL"), duplicate_rows])
    return violations.join(
        _build_rule_labels(models, rules).hint("broadcast"), "number"
    ).select("model", "column_name", "rule", "row_key", "bad_text", "bad_number")


class QualityError(RuntimeError):
    """Raised when data violates quality rules. Unlike most failures, it is not retryable."""

    def __init__(self, failed: Sequence[Row]):
        self.failed = list(failed)
        super().__init__(format_failures(self.failed))


def failed_rules(rule_report: DataFrame) -> list[Row]:
    return sorted(rule_report.filter("NOT passed").collect())


def format_failures(failed: Sequence[Row]) -> str:
    summaries = (
        f"{row.model}.{row.column_name} {row.rule} ({row.failures})" for row in failed
    )
    return f"{len(failed)} quality rules failed: {', '.join(summaries)}"


def enforce(rule_report: DataFrame) -> None:
    """Raise :class:`QualityError` unless every rule in the report passed."""
    if failed := failed_rules(rule_report):
        raise QualityError(failed)
