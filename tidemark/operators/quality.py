"""Quality rules on incoming rows: warn (count), drop (remove) and fail (abort).

All rules of a dataset see the same incoming rows, before any drop or merge.
A row passes a rule only when its predicate is true. Counts distinguish
``violations`` (predicate false) from ``unknown`` (predicate null, e.g. the
value was empty or unparsable), and are computed in a single aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.spec import Rule


class ExpectationFailed(RuntimeError):
    """Raised when incoming rows violate a fail rule; nothing has been written."""

    def __init__(self, dataset: str, counts: dict[str, int]):
        self.dataset = dataset
        self.counts = counts
        detail = ", ".join(f"'{k}': {v} row(s)" for k, v in counts.items())
        super().__init__(f"{dataset}: fail rule violated: {detail}")


def _violation(rule: Rule) -> Column:
    return F.count_if(rule.value() == F.lit(False))


def _unknown(rule: Rule) -> Column:
    return F.count_if(rule.value().isNull())


def rule_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """Per rule: ``v<i>`` violations and ``u<i>`` unknown counts."""
    aggs = []
    for i, rule in enumerate(rules):
        aggs += [_violation(rule).alias(f"v{i}"), _unknown(rule).alias(f"u{i}")]
    return aggs


def _unpivot(counts: DataFrame, rules: Sequence[Rule], dataset: str, keep: Sequence[str] = ()) -> DataFrame:
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.col(f"v{i}").cast("bigint").alias("violations"),
                    F.col(f"u{i}").cast("bigint").alias("unknown"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(F.lit(dataset).alias("dataset"), *keep, stacked.alias("r")).select(
        "dataset", "r.rule", *keep, "r.violations", "r.unknown"
    )


def expectation_report(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``dataset, rule, violations, unknown``."""
    if not rules:
        return df.sparkSession.createDataFrame([], "dataset string, rule string, violations bigint, unknown bigint")
    return _unpivot(df.agg(*rule_aggregates(rules)), rules, dataset)


def expectation_report_by(df: DataFrame, dataset: str, rules: Sequence[Rule], by: Sequence[str]) -> DataFrame:
    """Like :func:`expectation_report`, per group of ``by`` with a ``rows`` count."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *rule_aggregates(rules))
    return _unpivot(counts, rules, dataset, keep=[*by, "rows"])


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach rule counting to a DataFrame without an extra pass.

    The counts are filled in by whatever action runs the returned frame
    first, and read with ``observation.get``.
    """
    obs = Observation(name)
    aggs = [F.count(F.lit(1)).alias("rows")] + rule_aggregates(rules) if rules else [F.count(F.lit(1)).alias("rows")]
    return df.observe(obs, *aggs), obs


def observed_report(values: dict, dataset: str, rules: Sequence[Rule]) -> list[dict]:
    """Rows ``{dataset, rule, violations, unknown}`` from observed values."""
    return [
        {"dataset": dataset, "rule": r.name, "violations": int(values.get(f"v{i}", 0) or 0),
         "unknown": int(values.get(f"u{i}", 0) or 0)}
        for i, r in enumerate(rules)
    ]


def apply_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows that pass every drop rule."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passed()
    return df.where(cond) if rules else df


def fail_counts(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Rows that do not pass each fail rule (false or null), in one pass."""
    if not rules:
        return {}
    row = df.agg(*[F.count_if(~r.passed()).alias(f"f{i}") for i, r in enumerate(rules)]).first()
    return {r.name: int(row[f"f{i}"]) for i, r in enumerate(rules)}


def check_fail(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> None:
    """Raise :class:`ExpectationFailed` when any row fails a fail rule."""
    counts = {k: v for k, v in fail_counts(df, rules).items() if v > 0}
    if counts:
        raise ExpectationFailed(dataset, counts)


def fail_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per fail rule with at least one violation: ``rule, violations``."""
    report = expectation_report(df, "", rules)
    return report.where(F.col("violations") > 0).select("rule", "violations")


def assert_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Fail the running job on the first row that does not pass a rule.

    The check sits in a filter, so it fires even when no rule column is
    selected later.
    """
    cond = F.lit(True)
    for rule in rules:
        cond = cond & F.assert_true(rule.passed(), f"fail rule violated: '{rule.name}'").isNull()
    return df.where(cond)
