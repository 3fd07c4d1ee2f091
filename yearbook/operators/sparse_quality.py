"""Data quality checks for panels with any number of columns and range rules.

`quality` builds one aggregate per column and rule. Here each populated cell emits the IDs of the counters (`tallies`)
it increments: one for its column and one per rule it violates. A single count by entity and counter then serves all
checks, so the plan is independent of the column count and the cost scales only with the number of populated cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import array_literal, string_array_literal
from yearbook.operators import quality
from yearbook.operators.sparse import COLLECT_CELLS_SQL, SparsePanel, dense_values
from yearbook.standards import RANGE_RULES, WARNING, RangeRule


def build_sparse_validation_report(
    panel: SparsePanel,
    key_checks: Sequence[quality.Check],
    rules: Iterable[RangeRule] = RANGE_RULES,
    max_missing_pct: float = quality.MAX_MISSING_PCT,
) -> DataFrame:
    """Build a per-entity `validation_report`: `key_checks` on the keys, missingness and `rules` on other columns.

    Key columns come first in both `findings` and `completeness`. A stored cell with a null or NaN value counts as
    populated but violates no rule. Rules for columns not in the panel are ignored.
    """
    panel_columns = set(panel.names)
    names_sql = string_array_literal(panel.names)
    rules = [rule for rule in rules if rule.column_name in panel_columns]
    counts_sql = (
        f"transform({names_sql}, (_, slot) -> nvl(bigint(get(tallies, slot)), 0))"
    )
    predicate, observed_sql = quality.missingness_expressions(max_missing_pct)
    missingness = f"""
        zip_with({names_sql}, {counts_sql}, (name, filled) -> struct(
            '{quality.MOSTLY_MISSING}', name, '{WARNING}', n_rows - filled AS n_bad,
            {observed_sql.format(n_bad="(n_rows - filled)")}))
    """
    rule_metadata = array_literal(
        [[rule.rule, rule.column_name, rule.severity] for rule in rules],
        "array<array<string>>",
    )
    violations = f"""
        transform({rule_metadata}, (label, n) -> struct(
            label[0], label[1], label[2], bigint(get(tallies, {len(panel.names)} + n)) AS n_bad, double(NULL)))
    """
    findings = [
        f"filter({missingness}, gap -> {predicate.format(n_bad='gap.n_bad')})",
        f"filter({violations}, b -> b.n_bad > 0)",
    ]
    updated_columns = {
        "n_columns": F.col("n_columns") + len(panel.names),
        "findings": F.concat(
            "findings",
            *(F.expr(sql).cast(f"array<{quality.FINDING_TYPE}>") for sql in findings),
        ),
        "completeness": F.concat(
            "completeness", F.expr(quality.completeness_list(names_sql, counts_sql))
        ),
    }
    key_report = quality.validation_report(
        panel.rows.drop("cells"), key_checks, ["entity"]
    )
    return (
        key_report.join(
            _count_values_and_violations(panel, rules),
            F.expr("entity <=> tallied_entity"),
            "left",
        )
        .withColumns(updated_columns)
        .withColumns(
            {name: F.expr(sql) for name, sql in quality.SEVERITY_COUNTS.items()}
        )
        .select(key_report.columns)
    )


def _count_values_and_violations(
    panel: SparsePanel, rules: Sequence[RangeRule]
) -> DataFrame:
    """Return a `tallies` array per entity: populated cell counts per column, then violation counts per rule."""
    counters = {name: [{"tally": slot}] for slot, name in enumerate(panel.names)}
    for counter_id, rule in enumerate(rules, start=len(counters)):
        counters[rule.column_name].append(
            {"tally": counter_id, "lo": rule.lo, "hi": rule.hi}
        )
    counters_by_slot = array_literal(
        list(counters.values()),
        "array<array<struct<tally: int, lo: double, hi: double>>>",
    )
    counts = (
        panel.rows.selectExpr("entity", "inline(cells)")
        .selectExpr("entity", "value", f"inline_outer({counters_by_slot}[slot])")
        .where((F.col("tally") < len(counters)) | quality.breaks_rule())
        .groupBy(F.col("entity").alias("tallied_entity"), F.col("tally").alias("slot"))
        .agg(F.count("*").cast("double").alias("value"))
    )
    entity_counts = counts.groupBy("tallied_entity").agg(F.expr(COLLECT_CELLS_SQL))
    return entity_counts.select("tallied_entity", dense_values().alias("tallies"))
