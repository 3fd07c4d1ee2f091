"""Data quality checks that report findings without failing the run.

All checks are evaluated in a single pass over the panel. Every row is counted, including
duplicates. Null, NaN and empty strings count as missing, and all comparisons are strict.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from yearbook.functions.sql_text import (
    literal,
    quote,
    string_array_literal,
    without_missing,
)
from yearbook.functions.values import has_value
from yearbook.limits import broadcast_if_small
from yearbook.operators.columns import nan_to_null, numeric_columns
from yearbook.operators.profile import grade, profiled_fields
from yearbook.operators.reshape import melt
from yearbook.operators.selection import drop_missing, union_all
from yearbook.standards import (
    ISSUE,
    KEYS,
    PLAUSIBLE_YEARS,
    RANGE_RULES,
    WARNING,
    RangeRule,
    YearRange,
)

FINDING_TYPE = "struct<rule: string, column_name: string, severity: string, n_bad: bigint, observed: double>"
SEVERITY_COUNTS = {
    name: f"size(filter(findings, finding -> finding.severity = '{severity}'))"
    for name, severity in (("n_issues", ISSUE), ("n_warnings", WARNING))
}
MOSTLY_MISSING = "mostly_missing"
MAX_MISSING_PCT = 50


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column, expressed in Spark SQL.

    `offenders` is an aggregate that counts the violating rows per entity and year. The failure condition `fires` and
    the reported metric `observed` may reference `{n_bad}` (the sum of those counts), `n_rows`, `min_year` and `max_year`.
    """

    rule: str
    column_name: str
    severity: str
    offenders: str
    fires: str = "{n_bad} > 0"
    observed: str = "NULL"


def check_unique_key() -> list[Check]:
    """Build a check that reports an issue for duplicate `(entity, year)` keys."""
    return [Check("duplicate_year", "year", ISSUE, "count(1) - 1")]


def check_year_bounds(years: YearRange = PLAUSIBLE_YEARS) -> list[Check]:
    """Build two checks that warn about years before and after the given range."""
    return [
        Check(
            "early_year",
            "year",
            WARNING,
            f"count_if(year < {years.first:d})",
            observed="min_year",
        ),
        Check(
            "future_year",
            "year",
            WARNING,
            f"count_if(year > {years.last:d})",
            observed="max_year",
        ),
    ]


def check_missingness(
    panel: DataFrame, max_pct: float = MAX_MISSING_PCT
) -> list[Check]:
    """Build one check per column that warns when more than `max_pct` percent of its values are missing."""
    return [
        Check(
            MOSTLY_MISSING,
            field.name,
            WARNING,
            _missing_count_sql(field),
            *missingness_expressions(max_pct),
        )
        for field in profiled_fields(panel)
    ]


def missingness_expressions(max_pct: float) -> tuple[str, str]:
    """Return the `fires` and `observed` SQL templates used by `check_missingness`."""
    return f"100 * {{n_bad}} > {literal(max_pct)} * n_rows", "100D * {n_bad} / n_rows"


def check_ranges(
    panel: DataFrame, rules: Iterable[RangeRule] = RANGE_RULES
) -> list[Check]:
    """Build one check per range rule. Rules on absent or non-numeric columns are ignored."""

    def build_violation_count_sql(rule: RangeRule) -> str:
        value = quote(rule.column_name)
        lo, hi = (
            "NULL" if bound is None else literal(bound) for bound in (rule.lo, rule.hi)
        )
        return f"count_if(NOT isnan({value}) AND ({value} < {lo} OR {value} > {hi}))"

    numeric_cols = numeric_columns(panel)
    return [
        Check(r.rule, r.column_name, r.severity, build_violation_count_sql(r))
        for r in rules
        if r.column_name in numeric_cols
    ]


def basic_checks(panel: DataFrame) -> list[Check]:
    """Return the duplicate key and missingness checks."""
    return [*check_unique_key(), *check_missingness(panel)]


def standard_checks(panel: DataFrame) -> list[Check]:
    """Return the basic, year bound and value range checks that apply to the panel's schema."""
    duplicate_checks = check_unique_key() if "year" in panel.columns else []
    year_checks = check_year_bounds() if "year" in numeric_columns(panel) else []
    return [
        *duplicate_checks,
        *year_checks,
        *check_missingness(panel),
        *check_ranges(panel),
    ]


def validation_report(
    panel: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run `checks` and return each group's shape, `n_issues`, `n_warnings`, and `findings` and `completeness` arrays.

    When grouped by entity, the report also includes `n_preview_rows`, the row count for the latest year.
    """
    fields = profiled_fields(panel, by)
    missing_count_exprs = [_missing_count_sql(field) for field in fields]
    count_aliases = {
        expr: f"_total_{i}"
        for i, expr in enumerate(
            dict.fromkeys([*missing_count_exprs, *(c.offenders for c in checks)])
        )
    }
    findings = ", ".join(
        _finding_sql(check, count_aliases[check.offenders]) for check in checks
    )
    non_null_counts = f"array({', '.join(f'n_rows - {count_aliases[expr]}' for expr in missing_count_exprs)})"
    return (
        _aggregate_counts(panel, by, count_aliases)
        .withColumn(
            "findings",
            F.expr(f"array_compact(cast(array({findings}) AS array<{FINDING_TYPE}>))"),
        )
        .selectExpr(
            *by,
            "n_rows",
            f"{len(fields)} AS n_columns",
            "min_year",
            "max_year",
            *(f"{expr} AS {name}" for name, expr in SEVERITY_COUNTS.items()),
            *(["n_preview_rows"] if "entity" in by else []),
            "findings",
            f"{completeness_list(string_array_literal(field.name for field in fields), non_null_counts)} AS completeness",
        )
    )


def completeness_list(names_sql: str, counts_sql: str) -> str:
    """Build SQL for a report's `completeness` from array expressions of column names and non-missing counts."""
    return f"""
        zip_with({names_sql}, {counts_sql}, (name, filled) -> struct(
            name AS column_name,
            try_divide(100D * filled, n_rows) AS complete_pct,
            {grade("filled", "n_rows")} AS grade))
    """


def list_findings(
    panel: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and failed check, with `rule`, `column_name`, `severity`, `n_bad` and `observed`."""
    # Filtering after an outer explode stops Spark from building the array a second time for an inferred filter.
    findings = validation_report(panel, checks, by).select(
        *by, F.inline_outer("findings")
    )
    return findings.where("rule IS NOT NULL")


def entity_column_reports(grades: DataFrame) -> DataFrame:
    """Summarize `grade_entity_columns` per entity: shape, `columns`, and the basic checks' `n_issues` and `n_warnings`."""
    return grades.groupBy("entity", "n_rows", "n_years").agg(
        F.expr("int(n_rows > n_years) AS n_issues"),
        F.expr("int(count_if(2 * non_null_count < n_rows)) AS n_warnings"),
        F.expr(
            "sort_array(collect_list(struct(dataset, column_name, non_null_count, grade))) AS columns"
        ),
    )


def report_text() -> Column:
    """Format a row of a per-entity `validation_report` as human-readable text."""

    def format_section(title: str, lines: str) -> str:
        return (
            f"'', '{title}', coalesce(nullif(array_join({lines}, '\\n'), ''), '  none')"
        )

    def format_findings(severity: str) -> str:
        line = "format_string('  %s in %s: %d of %d rows', f.rule, f.column_name, f.n_bad, n_rows)"
        return (
            f"transform(filter(findings, f -> f.severity = '{severity}'), f -> {line})"
        )

    fill_rate = "format_string('  %s: %s%% (%s)', c.column_name, format_number(c.complete_pct, 1), c.grade)"
    header = "format_string('%s: %d rows, %d columns, years %d to %d', entity, n_rows, n_columns, min_year, max_year)"
    sections = [
        format_section("Issues", format_findings(ISSUE)),
        format_section("Warnings", format_findings(WARNING)),
        format_section("Completeness", f"transform(completeness, c -> {fill_rate})"),
    ]
    return F.expr(f"concat_ws('\\n', {header}, {', '.join(sections)})")


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate keys with their total (`n_rows`) and distinct (`n_versions`) row counts."""

    def find_duplicates(table_name: str, df: DataFrame) -> DataFrame:
        normalized_df = nan_to_null(df.where("year IS NOT NULL"))
        versions = normalized_df.groupBy(*map(quote, normalized_df.columns)).agg(
            F.count("*").alias("_copies")
        )
        key_counts = versions.groupBy(*KEYS).agg(
            F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions")
        )
        return key_counts.where("n_rows > 1").selectExpr(
            f"{literal(table_name)} AS table_name", "*"
        )

    return union_all(
        *[find_duplicates(table_name, df) for table_name, df in tables.items()]
    )


def breaks_rule() -> Column:
    """Return a predicate that is true where `value` is outside `[lo, hi]`. Missing values and bounds are ignored."""
    value = F.col("value")
    return has_value(value) & (
        (has_value("lo") & (value < F.col("lo"))) | (value > F.col("hi"))
    )


def cells_out_of_range(panel: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per numeric cell and range rule that it violates."""
    cells = melt(panel, KEYS, numeric_columns(panel))
    cells_with_rules = cells.join(
        broadcast_if_small(rules, rules.count()), "column_name"
    )
    return cells_with_rules.where(breaks_rule()).select(
        "rule", "severity", "entity", "year", "column_name", "value"
    )


def summarize_rules(
    panel: DataFrame, rules: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return each rule's count of checked values and a summary of its violations from `cells_out_of_range`."""
    checked_counts = (
        drop_missing(melt(panel, (), numeric_columns(panel)))
        .groupBy("column_name")
        .agg(F.count("*").alias("n_checked"))
    )
    violation_stats = violations.groupBy("rule").agg(
        F.count("*").alias("n_bad"),
        F.count_distinct("entity").alias("n_entities"),
        F.min("value").alias("min_bad"),
        F.max("value").alias("max_bad"),
    )
    # `checked_counts` has at most one row per panel column, so it is always small enough to broadcast.
    count_cols = ["n_checked", "n_bad", "n_entities"]
    return (
        rules.join(F.broadcast(checked_counts), "column_name", "left")
        .join(violation_stats, "rule", "left")
        .fillna(0, count_cols)
        .select("rule", "column_name", "severity", *count_cols, "min_bad", "max_bad")
    )


def _aggregate_counts(
    panel: DataFrame, by: Sequence[str], count_aliases: Mapping[str, str]
) -> DataFrame:
    """Evaluate each count expression in `count_aliases` per entity and year, then sum it per group under its alias."""
    keyed_df = panel.withColumns(
        {key: F.lit(None).cast("int") for key in KEYS if key not in panel.columns}
    )
    key_counts = keyed_df.groupBy(*dict.fromkeys([*by, *KEYS])).agg(
        F.expr("count(1) AS _n"),
        *[F.expr(f"{expr} AS {alias}") for expr, alias in count_aliases.items()],
    )
    return key_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(_n), 0) AS n_rows"),
        F.expr("min(year) AS min_year"),
        F.expr("max(year) AS max_year"),
        F.expr("max_by(_n, year) AS n_preview_rows"),
        *[F.expr(f"sum({alias}) AS {alias}") for alias in count_aliases.values()],
    )


def _finding_sql(check: Check, n_bad: str) -> str:
    """Build SQL for a check's finding from its violation count column `n_bad`. The finding is null if the check passes."""
    labels = ", ".join(map(literal, (check.rule, check.column_name, check.severity)))
    observed = check.observed.format(n_bad=n_bad)
    return f"if({check.fires.format(n_bad=n_bad)}, struct({labels}, bigint({n_bad}), double({observed})), NULL)"


def _missing_count_sql(field: StructField) -> str:
    return f"count(1) - count({without_missing(field)})"
