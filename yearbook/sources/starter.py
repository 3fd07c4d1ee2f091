"""Default settings tables for initializing a new data directory."""

from __future__ import annotations

import csv
from itertools import groupby
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yearbook.sources.tables import SCHEMAS, has_table, table_path
from yearbook.standards import RANGE_RULES
from yearbook.storage.formats import write_table

STARTER_DESCRIPTIONS = {
    "year": "The year that the row describes",
    "total_population": "Number of residents",
    "youth_population_pct": "Residents under 15, per 100",
    "working_age_population_pct": "Residents from 15 to 64, per 100",
    "elderly_population_pct": "Residents of 65 and over, per 100",
    "urban_population_pct": "Residents of towns and cities, per 100",
    "net_migration": "People who moved in, less those who moved out",
    "life_expectancy": "Years that a newborn would live at that year's death rates",
    "fertility_rate": "Children that a woman would have at that year's birth rates",
    "child_mortality_under5": "Children who die before their fifth birthday, per 1,000 born alive",
    "physicians_per_1000": "Doctors for every thousand residents",
    "hospital_beds_per_1000": "Beds in hospitals for every thousand residents",
    "health_expenditure_gdp_pct": "Spending on health, in percent of output",
    "gdp_per_capita_usd": "Output per resident, in that year's US dollars",
    "gdp_per_capita_ppp": "Output per resident, adjusted for purchasing power",
    "total_gdp_usd": "Residents times output per resident",
    "poverty_headcount_215": "Residents with under 2.15 dollars a day, per 100",
    "poverty_national": "Residents below the entity's own poverty line, per 100",
    "labor_force_participation": "Adults who work or look for work, per 100",
    "unemployment_rate": "People looking for work, per 100 in the labor force",
    "literacy_rate": "Adults who can read and write, per 100",
    "primary_enrollment": "Primary pupils, per 100 children of that age",
    "secondary_enrollment": "Secondary pupils, per 100 young people of that age",
    "tertiary_enrollment": "Students in higher education, per 100 young people of that age",
    "education_expenditure_gdp_pct": "Public spending on education, in percent of output",
    "energy_use_per_capita": "Energy used per resident, as kilograms of oil",
    "renewable_energy_pct": "Energy from renewable sources, in percent of all that is used",
    "co2_emissions_per_capita": "Tonnes of carbon dioxide emitted per resident",
}


def starter_catalog(spark: SparkSession) -> DataFrame:
    """Load the default catalog of public development and health indicators for the datasets of both pipeline runs."""
    csv_text = (
        Path(__file__).with_name("starter_catalog.csv").read_text(encoding="utf-8")
    )
    entries = csv.DictReader(
        line for line in csv_text.splitlines() if not line.startswith("#")
    )
    rows = [
        (*entry.values(), ordinal)
        for _, dataset_entries in groupby(entries, key=lambda entry: entry["dataset"])
        for ordinal, entry in enumerate(dataset_entries, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["indicator_catalog"])


def write_starter_settings(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the default catalog, column descriptions and range rules if missing; return the created table names."""
    tables = {
        "indicator_catalog": starter_catalog(spark),
        "column_descriptions": spark.createDataFrame(
            [*STARTER_DESCRIPTIONS.items()], SCHEMAS["column_descriptions"]
        ),
        "range_rules": spark.createDataFrame(list(RANGE_RULES), SCHEMAS["range_rules"]),
    }
    missing_tables = [name for name in tables if not has_table(spark, data_dir, name)]
    for name in missing_tables:
        write_table(tables[name], table_path(data_dir, name))
    return missing_tables
