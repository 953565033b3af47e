"""Data quality jobs for the operational tables at `source`. Valid tables return no rows."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.functions.rules import domain_rules, length_rules, required_rules
from freightmart.model.operational import OPERATIONAL_TABLES
from freightmart.quality import stored
from freightmart.sources.tables import open_tables


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    """Find stored rows with a value outside its allowed set or a non-positive quantity."""
    tables = open_tables(spark, source)
    return stored.find_rule_violations(tables, OPERATIONAL_TABLES, domain_rules).drop(
        "rule"
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find stored rows that reference a missing parent row, across all declared foreign keys."""
    return stored.find_orphaned_references(
        open_tables(spark, source), OPERATIONAL_TABLES
    )


def check_stored_values(spark: SparkSession, source: str) -> DataFrame:
    """Find stored rows that exceed a maximum string length or are missing a required value."""
    return stored.find_rule_violations(
        open_tables(spark, source),
        OPERATIONAL_TABLES,
        lambda table: length_rules(table) + required_rules(table),
    )


def check_stored_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find stored rows with a duplicate ID, email, license plate or (warehouse, item) pair."""
    return stored.find_duplicate_keys(open_tables(spark, source), OPERATIONAL_TABLES)
