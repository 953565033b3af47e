"""A non-materialized star schema that lets reports query the current operational tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.model.business import FALLBACK_CITY, HOME_COUNTRY
from freightmart.model.dimensional import DERIVED_TABLES, FACT_INVOICES
from freightmart.operators.joins import add_exists_flag
from freightmart.sources.tables import Tables, open_tables
from freightmart.warehouse import dimensions, facts
from freightmart.warehouse.lookups import Lookups
from freightmart.warehouse.star import (
    StarSchema,
    StoredStarSchema,
    open_stored_warehouse,
)

# Maximum number of countries to inline in an IN filter; above this, a join is used.
_MAX_LISTED_COUNTRIES = 1000


def open_star_schema(spark: SparkSession, source: str, as_of: date) -> StarSchema:
    """Open the stored warehouse at `source`, or else a virtual one over its operational tables."""
    warehouse = open_stored_warehouse(spark, source)
    return (
        StoredStarSchema(warehouse)
        if warehouse
        else VirtualStarSchema(open_tables(spark, source), as_of)
    )


class VirtualStarSchema(StarSchema):
    """Lazy DataFrames with the rows that a full reload would produce as of a given date.

    Natural keys (a source ID, or a struct of city and country) replace surrogate keys. No keys
    have to be generated, resolving a key needs no join, and a report reads only the tables and
    columns that it needs.
    """

    def __init__(self, source: Tables, as_of: date):
        self.lookups = Lookups.declared()
        self._source = source
        self._as_of = as_of
        self._plans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._plan(name).selectExpr(
                *DERIVED_TABLES[name].columns
            )
        return self._plans[name]

    def invoices_since(self, start_date: date) -> DataFrame:
        return self._invoice_facts(
            self._source["invoices"].filter(F.col("issued_at") >= start_date)
        )

    def current_clients(self) -> DataFrame:
        return self["dim_client"].selectExpr(
            "client_id", "client_key", "1 AS current_versions"
        )

    def with_client_id(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "client_key AS client_id")

    def with_place(self, df: DataFrame, prefix: str = "") -> DataFrame:
        location_exprs = (
            f"{prefix}geography_key.{field} AS {prefix}{field}"
            for field in ("city", "country")
        )
        return df.selectExpr("*", *location_exprs)

    def _plan(self, name: str) -> DataFrame:
        source = self._source
        match name:
            case "dim_geography":
                return dimensions.places(source).selectExpr(
                    "*", _geography_key_expr("city", "country")
                )
            case "dim_client":
                return self._clients()
            case "dim_warehouse":
                key_exprs = (
                    "warehouse_id AS warehouse_key",
                    _geography_key_expr("city", "country"),
                )
                return source["warehouses"].selectExpr("*", *key_exprs)
            case "dim_vehicle":
                return dimensions.build_vehicle_rows(
                    source["vehicles"], self.lookups
                ).accepted()
            case "dim_employee":
                return dimensions.build_employee_rows(
                    source["employees"], self.lookups
                ).accepted()
            case "dim_route":
                endpoint_exprs = (
                    _geography_key_expr(f"{prefix}city", f"'{HOME_COUNTRY}'", prefix)
                    for prefix in ("origin_", "dest_")
                )
                return source["routes"].selectExpr(
                    "*", "route_id AS route_key", *endpoint_exprs
                )
            case "fact_shipments":
                item_totals = facts.compute_item_totals(source["shipment_items"])
                candidates = facts.build_shipment_facts(
                    source["shipments"], item_totals, self
                )
                return candidates.accepted().selectExpr(
                    "*", "shipment_id AS shipment_fact_id"
                )
            case "fact_invoices":
                return self._invoice_facts(source["invoices"])
            case "bridge_shipment_employees":
                candidates = facts.build_bridge_rows(
                    source["delivery_events"], source["employees"], self
                )
                return candidates.accepted()
        raise KeyError(name)

    def _invoice_facts(self, invoices: DataFrame) -> DataFrame:
        valid_df = facts.build_invoice_facts(invoices, self, self._as_of).accepted()
        return valid_df.selectExpr(
            "invoice_id AS invoice_fact_id", *FACT_INVOICES.columns[1:]
        )

    def _clients(self) -> DataFrame:
        """Build `dim_client`.

        Geography is derived from client cities, so only clients with a null city need a lookup.
        """
        clients = self._source["client_accounts"]
        fallback_countries_df = (
            dimensions.places(self._source)
            .filter(f"city = '{FALLBACK_CITY}'")
            .select("country")
        )
        # Collect once here so the lookup is not recomputed each time a report scans the clients.
        countries = [
            country
            for (country,) in fallback_countries_df.take(_MAX_LISTED_COUNTRIES + 1)
        ]
        if len(countries) <= _MAX_LISTED_COUNTRIES:
            clients = clients.withColumn(
                "has_fallback", F.col("country").isin(countries)
            )
        else:
            clients = add_exists_flag(
                clients, "country", fallback_countries_df, "has_fallback"
            )
        valid_df = clients.filter("city IS NOT NULL OR has_fallback")
        keyed_df = valid_df.withColumn("city", dimensions.client_city()).selectExpr(
            "*", "client_id AS client_key", _geography_key_expr("city", "country")
        )
        return dimensions.as_initial_version(keyed_df, F.to_date("created_at"))


def _geography_key_expr(city: str, country: str, prefix: str = "") -> str:
    return f"struct({city} AS city, {country} AS country) AS {prefix}geography_key"
