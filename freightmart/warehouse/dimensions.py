"""Dimension tables built from the operational source tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.model.business import FALLBACK_CITY, HOME_COUNTRY
from freightmart.model.dimensional import MAX_FULL_NAME_LENGTH
from freightmart.operators.joins import join_skewed, union_all
from freightmart.sources.tables import Tables
from freightmart.warehouse.lookups import EMPLOYEE_ROLE, VEHICLE_TYPE, Lookups
from freightmart.warehouse.rejects import (
    NO_MATCH,
    RULE_FAILED,
    TEXT_TOO_LONG,
    Candidates,
    Check,
    RejectRules,
)

_GEOGRAPHY_NOT_FOUND_MESSAGE = "Geography not found: city={city}, country={country}"

CLIENT_RULES = RejectRules(
    source_table="public.clients",
    source_id="{client_id}",
    detail=("client_id", "company_name", "city"),
    checks=(Check("geography_key IS NULL", RULE_FAILED, _GEOGRAPHY_NOT_FOUND_MESSAGE),),
)

WAREHOUSE_RULES = RejectRules(
    source_table="public.warehouses",
    source_id="{warehouse_id}",
    detail=("warehouse_id", "city"),
    checks=(Check("geography_key IS NULL", NO_MATCH, _GEOGRAPHY_NOT_FOUND_MESSAGE),),
)

VEHICLE_RULES = RejectRules(
    source_table="public.vehicles",
    source_id="{vehicle_id}",
    detail=("vehicle_id", "type", "plate_number"),
    checks=(
        Check(
            "vehicle_type_key IS NULL", RULE_FAILED, 'Unknown vehicle type: "{type}"'
        ),
    ),
)

EMPLOYEE_RULES = RejectRules(
    source_table="public.employees",
    source_id="{employee_id}",
    detail=("employee_id", "role"),
    checks=(
        Check("role_key IS NULL", RULE_FAILED, 'Unknown employee role: "{role}"'),
        Check(
            f"length(full_name) > {MAX_FULL_NAME_LENGTH}",
            TEXT_TOO_LONG,
            f"The full name has more than {MAX_FULL_NAME_LENGTH} characters",
        ),
    ),
)

ROUTE_RULES = RejectRules(
    source_table="public.routes",
    source_id="{route_id}",
    detail=("route_id", "origin_city", "dest_city"),
    checks=(
        Check("origin_geography_key IS NULL", NO_MATCH, "Unknown origin {origin_city}"),
        Check(
            "dest_geography_key IS NULL", NO_MATCH, "Unknown destination {dest_city}"
        ),
    ),
)


def places(source: Tables) -> DataFrame:
    """Return the distinct (city, country) pairs of clients, warehouses and route endpoints."""
    route_endpoints = source["routes"].selectExpr(
        "explode(array(origin_city, dest_city)) AS city", f"'{HOME_COUNTRY}' AS country"
    )
    return get_distinct_locations(
        source["client_accounts"], source["warehouses"], route_endpoints
    )


def get_distinct_locations(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null (`city`, `country`) pairs, using exact string comparison."""
    locations = union_all(df.select("city", "country") for df in dfs)
    return locations.filter("city IS NOT NULL AND country IS NOT NULL").distinct()


def with_uppercase_cities(geography: DataFrame) -> DataFrame:
    """Uppercase city names for display, without deduplicating locations that become equal."""
    # The UNICODE collation makes the result independent of the executor's JVM locale.
    upper_city_expr = "collate(upper(collate(city, 'UNICODE')), 'UTF8_BINARY') AS city"
    return geography.selectExpr(
        "geography_key", "city AS source_city", upper_city_expr, "country"
    )


def client_city() -> Column:
    """Return the client's city, defaulting to `FALLBACK_CITY` when it is null."""
    return F.coalesce("city", F.lit(FALLBACK_CITY))


def build_initial_client_versions(
    clients: DataFrame, geography: DataFrame, since: Column
) -> Candidates:
    """Build SCD version 1 of each client, valid from `since`."""
    keyed_df = _add_geography_key(
        clients, geography, client_city(), F.col("country"), "geography_key"
    )
    return Candidates(as_initial_version(keyed_df, since), CLIENT_RULES)


def as_initial_version(clients: DataFrame, since: Column) -> DataFrame:
    return clients.withColumn("valid_from", since).selectExpr(
        "*", "date(NULL) AS valid_to", "true AS is_current", "1 AS scd_version"
    )


def build_changed_client_versions(
    incoming: Candidates, dim_client: DataFrame, effective_date: date
) -> Candidates:
    """Build the SCD Type 2 rows to insert: new clients and the next version of changed ones."""
    attributes = F.struct(
        "company_name", "contact_name", "email", "phone", "geography_key"
    )
    current_df = dim_client.filter("is_current").select(
        "client_id",
        attributes.alias("stored"),
        F.col("scd_version").alias("stored_version"),
    )
    has_changed = ~attributes.eqNullSafe(F.col("stored"))
    changed_df = incoming.rows.join(current_df, "client_id", "left").filter(has_changed)
    versions = changed_df.withColumns(
        {
            "valid_from": F.expr(
                f"IF(stored IS NULL, valid_from, DATE'{effective_date}')"
            ),
            "scd_version": F.zeroifnull("stored_version") + 1,
        }
    )
    return Candidates(versions, incoming.rules)


def close_client_versions(dim_client: DataFrame, added: DataFrame) -> DataFrame:
    """Return `dim_client` with versions superseded by `added` closed at the new `valid_from`."""
    new_versions = added.select("client_id", F.col("valid_from").alias("next_from"))
    updated_df = dim_client.join(new_versions, "client_id", "left").withColumns(
        {
            "valid_to": F.expr("IF(is_current, next_from, valid_to)"),
            "is_current": F.expr("is_current AND next_from IS NULL"),
        }
    )
    return updated_df.select(*dim_client.columns)


def build_warehouse_rows(warehouses: DataFrame, geography: DataFrame) -> Candidates:
    """Build `dim_warehouse` rows keyed by source ID, including closed warehouses."""
    keyed_df = _add_geography_key(
        warehouses, geography, F.col("city"), F.col("country"), "geography_key"
    )
    return Candidates(
        keyed_df.selectExpr("*", "warehouse_id AS warehouse_key"), WAREHOUSE_RULES
    )


def build_route_rows(routes: DataFrame, geography: DataFrame) -> Candidates:
    """Build `dim_route` rows keyed by source ID, looking up both endpoints in the home country."""
    for endpoint in ("origin", "dest"):
        city = F.col(f"{endpoint}_city")
        country = F.lit(HOME_COUNTRY)
        routes = _add_geography_key(
            routes, geography, city, country, f"{endpoint}_geography_key"
        )
    return Candidates(routes.selectExpr("*", "route_id AS route_key"), ROUTE_RULES)


def build_vehicle_rows(vehicles: DataFrame, lookups: Lookups) -> Candidates:
    """Build `dim_vehicle` rows keyed by source ID, including unavailable vehicles."""
    keyed_df = vehicles.withColumn("vehicle_type_key", lookups.key_of(VEHICLE_TYPE))
    df = keyed_df.selectExpr(
        "*", "vehicle_id AS vehicle_key", "year AS manufacture_year"
    )
    return Candidates(df, VEHICLE_RULES)


def build_employee_rows(employees: DataFrame, lookups: Lookups) -> Candidates:
    """Build `dim_employee` rows keyed by source ID, including inactive employees."""
    df = employees.withColumn("role_key", lookups.key_of(EMPLOYEE_ROLE)).selectExpr(
        "*",
        "employee_id AS employee_key",
        "concat(first_name, ' ', last_name) AS full_name",
        "hired_at AS hired_date",
    )
    return Candidates(df, EMPLOYEE_RULES)


def _add_geography_key(
    df: DataFrame, geography: DataFrame, city: Column, country: Column, key_col: str
) -> DataFrame:
    """Add the geography key as `key_col`, or null if the location has no match."""
    lookup_df = geography.selectExpr(
        f"geography_key AS {key_col}", "city AS _city", "country AS _country"
    )
    keyed_df = df.withColumns({"_city": city, "_country": country})
    return join_skewed(keyed_df, lookup_df, ["_city", "_country"]).drop(
        "_city", "_country"
    )
