"""Job entry points for network analysis of the operational tables at `source`."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.network import accounts, routes
from freightmart.sources.tables import open_tables


def shortest_routes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shortest path and direct route distance between all connected cities."""
    return routes.compute_shortest_routes(open_tables(spark, source)["routes"])


def hub_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank warehouses by PageRank on the shipment graph."""
    tables = open_tables(spark, source)
    return routes.rank_hubs(tables["shipments"], tables["warehouses"])


def duplicate_client_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the client accounts that share an email or a phone number."""
    return accounts.find_duplicate_client_groups(
        open_tables(spark, source)["client_accounts"]
    )
