"""Client history jobs that replay the change feed at `source`."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.model.business import DEFAULT_AS_OF
from freightmart.sources.tables import Tables, open_tables, open_target
from freightmart.warehouse import history
from freightmart.warehouse.virtual import VirtualStarSchema


def client_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and store the full SCD Type 2 history of every client from the change feed."""
    store = open_target(spark, target)
    store.replace("client_history", _replay_client_history(open_tables(spark, source)))
    store.publish()
    return store["client_history"]


def client_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each shipment with its client's name and location as of the scheduled date."""
    tables = open_tables(spark, source)
    shipments = tables["shipments"].select("shipment_id", "client_id", "scheduled_date")
    client_cols = ("company_name", "city", "country")
    return history.join_version_as_of(
        shipments, _replay_client_history(tables), "scheduled_date", *client_cols
    )


def client_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Report how each client's shipment count changed across quarters and SCD versions."""
    tables = open_tables(spark, source)
    return history.compute_shipping_frequency(
        tables["shipments"], _replay_client_history(tables)
    )


def _replay_client_history(tables: Tables) -> DataFrame:
    initial_versions = history.get_client_versions(
        VirtualStarSchema(tables, DEFAULT_AS_OF)
    )
    return history.replay_history(
        initial_versions, history.client_updates(tables["change_feed"])
    )
