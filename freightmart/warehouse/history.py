"""SCD Type 2 client history and point-in-time (as-of) joins against it.

Changes are first aggregated to one per client and day. Every window partition here therefore
holds at most a row or two per calendar day, even for heavily skewed clients.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightmart.model.business import CHANGE_ORDER, CLIENT_DETAIL_COLUMNS
from freightmart.operators.joins import join_skewed
from freightmart.operators.selection import get_latest_per_key
from freightmart.warehouse.dimensions import client_city
from freightmart.warehouse.star import StarSchema

HISTORY_COLUMNS = (
    "client_id",
    "scd_version",
    *CLIENT_DETAIL_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
)


def get_client_versions(star: StarSchema) -> DataFrame:
    """Return the versions in `dim_client`, with the geography key resolved to city and country."""
    return star.with_place(star["dim_client"]).select(*HISTORY_COLUMNS)


def client_updates(change_feed: DataFrame) -> DataFrame:
    """Return the change feed's client updates, dropping those with a null ID or required field."""
    return (
        change_feed.filter("change_kind = 'client_update'")
        .select("client_id", *CHANGE_ORDER, *CLIENT_DETAIL_COLUMNS)
        .dropna(subset=["client_id", "company_name", "email", "country"])
    )


def get_latest_snapshot(updates: DataFrame) -> DataFrame:
    """Return each client's attributes from its latest update."""
    return get_latest_per_key(
        updates, ["client_id"], CHANGE_ORDER, CLIENT_DETAIL_COLUMNS
    )


def replay_history(initial_versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Rebuild all versions of the clients in `initial_versions` from unordered updates.

    The last update of a day creates a version if it is dated after the initial version and differs
    from the previous version. `valid_to` is exclusive, and null for the current version.
    """
    details = F.struct(*CLIENT_DETAIL_COLUMNS).alias("details")
    dated_updates = updates.withColumns(
        {"valid_from": F.to_date("changed_at"), "city": client_city()}
    )
    daily_updates = get_latest_per_key(
        dated_updates, ["client_id", "valid_from"], CHANGE_ORDER, CLIENT_DETAIL_COLUMNS
    )
    snapshots = initial_versions.select(
        "client_id", "valid_from", details, F.lit(True).alias("is_first")
    )
    snapshots = snapshots.union(
        daily_updates.select("client_id", "valid_from", details, F.lit(False))
    )

    # An update on the same day as the initial version sorts before it, so it is dropped along
    # with earlier updates.
    window = Window.partitionBy("client_id").orderBy("valid_from", "is_first")
    versions = (
        snapshots.withColumn("has_started", F.max("is_first").over(window))
        .withColumn("before", F.lag("details").over(window))
        .filter("is_first OR (has_started AND NOT details <=> before)")
    )
    next_valid_from = F.lead("valid_from").over(window)
    return versions.select(
        "client_id",
        F.row_number().over(window).alias("scd_version"),
        "details.*",
        "valid_from",
        next_valid_from.alias("valid_to"),
        next_valid_from.isNull().alias("is_current"),
    )


def join_version_as_of(
    df: DataFrame, history: DataFrame, date_col: str, *columns: str
) -> DataFrame:
    """Add `scd_version` and `columns` from the client version valid on each row's `date_col`.

    Version 1 also covers all earlier dates. The columns are null for a client without history.
    """
    versions_by_date = _as_of_join(
        df.select("client_id", date_col).distinct(), history, date_col, *columns
    )
    joined_df = join_skewed(df, versions_by_date, ["client_id", date_col])
    return joined_df.select(*df.columns, "scd_version", *columns)


def compute_shipping_frequency(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Count shipments per client version and quarter, with the change from the client's prior row."""
    daily_counts = shipments.groupBy("client_id", "scheduled_date").count()
    quarterly_counts = (
        _as_of_join(daily_counts, history, "scheduled_date")
        .filter("scd_version IS NOT NULL")
        .groupBy(
            "client_id",
            "scd_version",
            F.trunc("scheduled_date", "quarter").alias("quarter_start"),
        )
        .agg(F.sum("count").alias("shipments"))
    )
    window = Window.partitionBy("client_id").orderBy("quarter_start", "scd_version")
    return quarterly_counts.withColumn(
        "shipments_change", F.col("shipments") - F.lag("shipments").over(window)
    )


def _as_of_join(
    daily_df: DataFrame, history: DataFrame, date_col: str, *columns: str
) -> DataFrame:
    """As-of join `history` to rows that are unique by client and date.

    Unions both inputs and forward-fills the version in date order. A range join would instead
    compare every date of a client with every one of its versions.
    """
    version_starts = history.select(
        "client_id",
        F.expr(f"IF(scd_version = 1, NULL, valid_from) AS {date_col}"),
        F.struct("scd_version", *columns).alias("_starts"),
    )
    window = (
        Window.partitionBy("client_id")
        .orderBy(F.asc_nulls_first(date_col), F.asc_nulls_last("_starts.scd_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_df.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("_valid", F.last("_starts", ignorenulls=True).over(window))
        .filter("_starts IS NULL")
        .select(*daily_df.columns, "_valid.*")
    )
