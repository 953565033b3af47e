"""Warehouse reports on clients. Each fact table is aggregated per client before any join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.functions.arithmetic import to_money, percentage, ratio, total
from freightmart.operators.selection import get_top_n
from freightmart.sources.scratch import materialize
from freightmart.warehouse.lookups import INVOICE_STATUS
from freightmart.warehouse.star import StarSchema


def client_value(
    star: StarSchema, limit: int = 20, corrected: bool = False
) -> DataFrame:
    """Return the top clients by invoiced amount, with their shipment and payment metrics.

    The legacy report joins each of a client's shipments to each of its invoices. This fan-out
    inflates cargo value, the invoiced total and the invoice counts, and can change which clients
    are listed. Those figures are reproduced by multiplication unless `corrected` is set. The
    corrected report also includes facts linked to a client's earlier versions.
    """
    is_paid, is_overdue = (
        star.lookups.has_status(INVOICE_STATUS, s) for s in ("paid", "overdue")
    )
    shipment_stats = _aggregate_shipments(star)
    invoice_stats = _aggregate_by_version(
        star["fact_invoices"],
        invoices=F.count("*"),
        invoiced=F.sum("amount"),
        paid=F.count_if(is_paid),
        overdue=F.count_if(is_overdue),
        days=F.sum("days_to_pay"),
        measured=F.count("days_to_pay"),
    )
    if corrected:
        join_key = "client_id"
        shipment_stats = _aggregate_by_client(star, shipment_stats)
        invoice_stats = _aggregate_by_client(star, invoice_stats)
        invoice_fanout = shipment_fanout = F.lit(1)
    else:
        join_key = "client_key"
        invoice_fanout = F.expr("greatest(invoices, 1)")
        shipment_fanout = F.expr("greatest(shipments, 1)")

    sort_order = (F.desc_nulls_last("total_invoiced_kzt"), "client_id")
    top_clients = (
        _get_current_clients(star)
        .join(shipment_stats, join_key, "left")
        .join(invoice_stats, join_key, "left")
        .withColumn("total_invoiced_kzt", to_money(F.col("invoiced") * shipment_fanout))
        .orderBy(*sort_order)
        .limit(limit)
    )
    report = star.with_place(top_clients).select(
        "client_id",
        "company_name",
        "city",
        "country",
        F.zeroifnull("shipments").alias("total_shipments"),
        to_money(F.col("cargo") * invoice_fanout).alias("total_cargo_value_kzt"),
        "total_invoiced_kzt",
        (F.zeroifnull("invoices") * shipment_fanout).alias("invoices_total"),
        (F.zeroifnull("paid") * shipment_fanout).alias("invoices_paid"),
        (F.zeroifnull("overdue") * shipment_fanout).alias("invoices_overdue"),
        percentage(F.col("paid"), F.col("invoices")).alias("payment_rate_pct"),
        ratio(F.col("days"), F.col("measured"), places=1).alias("avg_days_to_pay"),
    )
    return report.orderBy(*sort_order)


def top_clients_by_cargo(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return two rankings of the top clients: by shipment count and by declared value."""
    declared_value = to_money(F.col("cargo")).alias("declared_value")
    clients = materialize(
        _get_current_clients(star)
        .join(_aggregate_by_client(star, _aggregate_shipments(star)), "client_id")
        .select("client_id", "company_name", "shipments", declared_value)
    )

    def rank_by(measure: str) -> DataFrame:
        top_clients = get_top_n(clients, limit, F.desc_nulls_last(measure), "client_id")
        return top_clients.select(F.lit(measure).alias("ranked_by"), "*")

    return rank_by("shipments").union(rank_by("declared_value"))


def overdue_clients(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the clients with the most invoices whose stored status is overdue."""
    overdue_df = star["fact_invoices"].filter(
        star.lookups.has_status(INVOICE_STATUS, "overdue")
    )
    overdue_stats = _aggregate_by_version(
        overdue_df, overdue_invoices=F.count("*"), overdue_amount=total("amount")
    )
    clients = (
        _get_current_clients(star)
        .select("client_id", "company_name")
        .join(_aggregate_by_client(star, overdue_stats), "client_id")
    )
    return get_top_n(clients, limit, F.desc("overdue_invoices"), "client_id")


def geography_rollup(star: StarSchema) -> DataFrame:
    """Roll up clients, shipments, invoices and revenue by client city, country and grand total.

    Facts are attributed to the client's location at load time. Clients are counted at their
    current location.
    """
    shipment_stats = _aggregate_shipments(star)
    invoice_stats = _aggregate_by_version(
        star["fact_invoices"], invoices=F.count("*"), revenue=F.sum("amount")
    )
    geography_stats = (
        star["dim_client"]
        .join(shipment_stats, "client_key", "left")
        .join(invoice_stats, "client_key", "left")
        .groupBy("geography_key")
        .agg(
            F.count_if("is_current").alias("clients"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("shipments", "invoices", "revenue")
            ),
        )
    )
    count_columns = ("clients", "shipments", "invoices")
    # A placeholder row with no location ensures a grand total even when there are no clients.
    placeholder_df = geography_stats.sparkSession.sql("SELECT 0L AS clients")
    return (
        star.with_place(geography_stats)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("country", "city")
        .agg(
            F.expr("decode(grouping_id(), 0, 'city', 1, 'country', 'total') AS level"),
            *(F.zeroifnull(F.sum(column)).alias(column) for column in count_columns),
            total("revenue").alias("revenue"),
        )
        .filter("level = 'total' OR country IS NOT NULL")
        .select("level", "country", "city", *count_columns, "revenue")
    )


def _get_current_clients(star: StarSchema) -> DataFrame:
    return star["dim_client"].filter("is_current")


def _aggregate_shipments(star: StarSchema) -> DataFrame:
    facts = star["fact_shipments"]
    return _aggregate_by_version(
        facts, shipments=F.count("*"), cargo=F.sum("declared_value_total")
    )


def _aggregate_by_version(facts: DataFrame, **measures: Column) -> DataFrame:
    return facts.groupBy("client_key").agg(
        *(agg_expr.alias(name) for name, agg_expr in measures.items())
    )


def _aggregate_by_client(star: StarSchema, version_stats: DataFrame) -> DataFrame:
    """Sum the measures across all SCD2 versions of each client."""
    sums = (F.sum(measure).alias(measure) for measure in version_stats.columns[1:])
    return star.with_client_id(version_stats).groupBy("client_id").agg(*sums)
