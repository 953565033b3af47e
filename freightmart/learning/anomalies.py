"""Point the billing staff to invoices whose amounts do not fit their circumstances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.concurrency import map_concurrently
from freightmart.operations.cargo import compute_shipment_totals
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize
from freightmart.sources.tables import Tables

REVIEW_THRESHOLD = 3.5
# What is usual one level up counts as so many peers. Few peers thus say little on their own, and
# peers that happen to be nearly alike do not make every difference look huge.
_PRIOR_PEERS = 2
# The variance that is presumed of a currency before any of its invoices is seen.
_PRIOR_VARIANCE = 0.5

# For each comparison, who in the currency the peers are, and the logarithm that is compared.
_COMPARISONS = {
    "client": (("client_id",), "ln(amount)"),
    "route": (("route_id",), "ln(amount) - ln(total_weight_kg)"),
    "cargo": ((), "ln(amount) - ln(total_value)"),
}


def score_invoice_anomalies(
    tables: Tables, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Every invoice with a `score`, the `reason` for it, and whether it `needs_review`.

    An invoice is compared with others of its currency in three ways: its amount with those of
    its client, its price per kilogram with those of its route, and its share of the declared
    value with all. `client_z`, `route_z` and `cargo_z` give the differences in standard
    deviations of the logarithm. The mean and variance of a client or route are shrunk towards the
    currency's, so a difference is null only if the currency has nothing to compare with. The score
    is the largest in size. An amount that is not positive has no logarithm and always needs review.
    """
    invoices = materialize(_with_measures(tables))
    # Written down first, the small peer tables are known to be small and cost no shuffle.
    groups = [("currency", *peers) for peers, _ in _COMPARISONS.values()]
    sums = map_concurrently(
        invoices.sparkSession,
        lambda by: materialize(_aggregate_peer_stats(invoices, by)),
        groups,
    )
    scored = invoices
    for keys, moments in zip(groups, sums):
        scored = join_skewed(scored, moments, keys)
    scored = scored.withColumns(
        {f"{name}_z": _peer_deviation(name) for name in _COMPARISONS}
    )

    sizes = {name: f"abs({name}_z)" for name in _COMPARISONS}
    strongest = " ".join(
        f"WHEN {size} = score THEN '{name}'" for name, size in sizes.items()
    )
    score = F.expr(f"greatest({', '.join(sizes.values())}, 0D)")
    return scored.withColumn("score", score).selectExpr(
        "invoice_id",
        "shipment_id",
        "client_id",
        "route_id",
        "route_name",
        "amount",
        "currency",
        *(f"{name}_z" for name in _COMPARISONS),
        "score",
        f"CASE WHEN amount <= 0 THEN 'not_positive' {strongest} ELSE 'no_peers' END AS reason",
        f"amount <= 0 OR score >= {threshold} AS needs_review",
    )


def _with_measures(tables: Tables) -> DataFrame:
    shipments = tables["shipments"].select("shipment_id", "route_id", "total_weight_kg")
    values = compute_shipment_totals(tables["shipment_items"]).select(
        "shipment_id", "total_value"
    )
    cargo = shipments.join(values, "shipment_id", "left")
    routes = tables["routes"].select("route_id", "name")
    invoices = join_skewed(tables["invoices"], cargo, "shipment_id")
    return join_skewed(invoices, routes, "route_id").selectExpr(
        "invoice_id",
        "shipment_id",
        "client_id",
        "route_id",
        "name AS route_name",
        "amount",
        "currency",
        *(f"{measure} AS {name}" for name, (_, measure) in _COMPARISONS.items()),
    )


def _aggregate_peer_stats(invoices: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """For every group of peers, the count, sum and sum of squares of each measure."""
    return invoices.groupBy(*keys).agg(
        *(
            F.expr(
                f"array(count({name}), sum({name}), sum({name} * {name})) AS {name}_{keys[-1]}"
            )
            for name, (peers, _) in _COMPARISONS.items()
            if keys[-1] in ("currency", *peers)
        )
    )


def _peer_deviation(measure: str) -> Column:
    """How far `measure` is from that of the peers, the invoice itself not among them."""
    own = F.col(measure)

    def of_others(key: str) -> list[Column]:
        return [
            F.zeroifnull(F.col(f"{measure}_{key}")[power] - own**power)
            for power in range(3)
        ]

    count, total, squares = of_others("currency")
    mean = F.try_divide(total, count)
    scatter = squares - total * mean
    variance = (scatter + _PRIOR_PEERS * _PRIOR_VARIANCE) / (count - 1 + _PRIOR_PEERS)
    for key in _COMPARISONS[measure][0]:
        count, total, squares = of_others(key)
        squares += _PRIOR_PEERS * (variance + mean * mean)
        mean = (total + _PRIOR_PEERS * mean) / (count + _PRIOR_PEERS)
        variance = squares / (count + _PRIOR_PEERS) - mean * mean
    return (own - mean) / F.sqrt(variance)
