"""Segment clients by shipment recency, shipment frequency and invoiced amount (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.concurrency import map_concurrently
from freightmart.functions.arithmetic import to_money
from freightmart.sources.scratch import write_scratch
from freightmart.sources.tables import Tables

_MEASURES = ("shipments", "idle_days", "invoiced")


def segment_clients(
    tables: Tables, as_of: date, n_segments: int = 5, n_restarts: int = 3
) -> DataFrame:
    """Return the RFM metrics and `segment` of every client that has shipments.

    Segments are k-means clusters of the log-transformed, standardized metrics, taken from the
    lowest-cost restart. They are numbered from 0 in ascending order of centroid invoiced amount.
    """
    activity = write_scratch(compute_client_activity(tables, as_of))
    if activity.rows < 2:
        return activity.read().withColumn("segment", F.lit(0))
    log_df = activity.read().withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, _MEASURES)))
    )
    scaled_df = (
        StandardScaler(withMean=True, inputCol="logs", outputCol="features")
        .fit(log_df)
        .transform(log_df)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(scaled_df)

    models = map_concurrently(scaled_df.sparkSession, fit_kmeans, range(n_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    sort_keys = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_by_cluster = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    return best_model.transform(scaled_df).select(
        "client_id",
        *_MEASURES,
        F.get(segment_by_cluster, "prediction").alias("segment"),
    )


def compute_client_activity(tables: Tables, as_of: date) -> DataFrame:
    """Return shipment count, days since last shipment and total invoiced per client with shipments."""
    shipment_stats = (
        tables["shipments"]
        .groupBy("client_id")
        .agg(
            F.count("*").alias("shipments"),
            F.expr(
                f"greatest(datediff(DATE'{as_of}', max(scheduled_date)), 0) AS idle_days"
            ),
        )
    )
    invoice_totals = (
        tables["invoices"].groupBy("client_id").agg(F.sum("amount").alias("billed"))
    )
    return (
        shipment_stats.join(tables["client_accounts"].select("client_id"), "client_id")
        .join(invoice_totals, "client_id", "left")
        .select(
            *shipment_stats.columns,
            to_money(F.expr("greatest(billed, 0)")).alias("invoiced"),
        )
    )
