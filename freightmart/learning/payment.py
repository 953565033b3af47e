"""Score invoices by the risk that they are not paid by their due date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.learning.linear import fit_logistic
from freightmart.model.business import HOME_CURRENCY
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize

# Prior strength: at this many invoices, a client's late rate and the global rate have equal weight.
_PRIOR_INVOICES = 4

_FEATURES = (
    "client_odds",
    "log1p(abs(amount))",
    "amount <= 0",
    "log1p(greatest(datediff(due_at, issued_at), 0))",
    f"currency != '{HOME_CURRENCY}'",
)


def predict_late_payment(invoices: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Return `risk` and the outcome for invoices issued from `cutoff` on and due before `as_of`.

    A logistic regression is trained on invoices issued and due before `cutoff`, using the amount,
    currency, payment term and the client's payment history on those invoices.
    """
    has_outcome = (
        "status IN ('unpaid', 'overdue') OR (status = 'paid' AND paid_at IS NOT NULL)"
    )
    labeled_df = invoices.filter(
        f"due_at < DATE'{as_of}' AND ({has_outcome})"
    ).selectExpr(
        "invoice_id",
        "client_id",
        "amount",
        "currency",
        "issued_at",
        "due_at",
        "paid_at IS NULL OR paid_at > due_at AS paid_late",
    )
    history_df = labeled_df.filter(
        f"issued_at < DATE'{cutoff}' AND due_at < DATE'{cutoff}'"
    )
    holdout_df = labeled_df.filter(f"issued_at >= DATE'{cutoff}'")

    client_stats = materialize(
        history_df.groupBy("client_id").agg(
            F.count("*").alias("seen"), F.count_if("paid_late").alias("late")
        )
    )
    n_total, n_late = client_stats.agg(
        F.zeroifnull(F.sum("seen")), F.zeroifnull(F.sum("late"))
    ).first()
    global_rate = (n_late + 1) / (n_total + 2)
    if n_late in (0, n_total):
        return holdout_df.select(
            "invoice_id", "paid_late", F.lit(global_rate).alias("risk")
        )

    # Leave-one-out encoding: exclude each invoice from its client's stats to avoid target leakage.
    loo_log_odds = _smoothed_log_odds(
        F.expr("late - int(paid_late)"), F.expr("seen - 1"), global_rate
    )
    train_df = materialize(
        join_skewed(history_df, client_stats, "client_id").withColumn(
            "client_odds", loo_log_odds
        )
    )
    risk = fit_logistic(train_df, _FEATURES, "paid_late")

    log_odds = _smoothed_log_odds(
        F.zeroifnull("late"), F.zeroifnull("seen"), global_rate
    )
    scoring_df = join_skewed(holdout_df, client_stats, "client_id").withColumn(
        "client_odds", log_odds
    )
    return scoring_df.select("invoice_id", "paid_late", risk.alias("risk"))


def _smoothed_log_odds(n_late: Column, n_total: Column, global_rate: float) -> Column:
    """Return the log odds of late payment, shrunk toward the global rate for small samples."""
    rate = (n_late + _PRIOR_INVOICES * global_rate) / (n_total + _PRIOR_INVOICES)
    return F.log(rate / (1 - rate))
