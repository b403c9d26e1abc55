"""A churn prediction model, as a richer alternative to the customer mart's fixed recency thresholds."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import aggregate_by, union_all, with_sql
from tillhouse.plans import Tables
from tillhouse.plans.customers import CUSTOMER_KEY_COLUMNS, get_customer_purchases
from tillhouse.session import materialize, run_concurrently

FEATURES = (
    "LOG1P(recency_days)",
    "LOG1P(frequency)",
    "LOG1P(recent_frequency)",
    "LOG1P(lifetime_days)",
    # Expected number of purchases since the last one, at the customer's historical purchase rate.
    "LOG1P(recency_days * frequency / (lifetime_days + 30))",
)


def build_labelled_history(
    tables: Tables, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Compute customer features ``horizon_days`` before ``as_of``; ``churned`` means no purchase in that horizon."""
    cutoff = f"DATE '{as_of - timedelta(horizon_days)}'"
    invoices = aggregate_by(
        get_customer_purchases(tables),
        [*CUSTOMER_KEY_COLUMNS, "invoice_number"],
        first_day=f"MIN(IF(sale_date < {cutoff}, sale_date, NULL))",
        last_day=f"MAX(IF(sale_date < {cutoff}, sale_date, NULL))",
        spent=f"SUM(IF(sale_date < {cutoff}, net, NULL))",
        came_back=f"ANY(sale_date BETWEEN {cutoff} AND DATE '{as_of}')",
    )
    customers = aggregate_by(
        invoices,
        CUSTOMER_KEY_COLUMNS,
        recency_days=f"DATEDIFF({cutoff}, MAX(last_day))",
        frequency="COUNT(last_day)",
        monetary="SUM(spent)",
        churned="NOT ANY(came_back)",
        recent_frequency=f"COUNT_IF(last_day >= {cutoff} - {horizon_days})",
        lifetime_days=f"DATEDIFF({cutoff}, MIN(first_day))",
    )
    return customers.filter("frequency > 0")


def with_churn_probability(history: DataFrame, num_folds: int = 3) -> DataFrame:
    """Add out-of-fold logistic regression predictions, so that no customer's label leaks into their own score."""
    df = materialize(
        with_sql(
            history,
            fold=f"PMOD(XXHASH64({', '.join(CUSTOMER_KEY_COLUMNS)}), {num_folds})",
        )
    )
    counts = df.groupBy("fold", "churned").count().collect()
    features_df = df.withColumn(
        "features", array_to_vector(F.expr(f"ARRAY({', '.join(FEATURES)})"))
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = features_df.filter(f"fold = {fold}")
        n_retained, n_churned = (
            sum(n for k, label, n in counts if k != fold and label == y)
            for y in (False, True)
        )
        if not (n_retained and n_churned):
            return held_out.withColumn(
                "churn_probability",
                F.lit((n_churned + 1) / (n_retained + n_churned + 2)),
            )
        estimator = LogisticRegression(
            family="binomial", regParam=0.1 / (n_retained + n_churned), tol=1e-4
        )
        model = estimator.fit(
            with_sql(features_df.filter(f"fold <> {fold}"), label="DOUBLE(churned)")
        )
        return model.transform(held_out).withColumn(
            "churn_probability", vector_to_array(F.col("probability"))[1]
        )

    scored_folds = run_concurrently(
        history.sparkSession, [partial(score_fold, fold) for fold in range(num_folds)]
    )
    return union_all(
        [
            fold_df.select(*history.columns, "churn_probability")
            for fold_df in scored_folds
        ]
    )


def evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the ``model`` and a ``recency``-only baseline, with ties counting half.

    Probabilities are rounded to four decimals and recency is in days, so the window runs over thousands of distinct
    scores rather than over every customer.
    """
    scores = predictions.selectExpr(
        "churned",
        "STACK(2, 'model', ROUND(churn_probability, 4), 'recency', DOUBLE(recency_days)) AS (scorer, score)",
    )
    score_counts = aggregate_by(
        scores,
        ["scorer", "score"],
        gone="COUNT_IF(churned)",
        stayed="COUNT_IF(NOT churned)",
    )
    return aggregate_by(
        with_sql(
            score_counts,
            outranked="SUM(stayed) OVER (PARTITION BY scorer ORDER BY score) - stayed / 2",
        ),
        ["scorer"],
        customers="SUM(gone + stayed)",
        churned_share="SUM(gone) / SUM(gone + stayed)",
        mean_score="SUM(score * (gone + stayed)) / SUM(gone + stayed)",
        area_under_roc="TRY_DIVIDE(SUM(gone * outranked), DOUBLE(SUM(gone)) * SUM(stayed))",
    )
