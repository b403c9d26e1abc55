"""Customer recency, frequency and monetary value (RFM) scoring and segmentation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.money import cast_amount, ratio, sum_if
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.rows import lookup, aggregate_by, with_sql
from tillhouse.plans import Tables
from tillhouse.plans.dimensions import CUSTOMER
from tillhouse.session import materialize

CUSTOMER_KEY_COLUMNS = ["tenant_id", "customer_code"]
RFM_MEASURES = ("recency_days", "frequency", "monetary")
BAND_PERCENTILES = (20, 40, 60, 80)

# Segments in order of precedence: name, condition, and the description shown to tenants.
SEGMENTS = (
    (
        "Champions",
        "LEAST(recency_score, frequency_score, monetary_score) >= 4",
        "Top two bands on all three measures.",
    ),
    (
        "Loyal Customers",
        "recency_score >= 3 AND frequency_score >= 3",
        "Middle band or better in recency and visits.",
    ),
    (
        "Potential Loyalists",
        "recency_score >= 3",
        "Seen lately, but with few visits so far.",
    ),
    (
        "At Risk",
        "recency_score = 2 AND frequency_score >= 3",
        "A regular whose last visit is getting old.",
    ),
    (
        "Can't Lose Them",
        "frequency_score >= 3",
        "A former regular in the oldest band of recency.",
    ),
    ("Lost Customers", "TRUE", "Few visits, and none lately."),
)

# Churn risk in percent, keyed by the threshold that the days since the last purchase must exceed.
CHURN_RISK_AFTER_DAYS = {180: 90, 90: 70, 60: 50, 30: 30, 14: 15}


def get_customer_purchases(tables: Tables) -> DataFrame:
    """Return the sales lines of known customers, excluding returns."""
    return tables["fact_sales"].filter("customer_code IS NOT NULL AND NOT is_return")


def purchase_history(tables: Tables, as_of: date) -> DataFrame:
    """Compute RFM measures for every current customer. Dates default to ``as_of`` for those with no purchases."""
    recent_revenue = {
        f"revenue_{days}_days": sum_if(
            f"sale_date >= DATE '{as_of - timedelta(days)}'", "net"
        )
        for days in (90, 30)
    }
    purchases = aggregate_by(
        get_customer_purchases(tables),
        CUSTOMER_KEY_COLUMNS,
        first_date="MIN(sale_date)",
        last_date="MAX(sale_date)",
        invoices="COUNT(DISTINCT invoice_number)",
        spent="SUM(net)",
        **recent_revenue,
    )
    customers = (
        CUSTOMER.current(tables)
        .select(*CUSTOMER_KEY_COLUMNS)
        .join(purchases, CUSTOMER_KEY_COLUMNS, "left")
    )
    return customers.selectExpr(
        *CUSTOMER_KEY_COLUMNS,
        f"COALESCE(first_date, DATE '{as_of}') AS first_purchase_date",
        f"COALESCE(last_date, DATE '{as_of}') AS last_purchase_date",
        f"DATEDIFF(DATE '{as_of}', last_purchase_date) AS recency_days",
        f"DATEDIFF(DATE '{as_of}', first_purchase_date) AS lifetime_days",
        "COALESCE(invoices, 0) AS frequency",
        "COALESCE(spent, 0) AS monetary",
        f"{ratio('monetary', 'frequency', 2)} AS avg_order_value",
        *(f"COALESCE({name}, 0) AS {name}" for name in recent_revenue),
    )


def customer_rfm(tables: Tables, as_of: date) -> DataFrame:
    """Build the customer mart: purchase history with per-tenant scores from 1 to 5, a segment and a churn risk."""
    return with_rfm_scores(materialize(purchase_history(tables, as_of)))


def with_rfm_scores(history: DataFrame) -> DataFrame:
    """Add RFM scores, segment and churn risk to a purchase history. The input is read several times."""
    cutoffs = materialize(_compute_band_cutoffs(history))
    df = lookup(history, cutoffs, ["tenant_id"], cutoffs.columns[1:])

    def build_band_expr(measure: str) -> str:
        return " + ".join(
            ["1", *(f"IF({measure} > {measure}_{p}, 1, 0)" for p in BAND_PERCENTILES)]
        )

    segment_cases = " ".join(f"WHEN {rule} THEN {name!r}" for name, rule, _ in SEGMENTS)
    description_cases = " ".join(
        f"WHEN {rule} THEN {description!r}" for _, rule, description in SEGMENTS
    )
    risk_cases = " ".join(
        f"WHEN recency_days > {days} THEN {risk}"
        for days, risk in CHURN_RISK_AFTER_DAYS.items()
    )
    scored = with_sql(
        df,
        recency_score=f"6 - ({build_band_expr('recency_days')})",
        frequency_score=build_band_expr("frequency"),
        monetary_score=build_band_expr("monetary"),
        rfm_score="recency_score + frequency_score + monetary_score",
        grade="CONCAT(recency_score, frequency_score, monetary_score)",
        segment=f"CASE {segment_cases} END",
        segment_description=f"CASE {description_cases} END",
        churn_risk=f"CASE {risk_cases} ELSE 0 END",
    )
    return scored.drop(*cutoffs.columns[1:])


def _compute_band_cutoffs(history: DataFrame) -> DataFrame:
    """Compute the inclusive upper bound of each of the four lower quintile bands, per tenant and measure.

    A customer is above the 20% cutoff when their percent rank, rounded to four decimals, exceeds 0.2, that is
    when at least 0.20005 of the other customers have a smaller value. The cutoff is therefore the first value whose
    cumulative count reaches that fraction. This needs only a running total over distinct values, whereas
    ``percent_rank`` would sort each tenant's customers in a single task, three times.
    """
    stack_args = ", ".join(
        f"'{measure}', {cast_amount(measure)}" for measure in RFM_MEASURES
    )
    unpivoted = history.selectExpr(
        "tenant_id", f"STACK({len(RFM_MEASURES)}, {stack_args}) AS (measure, value)"
    )
    counts = aggregate_by(
        unpivoted, ["tenant_id", "measure", "value"], customers="COUNT(*)"
    )
    cumulative = with_running_totals(
        counts, ["value"], "customers", {"counted": ["tenant_id", "measure"]}
    )
    tenant_sizes = aggregate_by(history, ["tenant_id"], others="COUNT(*) - 1")
    cutoff_exprs = {
        f"{measure}_{p}": f"MIN(IF(measure = '{measure}' AND counted >= ({p} / 100.0 + 0.00005) * others, value, NULL))"
        for measure in RFM_MEASURES
        for p in BAND_PERCENTILES
    }
    return aggregate_by(
        lookup(cumulative, tenant_sizes, ["tenant_id"], ["others"]),
        ["tenant_id"],
        **cutoff_exprs,
    )


def approximate_cutoffs(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the band cutoffs from mergeable sketches, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = ", ".join(f"{p / 100}D" for p in BAND_PERCENTILES)
    estimates = aggregate_by(
        history,
        ["tenant_id"],
        customers="COUNT(*)",
        **{
            measure: f"PERCENTILE_APPROX({measure}, ARRAY({quantiles}), {accuracy})"
            for measure in RFM_MEASURES
        },
    )
    cutoffs = [
        f"'{measure}', {p}, customers, {cast_amount(f'{measure}[{i}]')}"
        for measure in RFM_MEASURES
        for i, p in enumerate(BAND_PERCENTILES)
    ]
    return estimates.selectExpr(
        "tenant_id",
        f"STACK({len(cutoffs)}, {', '.join(cutoffs)}) AS (measure, percentile, customers, cutoff)",
    )
