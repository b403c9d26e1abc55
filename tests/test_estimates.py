"""Tests for approximate queries: sketch accuracy against exact values, and the churn model on held-out customers."""

import numpy as np
import pandas as pd
import pytest
from comparison import assert_same_rows, open_tables
from made_up import collect_sorted_rows

from tillhouse.plans import churn
from tillhouse.queries.marts import approx_rfm_cutoffs, predict_customer_churn
from tillhouse.queries.staging import approx_sales_distincts
from tillhouse.queries.statements import statements

REFERENCE_SQL = statements()


def area_under_roc(scores, labels) -> float:
    positive = np.asarray(scores)[labels]
    negative = np.asarray(scores)[~labels]
    return float(np.mean(np.sign(positive[:, None] - negative[None, :]) + 1) / 2)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_result = open_tables(data_dir).execute(f"""SELECT
            tenant_id, month_key, count(*), count(DISTINCT invoice_number), count(DISTINCT customer_code),
            count(DISTINCT product_code)
        FROM (SELECT *, unnest([0, strftime(sale_date, '%Y%m')::INT]) AS month_key FROM ({REFERENCE_SQL["stage_sales"]}))
        GROUP BY ALL ORDER BY ALL""")
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_sales_distincts(spark, data_dir)),
        exact_result.fetchall(),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, count in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_rfm_cutoffs_are_observed_values_within_one_percentile(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    result = open_tables(data_dir).execute(REFERENCE_SQL["customer_purchase_history"])
    history_pdf = pd.DataFrame(
        result.fetchall(), columns=[column[0] for column in result.description]
    )
    cutoffs = approx_rfm_cutoffs(spark, data_dir).collect()
    assert len(cutoffs) == 12 * history_pdf.tenant_id.nunique()
    for tenant_id, measure, percentile, customer_count, cutoff in cutoffs:
        values = history_pdf[history_pdf.tenant_id == tenant_id][measure]
        assert customer_count == len(values) and cutoff in set(values)
        assert (
            100 * (values < cutoff).mean() <= percentile + 1
            and 100 * (values <= cutoff).mean() >= percentile - 1
        )


def test_churn_model_is_calibrated_and_no_worse_than_recency_baseline(
    spark, sample_dir
):
    predictions = predict_customer_churn(spark, sample_dir).toArrow()
    expected_sql = f"""
        SELECT
            tenant_id, customer_code, DATE '2025-04-02' - max(sale_date) FILTER (is_before) AS recency_days,
            count(DISTINCT invoice_number) FILTER (is_before) AS frequency, sum(net) FILTER (is_before) AS monetary,
            bool_and(is_before OR sale_date > '2025-07-01') AS churned
        FROM (SELECT *, sale_date < '2025-04-02' AS is_before FROM ({REFERENCE_SQL["load_fact_sales"]}))
        WHERE customer_code IS NOT NULL AND NOT is_return
        GROUP BY ALL HAVING frequency > 0"""
    assert_same_rows(open_tables(sample_dir), predictions, expected_sql)
    scored_pdf = predictions.to_pandas()
    assert abs(scored_pdf.churn_probability.mean() - scored_pdf.churned.mean()) < 0.05
    assert area_under_roc(
        scored_pdf.churn_probability, scored_pdf.churned
    ) >= area_under_roc(scored_pdf.recency_days, scored_pdf.churned)


def make_customer_history(spark, num_customers: int, label_expr: str):
    return spark.range(num_customers).selectExpr(
        "'A' AS tenant_id",
        "STRING(id) AS customer_code",
        "INT(id % 50) AS recency_days",
        "1 + id % 7 AS frequency",
        "id % 2 AS recent_frequency",
        "INT(50 + id % 11) AS lifetime_days",
        f"{label_expr} AS churned",
    )


def test_customer_label_does_not_leak_into_own_score(spark):
    base_label_expr = "id % 50 + id % 13 > 30"
    scored_df, flipped_df = (
        churn.with_churn_probability(make_customer_history(spark, 300, label_expr))
        for label_expr in (base_label_expr, f"{base_label_expr} OR id = 5")
    )
    before, after = (
        dict(collect_sorted_rows(df, "customer_code", "churn_probability"))
        for df in (scored_df, flipped_df)
    )
    assert after["5"] == pytest.approx(before["5"], rel=1e-6)
    assert after != pytest.approx(before, rel=1e-6)

    scored_pdf = scored_df.toPandas()
    assert dict(
        collect_sorted_rows(churn.evaluate_auc(scored_df), "scorer", "area_under_roc")
    ) == {
        "model": pytest.approx(
            area_under_roc(scored_pdf.churn_probability, scored_pdf.churned), abs=1e-3
        ),
        "recency": pytest.approx(
            area_under_roc(scored_pdf.recency_days, scored_pdf.churned)
        ),
    }


@pytest.mark.parametrize("customers", [0, 1, 20])
def test_customers_are_scored_with_empty_or_single_class_training_data(
    spark, customers
):
    scores = collect_sorted_rows(
        churn.with_churn_probability(make_customer_history(spark, customers, "TRUE")),
        "churn_probability",
    )
    assert len(scores) == customers and all(0.5 <= score < 1 for (score,) in scores)
