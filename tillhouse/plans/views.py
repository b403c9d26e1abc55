"""Reporting views: facts and marts joined to their dimension attributes, across all tenants.

:mod:`tillhouse.warehouse.access` publishes these as SQL views that restrict each user to their own tenant.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_amount, percentage, ratio, sum_if
from tillhouse.operators.ranking import with_banded_row_numbers
from tillhouse.operators.rows import aggregate_by, with_sql
from tillhouse.plans import Tables
from tillhouse.plans.calendar import with_calendar
from tillhouse.plans.dimensions import CUSTOMER, EMPLOYEE, PRODUCT, STORE, SUPPLIER
from tillhouse.plans.marts import IS_SHORTAGE, PURCHASE_TOTALS, get_latest_stock_counts

AT_RISK_ABOVE = 30
UNKNOWN_CITY = "Khác"


def _with_product(df: DataFrame, tables: Tables, *extra_cols: str) -> DataFrame:
    return PRODUCT.attach(
        df, tables, "product_name", "brand", "category", "subcategory", *extra_cols
    )


def _with_store(df: DataFrame, tables: Tables) -> DataFrame:
    return STORE.attach(
        df,
        tables,
        "store_name",
        "store_type",
        "city AS store_city",
        "district",
        "region",
    )


def _with_day_and_store(df: DataFrame, tables: Tables) -> DataFrame:
    return with_calendar(_with_store(df, tables), tables["dim_date"])


def sales_detail(tables: Tables) -> DataFrame:
    """Return sales lines with their calendar, product, store, customer and employee attributes."""
    sales = CUSTOMER.attach(
        tables["fact_sales"],
        tables,
        "full_name AS customer_name",
        "customer_type",
        "loyalty_tier",
    )
    sales = EMPLOYEE.attach(
        sales, tables, "full_name AS employee_name", "job_title", "department", "shift"
    )
    return _with_day_and_store(_with_product(sales, tables), tables)


def daily_sales(tables: Tables) -> DataFrame:
    """Aggregate sales by tenant and day. An invoice is counted once even if it spans several sales mart rows."""
    totals = aggregate_by(
        tables["fact_sales"],
        ["tenant_id", "sale_date", "date_key"],
        orders="COUNT(DISTINCT invoice_number)",
        quantity="SUM(quantity)",
        **{
            name: cast_amount(f"SUM({name})")
            for name in ("gross", "net", "cost", "profit", "discount")
        },
        returned_qty=sum_if("is_return", "quantity"),
        returned_amount=sum_if("is_return", "net"),
    )
    daily_metrics = with_sql(
        totals,
        avg_order_value=ratio("net", "orders", 2),
        margin_pct=percentage("profit", "net"),
    )
    return with_calendar(daily_metrics, tables["dim_date"])


def inventory_detail(tables: Tables) -> DataFrame:
    """Return inventory snapshots with their calendar, product and store attributes."""
    return _with_day_and_store(_with_product(tables["fact_inventory"], tables), tables)


def latest_inventory(tables: Tables) -> DataFrame:
    """Return the latest inventory snapshot for each product and store."""
    return _with_day_and_store(
        _with_product(get_latest_stock_counts(tables), tables, "cost_price"), tables
    )


def purchase_detail(tables: Tables) -> DataFrame:
    """Return purchase lines with their calendar, product, supplier and store attributes."""
    purchases = SUPPLIER.attach(
        tables["fact_purchases"],
        tables,
        "supplier_name",
        "contact_name",
        "city AS supplier_city",
    )
    return _with_day_and_store(_with_product(purchases, tables), tables)


def daily_purchases(tables: Tables) -> DataFrame:
    """Aggregate purchases by tenant and day, with fill rate and the pending, paid and overdue amounts."""
    totals = aggregate_by(
        tables["fact_purchases"],
        ["tenant_id", "order_date", "date_key"],
        **PURCHASE_TOTALS,
    )
    daily_metrics = with_sql(
        totals,
        discount=cast_amount("discount"),
        tax=cast_amount("tax"),
        fill_rate_pct=percentage("received_qty", "quantity"),
    )
    return with_calendar(daily_metrics, tables["dim_date"])


def sales_summary(tables: Tables) -> DataFrame:
    """Return the sales mart with store and calendar attributes."""
    return _with_day_and_store(tables["sales_summary"], tables)


def inventory_alerts(tables: Tables) -> DataFrame:
    """Return the inventory alert mart with store and calendar attributes."""
    return _with_day_and_store(tables["inventory_alerts"], tables)


def critical_stock(tables: Tables) -> DataFrame:
    """Return the products each store needs to reorder: those low or out of stock in their latest snapshot."""
    return inventory_alerts(tables).filter(IS_SHORTAGE)


def _with_customer(df: DataFrame, tables: Tables) -> DataFrame:
    city_expr = f"COALESCE(city, '{UNKNOWN_CITY}') AS city"
    attributes = [
        "full_name",
        city_expr,
        "customer_type",
        "loyalty_tier",
        "points",
        "member_since",
        "phone",
        "email",
    ]
    return CUSTOMER.attach(df, tables, *attributes)


def customer_rfm(tables: Tables) -> DataFrame:
    """Return the customer RFM mart with each customer's current attributes."""
    return _with_customer(tables["customer_rfm"], tables)


def rfm_segments(tables: Tables) -> DataFrame:
    """Aggregate customer count, spend, RFM score and churn risk by tenant and segment."""
    return aggregate_by(
        tables["customer_rfm"],
        ["tenant_id", "segment"],
        customers="COUNT(*)",
        **{
            name: f"SUM({name})"
            for name in ("monetary", "revenue_90_days", "revenue_30_days")
        },
        avg_rfm_score="INT(SUM(rfm_score) DIV COUNT(*))",
        avg_churn_risk="AVG(churn_risk)",
        max_churn_risk="MAX(churn_risk)",
    )


def customers_at_risk(tables: Tables) -> DataFrame:
    """Return the customers likely to churn, ranked for outreach within each tenant, highest risk first."""
    at_risk = (
        tables["customer_rfm"]
        .filter(f"churn_risk > {AT_RISK_ABOVE}")
        .drop("segment_description")
    )
    order_by = [F.desc("churn_risk"), F.desc("recency_days"), "customer_code"]
    band_expr = "STRUCT(-churn_risk, recency_days IS NULL, -recency_days, LEFT(customer_code, 6))"
    return _with_customer(
        with_banded_row_numbers(at_risk, band_expr, order_by, list_rank=["tenant_id"]),
        tables,
    )


def employee_performance(tables: Tables) -> DataFrame:
    """Return the employee mart with calendar attributes."""
    return with_calendar(tables["employee_performance"], tables["dim_date"])


def employee_ranking(tables: Tables) -> DataFrame:
    """Rank daily employee performance rows by revenue, per tenant and month and per tenant and year."""
    daily_metrics = with_sql(
        tables["employee_performance"], year_key="INT(date_key DIV 10000)"
    )
    year_partition = ["tenant_id", "year_key"]
    order_by = [F.desc("revenue"), "employee_code", "date_key"]
    band_expr = "IF(revenue > 0, -1, 1) * FLOOR(100 * LOG1P(ABS(revenue)))"
    return with_banded_row_numbers(
        daily_metrics,
        band_expr,
        order_by,
        yearly_rank=year_partition,
        monthly_rank=[*year_partition, "month_key"],
    )


def purchase_summary(tables: Tables) -> DataFrame:
    """Return the purchasing mart with store and calendar attributes."""
    return _with_day_and_store(tables["purchase_summary"], tables)
