"""Sales, inventory, employee and purchasing marts. The customer mart is in :mod:`tillhouse.plans.customers`."""

from pyspark.sql import DataFrame

from tillhouse.functions.money import percentage, ratio, sum_if
from tillhouse.operators.rows import keep_first_per_key, aggregate_by, with_sql
from tillhouse.operators.sizing import (
    range_partition,
    count_input_rows,
    estimate_num_tasks,
)
from tillhouse.plans import Tables
from tillhouse.plans.dimensions import EMPLOYEE, PRODUCT, SUPPLIER

STOCK_ITEM_KEY = ("tenant_id", "store_code", "product_code")
IS_SHORTAGE = "alert_level IN ('Low', 'Out of Stock')"
SUGGESTED_ORDER = "IF(closing_qty <= reorder_level, 2 * reorder_level - closing_qty, 0)"

# Aggregations shared by the purchasing mart and the daily purchases view.
PURCHASE_TOTALS = {
    **{
        name: f"SUM({name})"
        for name in (
            "total_cost",
            "net_cost",
            "discount",
            "tax",
            "quantity",
            "received_qty",
        )
    },
    "orders": "COUNT(DISTINCT order_number)",
    "pending_amount": sum_if("payment_status = 'Pending'", "net_cost"),
    "paid_amount": sum_if("payment_status = 'Paid'", "net_cost"),
    "overdue_amount": sum_if("payment_status = 'Overdue'", "net_cost"),
}

# Message shown to store staff for each alert level, prefixed with the product name.
_ALERT_MESSAGE = """CONCAT('Sản phẩm [', product_name, '] ', CASE stock_status
    WHEN 'Out of Stock' THEN 'đã hết hàng tại cửa hàng. Cần nhập ngay!'
    WHEN 'Low' THEN CONCAT('sắp hết (', reorder_level, '). Cần nhập thêm.')
    WHEN 'Overstock' THEN CONCAT('quá tồn (', closing_qty, ' > ', max_stock_level, '). Cần giảm nhập.') END)"""


def _period_keys(date_col: str) -> dict[str, str]:
    return {
        "year_key": f"YEAR({date_col})",
        "quarter_key": f"QUARTER({date_col})",
        "month_key": "INT(date_key DIV 100)",
    }


def is_materialized(fact_df: DataFrame) -> bool:
    """Check for the load timestamp that distinguishes stored facts from a lazy plan over the raw feeds."""
    return "loaded_at" in fact_df.columns


def _partition_by_group(
    df: DataFrame, group_cols: list[str], fact_df: DataFrame
) -> DataFrame:
    """Repartition ``df`` by ``group_cols``, using the row count of ``fact_df`` to bound partition size.

    Range partitioning needs an extra pass, so unmaterialized facts are hash partitioned to avoid cleaning them twice.
    """
    if is_materialized(fact_df):
        return range_partition(df, group_cols, fact_df.count())
    row_count = count_input_rows(fact_df)
    return (
        df
        if row_count is None
        else df.repartition(estimate_num_tasks(df.sparkSession, row_count), *group_cols)
    )


def sales_summary(tables: Tables) -> DataFrame:
    """Aggregate daily sales by store, category and brand. Return lines are included and not negated.

    Few lines share an invoice and a brand, so map-side aggregation would use task memory for little benefit.
    So would a distinct count, which keeps partial sums per invoice. Each order's first line is counted instead.
    """
    sales_df = tables["fact_sales"]
    group_cols = [
        "tenant_id",
        "date_key",
        "sale_date",
        "store_code",
        "category",
        "brand",
    ]
    partitioned_df = _partition_by_group(
        PRODUCT.attach(sales_df, tables, "category", "brand"), group_cols, sales_df
    )
    row_number = f"ROW_NUMBER() OVER (PARTITION BY invoice_number, {', '.join(group_cols)} ORDER BY invoice_number)"
    totals_df = aggregate_by(
        with_sql(
            partitioned_df,
            opens_order=f"invoice_number IS NOT NULL AND {row_number} = 1",
        ),
        group_cols,
        revenue="SUM(net)",
        profit="SUM(profit)",
        cost="SUM(cost)",
        discount="SUM(discount)",
        orders="COUNT_IF(opens_order)",
        quantity="SUM(quantity)",
        returned_qty=sum_if("is_return", "quantity"),
    )
    return with_sql(
        totals_df,
        avg_order_value=ratio("revenue", "orders", 2),
        avg_qty_per_order=ratio("quantity", "orders", 2),
        margin_pct=percentage("profit", "revenue"),
        **_period_keys("sale_date"),
    )


def get_latest_stock_counts(tables: Tables) -> DataFrame:
    """Return the latest inventory snapshot for each product and store."""
    return keep_first_per_key(
        tables["fact_inventory"], STOCK_ITEM_KEY, ["snapshot_date DESC"]
    )


def inventory_alerts(tables: Tables) -> DataFrame:
    """Return the latest stock per product and store, with an alert, a suggested order and days since the last sale."""
    last_sales_df = aggregate_by(
        tables["fact_sales"].filter("NOT is_return"),
        STOCK_ITEM_KEY,
        last_sale_date="MAX(sale_date)",
    )
    stock_df = get_latest_stock_counts(tables).join(
        last_sales_df, list(STOCK_ITEM_KEY), "left"
    )
    return with_sql(
        PRODUCT.attach(stock_df, tables, "product_name", "category", "brand"),
        max_stock_level="5 * reorder_level",
        alert_level="stock_status",
        alert_message=_ALERT_MESSAGE,
        suggested_order_qty=SUGGESTED_ORDER,
        days_since_last_sale="IF(sold_qty > 0, 0, DATEDIFF(snapshot_date, last_sale_date))",
    )


def employee_performance(tables: Tables) -> DataFrame:
    """Compute each active employee's daily sales, margin and best-selling product.

    Orders are counted by invoice and the best seller is found by product. Both reuse one shuffle by employee and
    day, so the facts are scanned once and the two results need no join.
    """
    group_cols = ["tenant_id", "date_key", "employee_code"]
    sales_df = tables["fact_sales"].filter("employee_code IS NOT NULL")
    is_first_line = f"ROW_NUMBER() OVER (PARTITION BY {', '.join(group_cols)}, invoice_number ORDER BY product_code) = 1"
    product_totals_df = aggregate_by(
        with_sql(
            _partition_by_group(sales_df, group_cols, sales_df),
            opens_order=is_first_line,
        ),
        [*group_cols, "product_code"],
        **{name: f"SUM({name})" for name in ("net", "profit", "quantity")},
        kept_qty="SUM(IF(is_return, NULL, quantity))",
        orders="COUNT_IF(opens_order)",
    )
    totals_df = aggregate_by(
        product_totals_df,
        group_cols,
        revenue="SUM(net)",
        profit="SUM(profit)",
        orders="SUM(orders)",
        quantity="SUM(quantity)",
        returned_qty="SUM(quantity - COALESCE(kept_qty, 0))",
        best="MIN(IF(kept_qty IS NOT NULL, STRUCT(-kept_qty AS negated_qty, product_code), NULL))",
    )
    df = with_sql(
        totals_df,
        avg_order_value=ratio("revenue", "orders", 2),
        margin_pct=percentage("profit", "revenue"),
        top_product_code="best.product_code",
        top_product_qty="-best.negated_qty",
        month_key="INT(date_key DIV 100)",
    )
    df = PRODUCT.attach(
        with_sql(df, product_code="top_product_code"),
        tables,
        "product_name AS top_product_name",
    )
    return EMPLOYEE.attach(
        df.drop("product_code"), tables, "full_name", "job_title", "department", "shift"
    )


def purchase_summary(tables: Tables) -> DataFrame:
    """Aggregate purchases by day, supplier, store and category, with fill rate and amounts by payment status."""
    purchases_df = tables["fact_purchases"]
    group_cols = [
        "tenant_id",
        "date_key",
        "order_date",
        "supplier_code",
        "store_code",
        "category",
    ]
    totals_df = aggregate_by(
        _partition_by_group(
            PRODUCT.attach(purchases_df, tables, "category"), group_cols, purchases_df
        ),
        group_cols,
        **PURCHASE_TOTALS,
        rejected_qty="SUM(ABS(quantity - received_qty))",
    )
    return with_sql(
        SUPPLIER.attach(totals_df, tables, "supplier_name"),
        avg_unit_cost=ratio("net_cost", "quantity", 2),
        fill_rate_pct=percentage("received_qty", "quantity"),
        **_period_keys("order_date"),
    )
