"""Reconcile amounts and quantities across staging, fact and mart tables."""

from pyspark.sql import DataFrame

from tillhouse.functions.money import sum_if
from tillhouse.layouts import LAYOUTS
from tillhouse.operators.rows import aggregate_by, union_all
from tillhouse.plans import Tables
from tillhouse.plans.marts import STOCK_ITEM_KEY

# For each fact table, the tables in its lineage and the amount column to reconcile in each.
RECONCILIATION_AMOUNTS = {
    "fact_sales": {
        "stg_sales": "net",
        "fact_sales": "net",
        "sales_summary": "revenue",
        "employee_performance": "revenue",
        "customer_rfm": "monetary",
    },
    "fact_purchases": {
        "stg_purchase": "net_cost",
        "fact_purchases": "net_cost",
        "purchase_summary": "net_cost",
    },
    "fact_inventory": {
        "stg_inventory": "stock_value",
        "fact_inventory": "closing_value",
        "inventory_alerts": "closing_value",
    },
}


def reconcile_amounts(tables: Tables) -> DataFrame:
    """Return the row count, amount and difference from the fact total per tenant and job, from staging to marts."""
    totals_df = union_all(
        [
            aggregate_by(
                tables[table],
                ["tenant_id"],
                job=f"'{LAYOUTS[table].job}'",
                fact=f"'{fact}'",
                is_fact=str(table == fact),
                row_count="COUNT(*)",
                amount=f"SUM({column})",
            )
            for fact, amount_cols in RECONCILIATION_AMOUNTS.items()
            for table, column in amount_cols.items()
        ]
    )
    fact_total = f"{sum_if('is_fact', 'amount')} OVER (PARTITION BY tenant_id, fact)"
    return totals_df.selectExpr(
        "tenant_id",
        "job",
        "row_count",
        "amount",
        f"amount - {fact_total} AS difference",
    )


def reconcile_units_sold(tables: Tables) -> DataFrame:
    """Compare units sold in the inventory and sales facts for each product and store with an inventory snapshot."""
    inventory_df = tables["fact_inventory"].selectExpr(
        *STOCK_ITEM_KEY, "date_key", "sold_qty AS counted", "0L AS rung_up"
    )
    sales_df = tables["fact_sales"].filter("NOT is_return")
    sales_units_df = sales_df.selectExpr(
        *STOCK_ITEM_KEY, "date_key", "BIGINT(NULL) AS counted", "quantity AS rung_up"
    )
    daily_df = aggregate_by(
        inventory_df.union(sales_units_df),
        [*STOCK_ITEM_KEY, "date_key"],
        counted="SUM(counted)",
        rung_up="SUM(rung_up)",
    )
    item_totals_df = aggregate_by(
        daily_df,
        STOCK_ITEM_KEY,
        counted_days="COUNT(counted)",
        counted_units="SUM(counted)",
        till_units=sum_if("counted IS NOT NULL", "rung_up"),
        mismatch_days="COUNT_IF(counted <> rung_up)",
        absolute_gap="SUM(ABS(counted - rung_up))",
        uncounted_units=sum_if("counted IS NULL", "rung_up"),
    )
    return item_totals_df.filter("counted_days > 0")
