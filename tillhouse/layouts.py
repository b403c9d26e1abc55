"""Schemas and physical layouts of all stored tables."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.sources.specs import SALES, SOURCES, TRANSACTION_SOURCES, Source


@dataclass(frozen=True)
class Layout:
    """A table's columns as DDL: consumer-facing ``business`` columns, then ``extra`` key and lineage columns.

    ``job`` names the job that loads the table. ``serial`` is a column whose nulls are assigned new IDs on write.
    Partitioning adds a shuffle and more files, so it is reserved for growing tables that are read or replaced by tenant.
    """

    job: str
    business: str
    extra: str = ""
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    serial: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        return _parse_ddl_columns(f"{self.business}, {self.extra}")

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types. A missing column raises an error."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def declared_columns(self, df: DataFrame) -> DataFrame:
        """Drop intermediate columns that are not in the table schema."""
        return df.drop(*(name for name in df.columns if name not in self.types))

    def business_columns(self, df: DataFrame) -> DataFrame:
        """Drop the ``extra`` columns."""
        return df.drop(*_parse_ddl_columns(self.extra))


def _parse_ddl_columns(ddl: str) -> dict[str, str]:
    return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl))


_LINEAGE_DDL = "source_file string, loaded_at timestamp"
_BY_TENANT = ("tenant_id",)
_BY_TENANT_AND_MONTH = ("tenant_id", "month_key")
_BY_STORE_GROUP = ("tenant_id", "store_group")


def _build_staging_layout(
    job: str, columns_ddl: str, *, shared: bool = False, small: bool = False
) -> Layout:
    key_ddl = (
        "row_id bigint, batch_date date"
        if shared
        else "row_id bigint, tenant_id string, batch_date date"
    )
    return Layout(
        job,
        f"{key_ddl}, {columns_ddl}",
        _LINEAGE_DDL,
        () if shared or small else _BY_TENANT,
    )


STAGING = {
    "stg_sales": _build_staging_layout(
        "stage_sales",
        """invoice_number string, line_number bigint, sale_date date, product_code string, store_code string,
        customer_code string, employee_code string, quantity bigint, unit_price decimal(18,2), discount decimal(18,2),
        payment_method string, channel string, sales_group string, return_reason string, gross decimal(38,2),
        net decimal(38,2), is_return boolean, is_high_value boolean, is_discounted boolean, is_online boolean""",
    ),
    "stg_inventory": _build_staging_layout(
        "stage_inventory",
        """store_code string, product_code string, snapshot_date date, opening_qty bigint, received_qty bigint,
        sold_qty bigint, returned_qty bigint, adjusted_qty bigint, unit_cost decimal(18,2), reorder_level bigint,
        movement_type string, closing_qty bigint, stock_value decimal(38,2), alert_level string, stock_status string,
        days_of_stock decimal(18,1)""",
    ),
    "stg_purchase": _build_staging_layout(
        "stage_purchases",
        """order_number string, line_number bigint, order_date date, store_code string, supplier_code string,
        product_code string, quantity bigint, unit_cost decimal(18,2), discount decimal(18,2), tax decimal(18,2),
        grn_number string, grn_date date, received_qty bigint, received_date date, quality_status string,
        payment_status string, payment_method string, due_date date, notes string, total_cost decimal(38,2),
        net_cost decimal(38,2), gross_cost decimal(38,2)""",
    ),
    "stg_product": _build_staging_layout(
        "stage_products",
        """product_code string, product_name string, brand string, category string, subcategory string,
        cost_price decimal(18,2), list_price decimal(18,2), sku string, barcode string, price_ratio decimal(20,4),
        margin_pct decimal(5,2), price_valid boolean, is_promotion boolean""",
        shared=True,
    ),
    "stg_supplier": _build_staging_layout(
        "stage_suppliers",
        """supplier_code string, supplier_name string, contact_name string, contact_title string, phone string,
        email string, address string, city string, country string, tax_code string, payment_terms string""",
        shared=True,
    ),
    "stg_customer": _build_staging_layout(
        "stage_customers",
        """customer_code string, full_name string, gender string, birth_date date, phone string, email string,
        address string, city string, customer_type string, points bigint, loyalty_tier string, member_since date,
        age int, membership_years int""",
    ),
    "stg_employee": _build_staging_layout(
        "stage_employees",
        """employee_code string, full_name string, gender string, birth_date date, phone string, email string,
        job_title string, department string, shift string, hire_date date, leave_date date, is_active boolean,
        age int, tenure_days int, tenure_years decimal(3,1)""",
    ),
    "stg_store": _build_staging_layout(
        "stage_stores",
        """store_code string, store_name string, store_type string, address string, ward string, district string,
        city string, region string, phone string, email string, manager_name string, open_date date, close_date date,
        age_days int, is_active boolean""",
        small=True,
    ),
}

DIMENSIONS = {
    "dim_date": Layout(
        "load_dim_date",
        """date_key int, full_date date, day_name string, day_of_week int, day_of_month int, day_of_year int,
        week_of_year int, month_key int, month_name string, month_of_year int, quarter_key int, quarter_name string,
        year_key int, year_month string, is_weekend boolean, is_holiday boolean, holiday_name string,
        fiscal_year int, fiscal_quarter int""",
    ),
    "dim_product": Layout(
        "load_dim_product",
        """product_code string, effective_date date, product_key bigint, product_name string, brand string,
        category string, subcategory string, cost_price decimal(18,2), list_price decimal(18,2), sku string,
        barcode string, expiration_date date, is_current boolean""",
        serial="product_key",
    ),
    "dim_customer": Layout(
        "load_dim_customer",
        """tenant_id string, customer_code string, effective_date date, customer_key bigint, full_name string,
        gender string, birth_date date, phone string, email string, address string, city string,
        customer_type string, loyalty_tier string, points bigint, member_since date, expiration_date date,
        is_current boolean""",
        partition_by=_BY_TENANT,
        serial="customer_key",
    ),
    "dim_supplier": Layout(
        "load_dim_supplier",
        """supplier_code string, supplier_key bigint, supplier_name string, contact_name string, contact_title string,
        phone string, email string, address string, city string, country string, tax_code string,
        payment_terms string, created_date date, updated_date date""",
        serial="supplier_key",
    ),
    "dim_store": Layout(
        "load_dim_store",
        """tenant_id string, store_code string, store_key bigint, store_name string, store_type string,
        address string, ward string, district string, city string, region string, phone string, email string,
        manager_name string, open_date date, close_date date, is_active boolean, updated_date date""",
        "created_date date",
        serial="store_key",
    ),
    "dim_employee": Layout(
        "load_dim_employee",
        """tenant_id string, employee_code string, employee_key bigint, full_name string, gender string,
        birth_date date, phone string, email string, job_title string, department string, shift string,
        hire_date date, leave_date date, is_active boolean, updated_date date""",
        "created_date date",
        partition_by=_BY_TENANT,
        serial="employee_key",
    ),
}

FACTS = {
    "fact_sales": Layout(
        "load_fact_sales",
        """tenant_id string, invoice_number string, product_code string, row_id bigint, line_number bigint,
        sale_date date, date_key int, store_code string, customer_code string, employee_code string, quantity bigint,
        unit_price decimal(18,2), discount decimal(18,2), gross decimal(38,2), net decimal(38,2), cost decimal(38,2),
        profit decimal(38,2), payment_method string, channel string, sales_group string, is_return boolean,
        return_reason string""",
        """product_key bigint, store_key bigint, customer_key bigint, employee_key bigint, month_key int,
        batch_date date, source_file string, loaded_at timestamp""",
        _BY_TENANT_AND_MONTH,
        sort_by=("date_key", "invoice_number"),
    ),
    "fact_inventory": Layout(
        "load_fact_inventory",
        """tenant_id string, store_code string, product_code string, snapshot_date date, row_id bigint, date_key int,
        opening_qty bigint, received_qty bigint, sold_qty bigint, returned_qty bigint, adjusted_qty bigint,
        closing_qty bigint, unit_cost decimal(18,2), opening_value decimal(38,2), received_value decimal(38,2),
        sold_value decimal(38,2), closing_value decimal(38,2), reorder_level bigint, days_of_stock decimal(18,2),
        stock_status string, movement_type string""",
        f"product_key bigint, store_key bigint, month_key int, batch_date date, {_LINEAGE_DDL}",
        _BY_TENANT_AND_MONTH,
        sort_by=("date_key",),
    ),
    "fact_purchases": Layout(
        "load_fact_purchases",
        """tenant_id string, order_number string, product_code string, line_number bigint, row_id bigint,
        order_date date, date_key int, store_code string, supplier_code string, quantity bigint,
        unit_cost decimal(18,2), total_cost decimal(38,2), discount decimal(18,2), net_cost decimal(38,2),
        tax decimal(18,2), grn_number string, grn_date date, received_qty bigint, received_date date,
        quality_status string, payment_status string, payment_method string, due_date date, notes string""",
        f"product_key bigint, supplier_key bigint, store_key bigint, month_key int, batch_date date, {_LINEAGE_DDL}",
        _BY_TENANT_AND_MONTH,
        sort_by=("date_key", "order_number"),
    ),
}

MARTS = {
    "sales_summary": Layout(
        "refresh_sales_summary",
        """tenant_id string, date_key int, store_code string, category string, brand string, revenue decimal(38,2),
        profit decimal(38,2), cost decimal(38,2), discount decimal(38,2), orders bigint, quantity bigint,
        returned_qty bigint, avg_order_value decimal(38,2), avg_qty_per_order decimal(38,2),
        margin_pct decimal(38,4), year_key int, quarter_key int, month_key int""",
        partition_by=_BY_TENANT_AND_MONTH,
        sort_by=("date_key",),
    ),
    "inventory_alerts": Layout(
        "refresh_inventory_alerts",
        """tenant_id string, store_code string, product_code string, snapshot_date date, product_name string,
        category string, brand string, closing_qty bigint, sold_qty bigint, closing_value decimal(38,2),
        reorder_level bigint, max_stock_level bigint, days_of_stock decimal(18,2), alert_level string,
        alert_message string, suggested_order_qty bigint, days_since_last_sale int""",
        "date_key int, opening_qty bigint, received_qty bigint, returned_qty bigint, adjusted_qty bigint",
        partition_by=_BY_TENANT,
    ),
    "customer_rfm": Layout(
        "refresh_customer_rfm",
        """tenant_id string, customer_code string, recency_days int, frequency bigint, monetary decimal(38,2),
        recency_score int, frequency_score int, monetary_score int, rfm_score int, grade string, segment string,
        churn_risk int""",
        """segment_description string, first_purchase_date date, last_purchase_date date, lifetime_days int,
        avg_order_value decimal(38,2), revenue_90_days decimal(38,2), revenue_30_days decimal(38,2)""",
        partition_by=_BY_TENANT,
    ),
    "employee_performance": Layout(
        "refresh_employee_performance",
        """tenant_id string, date_key int, employee_code string, full_name string, job_title string,
        department string, shift string, revenue decimal(38,2), profit decimal(38,2), orders bigint, quantity bigint,
        returned_qty bigint, avg_order_value decimal(38,2), margin_pct decimal(38,4), top_product_code string,
        top_product_name string, top_product_qty bigint""",
        "month_key int",
        partition_by=_BY_TENANT_AND_MONTH,
        sort_by=("date_key",),
    ),
    "purchase_summary": Layout(
        "refresh_purchase_summary",
        """tenant_id string, date_key int, supplier_code string, store_code string, category string,
        supplier_name string, total_cost decimal(38,2), net_cost decimal(38,2), discount decimal(38,2),
        tax decimal(38,2), orders bigint, quantity bigint, received_qty bigint, rejected_qty bigint,
        avg_unit_cost decimal(38,2), fill_rate_pct decimal(38,4), pending_amount decimal(38,2),
        paid_amount decimal(38,2), overdue_amount decimal(38,2), year_key int, quarter_key int, month_key int""",
        partition_by=_BY_TENANT_AND_MONTH,
        sort_by=("date_key",),
    ),
}

CONTROL = {
    "run_log": Layout(
        "log_run",
        """run_id bigint, tenant_id string, procedure_name string, source_type string, status string,
        rows_extracted bigint, rows_processed bigint, rows_inserted bigint, rows_updated bigint, rows_skipped bigint,
        rows_failed bigint, rows_deleted bigint, rows_deactivated bigint, error_message string, start_time timestamp,
        end_time timestamp, duration_seconds bigint, job_name string, loaded_through date, load_time timestamp""",
        serial="run_id",
    ),
    "error_log": Layout(
        "log_lookup_errors",
        """error_id bigint, tenant_id string, source_table string, error_type string, error_code int,
        error_message string, source_key string, raw_data string, batch_date date, logged_at timestamp,
        is_resolved boolean, resolved_by string, resolved_at timestamp""",
        "row_id bigint, missing string, document_number string, source_file string",
        _BY_TENANT,
        sort_by=("batch_date",),
        serial="error_id",
    ),
    "watermarks": Layout(
        "update_watermarks",
        """tenant_id string, source_type string, watermark timestamp, last_status string, last_run_at timestamp,
        rows_extracted bigint, duration_seconds bigint, notes string""",
        "loaded_through date, load_time timestamp",
    ),
    "quarantine": Layout(
        "quarantine_rejected_rows",
        "source string, row_id bigint, tenant_id string, batch_date date, reason string, kept_row_id bigint",
        "raw_cells string, source_file string",
        sort_by=("tenant_id", "batch_date"),
    ),
    "fact_load_log": Layout(
        "count_fact_loads",
        """fact string, tenant_id string, batch_date date, rows_staged bigint, rows_inserted bigint,
        rows_updated bigint, rows_skipped bigint, rows_failed bigint, rows_processed bigint""",
    ),
    "dimension_load_log": Layout(
        "count_dimension_changes",
        """dimension string, tenant_id string, batch_date date, rows_new bigint, rows_updated bigint,
        rows_unchanged bigint, codes_absent bigint, codes_after bigint, inactive_after bigint""",
    ),
    "customer_churn": Layout(
        "predict_customer_churn",
        """tenant_id string, customer_code string, recency_days int, frequency bigint, monetary decimal(38,2),
        churned boolean, churn_probability double""",
    ),
    "churn_model_report": Layout(
        "predict_customer_churn",
        "as_of date, scorer string, customers bigint, churned_share double, mean_score double, area_under_roc double",
    ),
    "quality_report": Layout(
        "check_warehouse_quality",
        "check_name string, checked bigint, violations bigint, passed boolean",
        "subject string",
    ),
    "isolation_report": Layout(
        "check_tenant_isolation",
        """role string, tenant_id string, view_name string, expected_rows bigint, visible_rows bigint,
        foreign_rows bigint, passed boolean""",
        "error_message string",
    ),
}


def _build_file_records_layout(source: Source) -> Layout:
    raw_columns_ddl = ", ".join(f"{name} string" for name in source.columns)
    return Layout(
        "extract_files",
        f"file_path string, record_number bigint, tenant_id string, {raw_columns_ddl}",
        "encoding string, delimiter string, delivered_at timestamp, loaded_at timestamp",
    )


_FILE_STATUS_DDL = "file_path string, tenant_id string, source string, status string, record_count bigint"
_FILE_DETAILS_DDL = "skipped_records bigint, sheet_name string, delivery_id bigint, delivered_at timestamp"

FILES = {
    "file_log": Layout("validate_source_files", _FILE_STATUS_DDL, _FILE_DETAILS_DDL),
    "landed_files": Layout(
        "land_files",
        _FILE_STATUS_DDL,
        f"{_FILE_DETAILS_DDL}, batch_date date, landed_at timestamp",
    ),
    "ingested_deliveries": Layout("stream_sales_files", "delivery_id bigint"),
    **{
        f"{source.name}_records": _build_file_records_layout(source)
        for source in SOURCES
        if source is not SALES
    },
    "sales_records": Layout(
        "extract_files",
        """file_path string, record_number bigint, tenant_id string, invoice_number string, line_number bigint,
        sold_at timestamp, product_code string, store_code string, customer_code string, employee_code string,
        quantity bigint, unit_price decimal(18,2), discount decimal(18,2), payment_method string, channel string,
        sales_group string, is_return boolean, return_reason string""",
        "delivered_at timestamp, loaded_at timestamp",
    ),
    "stg_sales_files": Layout(
        "load_sales_from_files",
        STAGING["stg_sales"].business,
        f"{_LINEAGE_DDL}, delivered_at timestamp",
    ),
}

FEEDS = {
    **{
        source.feed_table: Layout(
            "land_files", source.feed_schema, "delivery_id bigint, record_number bigint"
        )
        for source in SOURCES
    },
    **{
        f"{source.name}_extract": Layout(
            "extract_since_watermark",
            f"{source.feed_schema}, event_at timestamp, extract_from timestamp",
        )
        for source in TRANSACTION_SOURCES
    },
}

_INVENTORY_SNAPSHOT_DDL = """tenant_id string, store_code string, product_code string, snapshot_date date, closing_qty bigint,
    reorder_level bigint, alert_level string"""

STREAMS = {
    "sales_ledger": Layout(
        "stream_sales_totals",
        """tenant_id string, invoice_number string, product_code string, batch_date date, row_id bigint,
        sale_date date, quantity bigint, unit_price decimal(18,2), discount decimal(18,2), is_return boolean""",
        "weight int, increment bigint",
        _BY_TENANT,
        sort_by=("invoice_number",),
    ),
    "running_daily_sales": Layout(
        "stream_daily_sales",
        """tenant_id string, sale_date date, line_count bigint, quantity bigint, gross decimal(38,2),
        discount decimal(38,2), net decimal(38,2), returned_qty bigint""",
        "increment bigint",
    ),
    "sales_arrivals": Layout(
        "stream_late_sales",
        "tenant_id string, batch_date date, delay_days int, rows_read bigint, invalid_rows bigint, new_rows bigint",
        "increment bigint",
    ),
    "standing_counts": Layout(
        "stream_stock_alerts",
        _INVENTORY_SNAPSHOT_DDL,
        "batch_date date, row_id bigint, store_group int",
        _BY_STORE_GROUP,
    ),
    "live_stock_alerts": Layout(
        "stream_stock_alerts",
        f"{_INVENTORY_SNAPSHOT_DDL}, suggested_order_qty bigint",
        "store_group int",
        _BY_STORE_GROUP,
    ),
}

LAYOUTS = {
    **STAGING,
    **DIMENSIONS,
    **FACTS,
    **MARTS,
    **CONTROL,
    **FILES,
    **FEEDS,
    **STREAMS,
}
