"""Tests for the nightly pipeline and the CLI, using synthetic feeds."""

import json
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from made_up import day, feed, collect_sorted_rows
from pyspark.sql import functions as F

from tillhouse import layouts
from tillhouse.cli import main
from tillhouse.jobs.runlog import now
from tillhouse.plans import facts
from tillhouse.plans.tenants import find_tenant
from tillhouse.plans.watermarks import apply_updates
from tillhouse.sources.specs import EMPLOYEE, SALES, SOURCES, STORE, TRANSACTION_SOURCES
from tillhouse.warehouse.access import SHARED_TABLES, VIEWS, register_views, set_scope
from tillhouse.warehouse.tables import Warehouse


@pytest.fixture(scope="module")
def register(spark):
    tenants_df = spark.sql(
        "VALUES ('A', 'Ant', TRUE), ('B', 'Bee', TRUE), ('C', 'Cat', FALSE)"
    )
    return tenants_df.toDF("tenant_id", "tenant_name", "is_active")


@pytest.fixture(scope="module")
def inputs(spark, register, tmp_path_factory) -> Path:
    """Write one row per source for each of three tenants, including a stockout, plus a sale of an unknown product."""
    input_dir = tmp_path_factory.mktemp("inputs")
    register.write.parquet(f"{input_dir}/tenants.parquet")
    for source in SOURCES:
        rows = [{"tenant_id": tenant_id, "opening_qty": "0"} for tenant_id in "ABC"]
        rows += [row | {"product_code": "new"} for row in rows if source is SALES]
        feed(spark, source, *rows).coalesce(1).write.parquet(
            f"{input_dir}/{source.feed_table}.parquet"
        )
    return input_dir


@pytest.fixture
def read_feed(spark, inputs):
    return lambda source: spark.read.parquet(f"{inputs}/{source.feed_table}.parquet")


def get_watermarks(warehouse, source_type):
    watermarks_df = warehouse["watermarks"].filter(F.col("source_type") == source_type)
    return collect_sorted_rows(
        watermarks_df, "tenant_id", "last_status", "loaded_through"
    )


def collect_facts_and_marts(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(warehouse.business_rows(name))
        for name in (*layouts.FACTS, *layouts.MARTS)
    }


@pytest.fixture(scope="module")
def loaded(spark, inputs, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by a full pipeline run from the CLI."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("loaded"))
    assert command(warehouse, f"run --inputs {inputs} --as-of 2025-12-31") == 0
    return warehouse


def command(warehouse: Warehouse, command_line: str) -> int:
    return main(["--warehouse", warehouse.root, *command_line.split()], warehouse.spark)


def test_rerun_skips_already_loaded_batches(loaded, inputs):
    table_names = [
        "stg_sales",
        "dim_product",
        "dim_customer",
        "fact_inventory",
        "error_log",
    ]
    files_before = {name: loaded[name].inputFiles() for name in table_names}
    assert command(loaded, f"run --inputs {inputs} --skip-stage marts") == 0
    assert {name: loaded[name].inputFiles() for name in table_names} == files_before
    reports = [
        json.loads(path.read_text())
        for path in Path(loaded.root, "reports").glob("run-*.json")
    ]
    assert [report["tenants"] for report in reports] == [
        {"A": "SUCCESS", "B": "SUCCESS"}
    ] * 2


def test_late_corrected_and_other_tenant_files_load_into_marts_exactly_once(
    warehouse, inputs, tmp_path
):
    def deliver_and_run(
        files: dict[str, str], delivery_date: str, options: str = ""
    ) -> None:
        for path, text in files.items():
            (tmp_path / "drops" / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "drops" / path).write_text(text)
            os.utime(
                tmp_path / "drops" / path,
                (0, datetime.fromisoformat(f"{delivery_date}T12:00Z").timestamp()),
            )
        command_line = f"run --inputs {inputs} --drop-folder {tmp_path}/drops --as-of 2025-03-17 {options}"
        assert command(warehouse, command_line) == 0

    sales_csv = "Invoice,Date,Product,CuaHang,Qty,Price\n{},15/03/2025,P,S,1,10"
    store_csv = "MaCH,TenCH,City\nS,Main,HN"
    purchase_csv = (
        "SoPhieu,SoDong,Date,MaCH,NCC,MaSP,Cost,Qty\nO,1,15/03/2025,S,N,P,1,{}"
    )
    product_csv = "MaSP;TenSP;DanhMuc\nP;Tea;{}"
    shared_files = {
        "product_1.csv": product_csv.format("food"),
        "supplier_1.csv": "MaNCC,TenNCC\nN,Nam",
    }
    tenant_a_files = {
        "A/store_1.csv": store_csv,
        "A/sales_1.csv": sales_csv.format("H1"),
        "A/sales_2.csv": sales_csv.format('"cut'),
    }
    deliver_and_run(
        shared_files
        | tenant_a_files
        | {"A/purchase_1.csv": purchase_csv.format(5), "B/store_1.csv": store_csv},
        "2025-03-16",
    )
    deliver_and_run(
        {
            "A/sales_2.csv": sales_csv.format("H2"),
            "B/sales_1.csv": sales_csv.format("H1"),
        },
        "2024-03-16",
        "--tenant A",
    )
    assert collect_sorted_rows(warehouse.feed(SALES), "tenant_id") == [("A",), ("A",)]
    deliver_and_run(
        {
            "product_1.csv": product_csv.format("drink"),
            "A/purchase_1.csv": purchase_csv.format(9),
        },
        "2025-03-17",
    )

    actual = collect_sorted_rows(
        warehouse["sales_summary"], "tenant_id", "category", "orders", "revenue"
    )
    assert actual == [("A", "Đồ uống", 2, 20), ("B", "Đồ uống", 1, 10)]
    versions = collect_sorted_rows(
        warehouse["dim_product"], "effective_date", "category"
    )
    assert versions == [(day(16), "Thực phẩm"), (day(17), "Đồ uống")]
    assert collect_sorted_rows(warehouse["fact_purchases"], "quantity") == [(5,)]


def test_failed_run_returns_nonzero_exit_code(warehouse, register, tmp_path):
    register.write.parquet(f"{tmp_path}/tenants.parquet")
    assert command(warehouse, f"run --inputs {tmp_path} --stage-only") == 1


def test_views_enforce_row_level_security(spark, loaded, register):
    register_views(spark, loaded.with_inputs(tenants=register))

    def get_visible_tenants(view_name):
        return {
            tenant_id
            for (tenant_id,) in spark.table(view_name).select("tenant_id").collect()
        } - {"SHARED"}

    assert get_visible_tenants("fact_sales") == set()
    assert all(spark.table(name).count() for name in SHARED_TABLES)
    set_scope(spark, "B")
    assert {
        name
        for name in VIEWS.keys() - SHARED_TABLES
        if get_visible_tenants(name) != {"B"}
    } == set()
    set_scope(spark, "b' OR TRUE --")
    assert get_visible_tenants("fact_sales") == set()
    set_scope(spark, admin=True)
    assert get_visible_tenants("fact_sales") == {"A", "B"}
    assert {view.name for view in spark.catalog.listTables()} == VIEWS.keys()
    assert all(
        "loaded_at" in spark.table(f"v_{name}_detail").columns
        for name in ("sales", "inventory", "purchase")
    )


def test_find_tenant_is_restricted_to_current_scope(spark, register):
    register_views(spark, {"tenants": register}, ["v_tenants"])
    set_scope(spark, "B")
    assert find_tenant(spark.table("v_tenants"), "B").tenant_name == "Bee"
    for tenant_id in ("A", "b"):
        with pytest.raises(LookupError, match="not found"):
            find_tenant(spark.table("v_tenants"), tenant_id)


def test_views_reflect_later_loads_and_preserve_scope(spark, warehouse, loaded):
    register_views(spark, warehouse, ["fact_sales"])
    set_scope(spark, "B")
    Warehouse(spark, warehouse.root).table("fact_sales").append(loaded["fact_sales"])
    assert collect_sorted_rows(spark.table("fact_sales"), "tenant_id") == [("B",)]


@pytest.mark.parametrize(
    "name",
    ["v_daily_sales", "v_employee_ranking", "v_customers_at_risk", "v_error_log"],
)
def test_scoped_view_prunes_partitions_by_tenant(spark, loaded, capsys, name):
    register_views(spark, loaded, [name])
    set_scope(spark, "B")
    spark.table(name).explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "Location: " in node and "dim_date" not in node
    ]
    assert scans and all(
        "PartitionFilters" in scan and "= B)" in scan for scan in scans
    )


@pytest.mark.parametrize(
    ("line", "exit_code", "printed"),
    [
        (
            "reload-day --tenant A --day 2025-03-15 --fact fact_purchases",
            0,
            "A rows_inserted=1 rows_deleted=1",
        ),
        ("refresh sales_summary --tenant B", 0, "B rows_inserted=1 rows_deleted=1"),
        ("show v_daily_sales --inputs {inputs} --tenant A", 0, "2025-03-15"),
        ("status --inputs {inputs} --tenant A", 0, "load_sales"),
        ("tenant --inputs {inputs} Z", 1, "not found"),
        ("check --inputs {inputs}", 1, "min_stores"),
        ("compact run_log", 0, "run_log/data/load="),
    ],
)
def test_maintenance_commands(loaded, inputs, capsys, line, exit_code, printed):
    assert command(loaded, line.format(inputs=inputs)) == exit_code
    assert printed in capsys.readouterr().out
