"""Tests for staging, dimension, fact and mart jobs on a pre-populated warehouse."""

from datetime import date
from functools import partial

import pytest
from made_up import day, feed, collect_sorted_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillhouse.jobs.dimensions import load_calendar, load_dimension
from tillhouse.jobs.facts import (
    backfill_sales,
    load_fact,
    reload_day,
    read_overlapping_facts,
)
from tillhouse.jobs.maintenance import check_quality, purge_errors
from tillhouse.jobs.runlog import COUNT_COLUMNS, now, run_logged, build_success_entries
from tillhouse.jobs.staging import quarantine, stage_feed
from tillhouse.plans import dimensions, facts
from tillhouse.plans.staging import stage
from tillhouse.queries.marts import dashboard_purchases
from tillhouse.queries.views import view_daily_purchases, view_purchase_detail
from tillhouse.session import run_concurrently
from tillhouse.sources.specs import INVENTORY, SALES


def get_tenant_totals(counts, tenant_id="A") -> dict[str, int]:
    """Return a job's non-zero row counts for one tenant."""
    entry = next(
        entry
        for entry in build_success_entries("test", now(), counts, [tenant_id])
        if entry.tenant_id == tenant_id
    )
    return {
        name.removeprefix("rows_"): getattr(entry, name)
        for name in COUNT_COLUMNS
        if getattr(entry, name)
    }


def list_in(warehouse, dimension, *rows, tenants=None):
    staged_df = stage(feed(warehouse.spark, dimension.source, *rows), dimension.source)
    return load_dimension(warehouse, dimension, staged_df, tenants)


def load(warehouse, fact, *rows):
    """Stage the rows and load their batches into the fact table."""
    raw_df = feed(warehouse.spark, fact.source, *rows)
    stage_feed(warehouse, fact.source, raw_df)
    return load_fact(
        warehouse,
        fact,
        warehouse[fact.source.staging_table].join(
            raw_df, fact.source.batch, "left_semi"
        ),
    )


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse seeded with one product, one supplier, and one store each for tenants A and B."""
    seed_rows = {"tenant_id": "A"}, {"tenant_id": "B"}
    run_concurrently(
        spark,
        [
            partial(list_in, warehouse, dimension, *seed_rows)
            for dimension in facts.PURCHASES.required
        ],
    )
    return warehouse


def test_restaging_overwrites_batch_even_with_no_valid_rows(spark, warehouse):
    stage_feed(
        warehouse,
        SALES,
        feed(spark, SALES, {}, {"batch_date": day(17)}, {"tenant_id": "B"}),
    )
    counts = stage_feed(
        warehouse, SALES, feed(spark, SALES, {"quantity": "0"}, {"batch_date": day(18)})
    )
    assert collect_sorted_rows(warehouse["stg_sales"], *SALES.batch) == [
        ("A", day(17)),
        ("A", day(18)),
        ("B", day(16)),
    ]
    assert get_tenant_totals(counts) == {"extracted": 2, "inserted": 1, "skipped": 1}


def test_staging_rejects_missing_required_columns_and_defaults_optional_ones(spark):
    with pytest.raises(ValueError, match="unit_price"):
        stage(feed(spark, SALES, {}).drop("unit_price"), SALES)
    actual = collect_sorted_rows(
        stage(feed(spark, SALES, {}).drop("discount", "channel"), SALES),
        "net",
        "channel",
    )
    assert actual == [(500, "InStore")]


def test_corrected_batch_is_removed_from_quarantine(spark, warehouse):
    quarantine(
        warehouse,
        {
            SALES: feed(
                spark,
                SALES,
                {"sale_date": "soon"},
                {"tenant_id": "B", "quantity": " -1"},
            )
        },
    )
    quarantine(warehouse, {SALES: feed(spark, SALES, {})})
    quarantined_rows = collect_sorted_rows(
        warehouse["quarantine"],
        "tenant_id",
        "reason",
        "GET_JSON_OBJECT(raw_cells, '$.quantity')",
    )
    assert quarantined_rows == [("B", "BAD_AMOUNT", " -1")]


def test_scd2_preserves_surrogate_keys_and_overwrites_same_day_version(warehouse):
    def collect_versions():
        return collect_sorted_rows(
            warehouse["dim_product"],
            "effective_date",
            "expiration_date",
            "list_price",
            "product_key",
        )

    list_in(warehouse, dimensions.PRODUCT, {"batch_date": day(1)})
    ((*_, first_key),) = collect_versions()
    counts = list_in(
        warehouse, dimensions.PRODUCT, {"batch_date": day(5), "list_price": "120"}
    )
    assert get_tenant_totals(counts, "SHARED") == {"inserted": 1, "updated": 1}
    second_key = collect_versions()[1][-1]

    list_in(warehouse, dimensions.PRODUCT, {"batch_date": day(5), "list_price": "130"})
    assert collect_versions() == [
        (day(1), day(4), 100, first_key),
        (day(5), None, 130, second_key),
    ]
    assert 0 < first_key < second_key


def test_upsert_overwrites_rows_counts_deactivations_and_ignores_empty_batch(warehouse):
    list_in(warehouse, dimensions.EMPLOYEE, {"phone": "0912345678"}, {"tenant_id": "B"})
    keys = collect_sorted_rows(warehouse["dim_employee"], "tenant_id", "employee_key")
    termination_row = {"batch_date": day(20), "leave_date": "19/03/2025"}
    counts = list_in(
        warehouse,
        dimensions.EMPLOYEE,
        termination_row,
        termination_row | {"tenant_id": "B"},
        tenants=["A"],
    )
    assert get_tenant_totals(counts) == {"updated": 1, "deactivated": 1}
    assert get_tenant_totals(list_in(warehouse, dimensions.EMPLOYEE)) == {}
    actual = collect_sorted_rows(
        warehouse["dim_employee"], "tenant_id", "phone", "is_active"
    )
    assert actual == [("A", None, False), ("B", None, True)]
    assert (
        collect_sorted_rows(warehouse["dim_employee"], "tenant_id", "employee_key")
        == keys
    )


def test_supplier_country_and_store_type_are_preserved_across_loads(stocked):
    list_in(stocked, dimensions.SUPPLIER, {"batch_date": day(20), "country": "Laos"})
    list_in(stocked, dimensions.STORE, {"batch_date": day(20), "store_type": "kiosk"})
    list_in(stocked, dimensions.STORE, {"batch_date": day(21)})
    actual = collect_sorted_rows(
        stocked["dim_supplier"], "country", "created_date", "updated_date"
    )
    assert actual == [("Việt Nam", day(16), day(20))]
    assert collect_sorted_rows(stocked["dim_store"], "tenant_id", "store_type") == [
        ("A", "KIOSK"),
        ("B", "Cửa hàng truyền thống"),
    ]


def test_sales_reload_skips_duplicates_and_replaces_logged_errors(stocked):
    batch = {"discount": "600"}, {"product_code": "new", "store_code": "new"}
    assert get_tenant_totals(load(stocked, facts.SALES, *batch)) == {
        "inserted": 1,
        "failed": 2,
    }
    duplicate_row = {"batch_date": day(17), "quantity": "9"}
    assert get_tenant_totals(load(stocked, facts.SALES, *batch, duplicate_row)) == {
        "skipped": 2,
        "failed": 2,
    }

    ((store_key,),) = collect_sorted_rows(
        stocked["dim_store"].filter("tenant_id = 'A'"), "store_key"
    )
    actual = collect_sorted_rows(
        stocked["fact_sales"],
        "net",
        "profit",
        "store_key",
        "customer_key",
        "employee_key",
    )
    assert actual == [(-100, -400, store_key, -1, -1)]
    assert collect_sorted_rows(stocked["error_log"], "missing", "is_resolved") == [
        ("product", False),
        ("store", False),
    ]


def test_inventory_upsert_keeps_snapshot_from_latest_batch(stocked):
    load(stocked, facts.INVENTORY, {}, {"snapshot_date": "14/03/2025"})
    newer_row = {"batch_date": day(18), "opening_qty": "7"}
    counts = load(
        stocked, facts.INVENTORY, newer_row, newer_row | {"snapshot_date": "17/03/2025"}
    )
    assert get_tenant_totals(counts) == {"inserted": 1, "updated": 1}
    load(stocked, facts.INVENTORY, {"batch_date": day(17), "opening_qty": "1"})
    actual = collect_sorted_rows(
        stocked["fact_inventory"], "snapshot_date", "closing_qty"
    )
    assert actual == [(day(14), 100), (day(15), 7), (day(17), 7)]


def test_reload_day_restores_line_of_multi_day_order(stocked):
    load(
        stocked,
        facts.PURCHASES,
        {},
        {"line_number": "2", "order_date": "28/02/2025"},
        {"tenant_id": "B"},
    )
    assert get_tenant_totals(
        load(stocked, facts.PURCHASES, {"line_number": "3", "batch_date": day(17)})
    ) == {"skipped": 1}
    rows_before = collect_sorted_rows(stocked["fact_purchases"].drop("loaded_at"))
    reload_started_at = now()
    assert get_tenant_totals(
        reload_day(stocked, "A", day(15), only=facts.PURCHASES)
    ) == {"deleted": 1, "inserted": 1}
    assert (
        collect_sorted_rows(stocked["fact_purchases"].drop("loaded_at")) == rows_before
    )
    reloaded_df = stocked["fact_purchases"].filter(
        F.col("loaded_at") > reload_started_at
    )
    assert collect_sorted_rows(reloaded_df, "tenant_id", "line_number") == [("A", 1)]


def test_merge_rejects_batch_with_duplicate_keys(spark, stocked):
    staged_df = stage(feed(spark, INVENTORY, {}), INVENTORY)
    with pytest.raises(ValueError, match="more than once"):
        load_fact(stocked, facts.INVENTORY, staged_df.union(staged_df))
    assert not stocked.table("fact_inventory").is_written


def test_backfill_rebuilds_date_range_with_point_in_time_dimensions(stocked):
    list_in(stocked, dimensions.PRODUCT, {"batch_date": day(18), "cost_price": "70"})
    load(
        stocked,
        facts.SALES,
        *({"invoice_number": f"H{n}", "batch_date": day(n)} for n in (14, 15, 17, 18)),
    )
    assert get_tenant_totals(backfill_sales(stocked, first=day(15))) == {
        "inserted": 2,
        "failed": 2,
    }
    assert collect_sorted_rows(stocked["fact_sales"], "batch_date", "cost") == [
        (day(14), 350),
        (day(17), 300),
        (day(18), 350),
    ]


def test_range_backfill_replaces_rejected_line_with_later_duplicate(stocked):
    load(
        stocked,
        facts.SALES,
        {"batch_date": day(15)},
        {"batch_date": day(17), "quantity": "2"},
    )
    backfill_sales(stocked, first=day(15), last=day(15))
    assert collect_sorted_rows(stocked["fact_sales"], "batch_date", "quantity") == [
        (day(17), 2)
    ]


@pytest.mark.parametrize(
    ("fact", "pruned_by"),
    [
        (facts.SALES, "invoice_number"),
        (facts.INVENTORY, "month_key"),
        (facts.PURCHASES, "order_number"),
    ],
    ids=["sales", "inventory", "purchases"],
)
def test_load_prunes_scan_by_key_range_and_still_detects_old_duplicate(
    spark, stocked, capsys, fact, pruned_by
):
    old_row = {fact.source.event_date: "15/03/2024", "batch_date": date(2024, 3, 16)}
    gap_row = {
        fact.source.event_date: "15/09/2024",
        "invoice_number": "HD50000",
        "order_number": "PN50000",
    }
    load(stocked, fact, old_row, gap_row, {"tenant_id": "B"})
    batch = [
        row | {"batch_date": day(20)}
        for row in (old_row, {"invoice_number": "HD90000", "order_number": "PN90000"})
    ]
    overlapping_df = read_overlapping_facts(
        stocked, fact, stage(feed(spark, fact.source, *batch), fact.source)
    )
    overlapping_df.explain("formatted")
    filters = " ".join(
        line for line in capsys.readouterr().out.splitlines() if "Filters: " in line
    )
    assert "= A)" in filters and pruned_by in filters
    assert collect_sorted_rows(overlapping_df, "tenant_id", "date_key") == [
        ("A", 20240315)
    ]
    assert get_tenant_totals(load(stocked, fact, *batch)) == {
        "inserted": 1,
        "updated" if fact.later_replaces else "skipped": 1,
    }


def test_load_and_backfill_each_run_store_lookup_once(stocked, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    store_lookups = []

    def parquet_spy(writer, path):
        store_lookups.append(
            any("/dim_store/" in file for file in writer._df.inputFiles())
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    for job in (
        lambda: load(stocked, facts.SALES, {}, {"product_code": "new"}),
        lambda: backfill_sales(stocked),
    ):
        store_lookups.clear()
        counts = job()
        assert sum(store_lookups) == 1 and get_tenant_totals(counts) == {
            "inserted": 1,
            "failed": 1,
        }
        assert not any(
            "/dim_store/" in file for df in counts for file in df.inputFiles()
        )


@pytest.mark.parametrize(
    "query", [view_purchase_detail, view_daily_purchases, dashboard_purchases]
)
def test_purchase_reports_scan_feed_once(spark, odd_dir, capsys, query):
    query(spark, odd_dir).explain("formatted")
    assert capsys.readouterr().out.count("purchase_feed.parquet") == 1


def test_purge_errors_supports_tenant_filter_and_is_idempotent(stocked):
    load(
        stocked,
        facts.SALES,
        {"store_code": "new"},
        {"store_code": "new", "tenant_id": "B"},
    )
    assert get_tenant_totals(purge_errors(stocked, date.today())) == {}
    assert get_tenant_totals(
        purge_errors(stocked, date(2999, 1, 1), tenant_id="A")
    ) == {"deleted": 1}
    assert (
        get_tenant_totals(purge_errors(stocked, date(2999, 1, 1), tenant_id="A")) == {}
    )
    assert collect_sorted_rows(stocked["error_log"], "tenant_id") == [("B",)]


def test_quality_checks_detect_injected_violations(spark, stocked):
    load_calendar(stocked)
    load(stocked, facts.INVENTORY, {})
    stocked.table("fact_inventory").append(
        stocked["fact_inventory"].withColumn("store_key", F.lit(0))
    )
    stocked.table("dim_date").append(
        stocked["dim_date"].filter("date_key = 20240229").replace("February", None)
    )
    stocked.table("dim_product").append(stocked["dim_product"])
    stocked.table("dim_store").append(
        stocked["dim_store"].replace("B", "", "tenant_id")
    )
    report_df = check_quality(
        stocked, spark.sql("SELECT 'A' AS tenant_id, FALSE AS is_active")
    )
    assert collect_sorted_rows(
        report_df.filter("NOT passed"), "check_name", "checked", "violations"
    ) == [
        ("calendar", 5844, 1),
        ("calendar_extent", 1, 1),
        ("calendar_filled", 5845, 1),
        ("dim_store_tenant", 4, 1),
        ("fact_inventory_store_key", 2, 1),
        ("fact_inventory_unique", 1, 1),
        ("product_current", 1, 1),
        ("store_unique", 3, 1),
    ]
