"""Test streams with out-of-order data, and recovery from a failure between two writes of a micro-batch."""

import os
import time

import pyarrow.parquet as pq
import pytest
from comparison import assert_same_rows, open_tables
from made_up import VALID_CELLS, day, feed, feed_table, collect_sorted_rows
from pyspark.errors import StreamingQueryException

from tillhouse.plans import facts
from tillhouse.queries.statements import statements
from tillhouse.queries.workspace import warehouse_with
from tillhouse.sources.specs import INVENTORY, SALES
from tillhouse.streaming import stock_alerts
from tillhouse.streaming.facts import apply_micro_batch, stream_fact
from tillhouse.streaming.files import watch_sales_folder
from tillhouse.streaming.increments import run_stream, replay, read_parquet_stream
from tillhouse.streaming.sales_totals import (
    summarize_late_arrivals,
    stream_sales_totals,
)
from tillhouse.warehouse.tables import Warehouse

REFERENCE_SQL = statements()


def make_out_of_order_stream(spark, input_dir: str, source):
    """Replay a feed as a stream in pseudorandom order, regardless of batch date or row ID order."""
    df = spark.read.parquet(f"{input_dir}/{source.feed_table}.parquet").selectExpr(
        "*", "XXHASH64(row_id) AS lot"
    )
    return replay(df, source.feed_schema, order=["lot"], increments=2)


@pytest.fixture
def sales_stream(spark, odd_dir):
    return make_out_of_order_stream(spark, odd_dir, SALES)


def fail_and_restart_stream(
    warehouse: Warehouse, table_name: str, method_name: str, run_job
) -> Warehouse:
    """Inject a failure into a stream's second write to a table, then restart the stream from its persisted state."""
    table = warehouse.table(table_name)
    original_write = getattr(table, method_name)

    def fail_after_first_write(*args, **kwargs):
        if table.is_written:
            raise OSError("the cluster went away")
        return original_write(*args, **kwargs)

    setattr(table, method_name, fail_after_first_write)
    with pytest.raises(StreamingQueryException, match="went away"):
        run_job(warehouse)
    reopened = Warehouse(warehouse.spark, warehouse.root)
    run_job(reopened)
    return reopened


def test_facts_staging_and_errors_match_batch_load_after_restart(
    spark, odd_dir, sales_stream
):
    warehouse = warehouse_with(spark, odd_dir, dimensions=facts.SALES.dimensions)
    resumed = fail_and_restart_stream(
        warehouse,
        "error_log",
        "append",
        lambda w: stream_fact(w, facts.SALES, sales_stream),
    )
    connection = open_tables(odd_dir)
    assert_same_rows(
        connection, resumed["fact_sales"].toArrow(), REFERENCE_SQL["load_fact_sales"]
    )
    assert_same_rows(
        connection, resumed["stg_sales"].toArrow(), REFERENCE_SQL["stage_sales"]
    )
    errors = resumed["error_log"].withColumnRenamed("source_table", "source").toArrow()
    assert_same_rows(
        connection,
        errors,
        f"FROM ({REFERENCE_SQL['log_lookup_errors']}) WHERE source = 'sales'",
    )

    files_before = {
        name: resumed[name].inputFiles()
        for name in ("fact_sales", "stg_sales", "error_log")
    }
    apply_micro_batch(resumed, facts.SALES, feed(spark, SALES))
    assert {name: resumed[name].inputFiles() for name in files_before} == files_before


@pytest.mark.parametrize(
    "fact", [facts.INVENTORY, facts.PURCHASES], ids=lambda fact: fact.name
)
def test_facts_are_independent_of_arrival_order(spark, odd_dir, fact):
    warehouse = warehouse_with(spark, odd_dir, dimensions=fact.dimensions)
    stream_fact(warehouse, fact, make_out_of_order_stream(spark, odd_dir, fact.source))
    assert_same_rows(
        open_tables(odd_dir),
        warehouse[fact.table].toArrow(),
        REFERENCE_SQL[f"load_{fact.table}"],
    )


def test_totals_count_retried_micro_batch_once(warehouse, odd_dir, sales_stream):
    resumed = fail_and_restart_stream(
        warehouse,
        "sales_arrivals",
        "overwrite",
        lambda w: stream_sales_totals(w, sales_stream),
    )
    connection = open_tables(odd_dir)
    assert_same_rows(
        connection,
        resumed["running_daily_sales"].toArrow(),
        REFERENCE_SQL["stream_daily_sales"],
    )
    assert_same_rows(
        connection,
        summarize_late_arrivals(resumed["sales_arrivals"]).toArrow(),
        REFERENCE_SQL["stream_late_sales"],
    )


def test_alerts_recover_from_failure_between_table_writes(spark, odd_dir):
    warehouse = warehouse_with(spark, odd_dir, dimensions=facts.INVENTORY.dimensions)
    stream = make_out_of_order_stream(spark, odd_dir, INVENTORY)
    resumed = fail_and_restart_stream(
        warehouse,
        "standing_counts",
        "replace_matching",
        lambda w: stock_alerts.stream_stock_alerts(w, stream),
    )
    assert_same_rows(
        open_tables(odd_dir),
        resumed["live_stock_alerts"].toArrow(),
        REFERENCE_SQL["stream_stock_alerts"],
    )


def test_stream_reads_files_of_any_age_and_compacts_output(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    table = warehouse.table("ingested_deliveries")
    file_counts = []
    landing_dir.mkdir()

    def process_batch(batch_df, _):
        file_counts.append(len(table.read().inputFiles()))
        table.append(batch_df.selectExpr("row_id AS delivery_id"))

    for row_ids, age_days in ((range(19), 0), ([19], 365)):
        for row_id in row_ids:
            row = {
                "row_id": row_id,
                "tenant_id": "A",
                "batch_date": day(16),
                **VALID_CELLS,
            }
            pq.write_table(feed_table(SALES, [row]), landing_dir / f"{row_id}.parquet")
            os.utime(
                landing_dir / f"{row_id}.parquet", (0, time.time() - 86_400 * age_days)
            )
        run_stream(
            warehouse,
            "test",
            read_parquet_stream(
                spark, str(landing_dir), SALES.feed_schema, files_per_increment=1
            ),
            process_batch,
        )
    assert collect_sorted_rows(table.read()) == [(row_id,) for row_id in range(20)]
    assert max(file_counts) < 4


def test_drop_folder_ingests_new_and_corrected_files(warehouse, tmp_path):
    (tmp_path / "drops" / "A").mkdir(parents=True)
    for file_number, quantity in ((1, '"cut'), (2, "5"), (1, "7")):
        csv_text = (
            f"Invoice,Date,Product,CuaHang,Price,Qty\nH,1/1/2025,P,S,1,{quantity}"
        )
        (tmp_path / "drops" / "A" / f"sales_{file_number}.csv").write_text(csv_text)
        watch_sales_folder(warehouse, str(tmp_path / "drops"))
    assert collect_sorted_rows(warehouse["sales_records"], "file_path", "quantity") == [
        ("A/sales_1.csv", 7),
        ("A/sales_2.csv", 5),
    ]
