"""Check shuffle counts and job results when the synthetic tables are treated as large inputs."""

import re
from collections import Counter, defaultdict
from functools import partial

import pytest
from comparison import assert_same_rows, open_tables
from made_up import day, feed, collect_sorted_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillhouse.jobs.dimensions import load_dimension
from tillhouse.jobs.facts import backfill_sales, clear_days, load_fact, merge_rows
from tillhouse.jobs.runlog import now
from tillhouse.jobs.staging import stage_feed
from tillhouse.layouts import LAYOUTS
from tillhouse.operators import sizing
from tillhouse.plans import dimensions, facts, views
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.staging import stage_split_by_uniqueness, stage_range_partitioned
from tillhouse.queries.catalog import all_queries
from tillhouse.queries.statements import statements
from tillhouse.queries.workspace import get_derived_tables, warehouse_with
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import CUSTOMER, SALES, TRANSACTION_SOURCES
from tillhouse.streaming.facts import stream_fact
from tillhouse.streaming.increments import run_stream, replay

REFERENCE_SQL = statements()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning scheme of each shuffle in the plan, from last to first."""
    return re.findall(r"\bExchange (hash|range|Single)", plan)


@pytest.fixture(scope="module")
def prepared(spark, odd_dir):
    return warehouse_with(
        spark, odd_dir, staged=TRANSACTION_SOURCES, dimensions=DIMENSIONS
    )


@pytest.fixture
def stocked(warehouse, prepared):
    """Return an empty warehouse with all dimensions attached as inputs."""
    return warehouse.with_inputs(
        **{dimension.table: prepared[dimension.table] for dimension in DIMENSIONS}
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the write plans for each table, with a low rows-per-task limit and automatic broadcast joins disabled."""
    original_write = DataFrameWriter.parquet
    plans = defaultdict(list)

    def capture_plan_and_write(writer, path):
        if table_match := re.search(r"(\w+)/data/load=", path):
            plans[table_match[1]].append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(sizing, "MOST_ROWS_PER_TASK", 100)
    # Dynamic partition pruning would add copies of a join's other side to the plan, which Spark drops before execution.
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "optimizer.dynamicPartitionPruning.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    yield plans
    for name in settings:
        spark.conf.unset(f"spark.sql.{name}")


def assert_matches_reference(query_name: str, input_dir: str, df) -> None:
    assert_same_rows(open_tables(input_dir), df.toArrow(), REFERENCE_SQL[query_name])


def test_restaging_batches_does_not_copy_existing_rows(spark, warehouse, written):
    for quantity in ("1", "2"):
        stage_feed(
            warehouse,
            SALES,
            feed(spark, SALES, {"quantity": quantity}, {"batch_date": day(17)}),
        )
    assert "FileScan" not in written["stg_sales"][-1]
    assert collect_sorted_rows(warehouse["stg_sales"], "batch_date", "quantity") == [
        (day(16), 2),
        (day(17), 5),
    ]


def test_feed_with_hot_key_is_deduplicated_before_shuffle(spark, warehouse, written):
    duplicates_df = feed(spark, SALES, *[{}] * 300)
    assert stage_range_partitioned(duplicates_df, SALES, SALES.batch) is None
    stage_feed(warehouse, SALES, duplicates_df)
    assert collect_sorted_rows(warehouse["stg_sales"], "row_id") == [(1,)]


def test_table_is_broadcast_only_if_it_fits_in_heap(spark, tmp_path, monkeypatch):
    spark.range(10).selectExpr("id", "'a %[b]' AS tenant_id").write.partitionBy(
        "tenant_id"
    ).parquet(f"{tmp_path}/a b")
    df = spark.read.parquet(f"{tmp_path}/a b")
    assert sizing.count_input_rows(df) == 10 and sizing.is_broadcastable(df)
    monkeypatch.setattr(sizing, "_HEAP_PER_BROADCAST_ROW", 2**40)
    assert sizing.broadcast_if_small(df) is df


def test_stream_shuffles_new_rows_once(spark, odd_dir, stocked, written):
    stream = replay(
        InputFolder(spark, odd_dir).feed(SALES),
        SALES.feed_schema,
        ["batch_date", "row_id"],
        increments=2,
    )
    stream_fact(stocked, facts.SALES, stream)
    assert not any(
        get_shuffle_partitionings(written[table][0])
        for table in ("fact_sales", "stg_sales")
    )
    assert_matches_reference("load_fact_sales", odd_dir, stocked["fact_sales"])


def test_large_replay_emits_each_row_once_in_order(spark, warehouse, written):
    source_df = spark.range(0, 900, 1, 4).selectExpr("NULLIF(id * 7 % 900, 0) AS id")
    batches = []
    run_stream(
        warehouse,
        "test",
        replay(source_df, "id bigint", ["id"]),
        lambda df, _: batches.append(collect_sorted_rows(df)),
    )
    assert len(batches) == 3 and sum(batches, []) == collect_sorted_rows(source_df)


def test_detail_view_does_not_shuffle_stored_facts(prepared, stocked, written):
    merge_rows(stocked, facts.SALES, prepared["stg_sales"].filter("tenant_id = 'A'"))
    assert stocked.table("fact_sales").is_written and not get_shuffle_partitionings(
        get_executed_plan(views.sales_detail(stocked))
    )


def test_dimension_feed_is_staged_with_one_shuffle(spark, odd_dir, warehouse, written):
    stage_feed(warehouse, CUSTOMER, InputFolder(spark, odd_dir).feed(CUSTOMER))
    assert len(get_shuffle_partitionings(written["stg_customer"][0])) == 1
    assert_matches_reference("stage_customers", odd_dir, warehouse["stg_customer"])


def test_merge_into_existing_facts_avoids_sort_merge_join(
    spark, odd_dir, prepared, stocked, written
):
    def load_in_two_passes(fact):
        for pass_index in (0, 1):
            merge_rows(
                stocked,
                fact,
                prepared[fact.source.staging_table].filter(
                    f"INT(tenant_id = 'A') <= {pass_index}"
                ),
            )

    run_concurrently(
        spark,
        [
            partial(load_in_two_passes, fact)
            for fact in (facts.INVENTORY, facts.PURCHASES)
        ],
    )
    for table in ("fact_inventory", "fact_purchases"):
        assert "SortMergeJoin" not in written[table][-1]
        assert_matches_reference(f"load_{table}", odd_dir, stocked[table])


def test_large_load_shuffles_only_conflicting_rows(odd_dir, prepared, stocked, written):
    load_fact(stocked, facts.SALES, prepared["stg_sales"])
    (plan,) = written["fact_sales"]
    assert (
        len(get_shuffle_partitionings(plan)) == 1
        and "LeftSemi" in re.split(r"\bExchange ", plan)[1]
    )
    assert_matches_reference("load_fact_sales", odd_dir, stocked["fact_sales"])


def test_load_without_broadcasts_produces_same_facts(
    odd_dir, prepared, stocked, written, monkeypatch
):
    monkeypatch.setattr(sizing, "_HEAP_PER_BROADCAST_ROW", 2**40)
    load_fact(stocked, facts.SALES, prepared["stg_sales"])
    assert "Broadcast" not in written["fact_sales"][0]
    assert_matches_reference("load_fact_sales", odd_dir, stocked["fact_sales"])


def test_sales_detail_shuffles_feed_once(spark, odd_dir, written):
    detail_df = all_queries()["view_sales_detail"](spark, odd_dir)
    assert get_shuffle_partitionings(get_executed_plan(detail_df)) == ["range"]
    assert_matches_reference("view_sales_detail", odd_dir, detail_df)


def assert_repartitioned_before_aggregation(plan: str) -> None:
    """Assert that rows are repartitioned above the shuffle partition count before any sum is computed."""
    num_partitions, upstream_plan = re.search(
        r"Exchange hashpartitioning\([^\n]*brand[^\n]*, (\d+)\)(.*)", plan, re.DOTALL
    ).groups()
    assert int(num_partitions) > 8 and "sum(" not in upstream_plan


def test_sales_mart_scales_aggregation_tasks_with_row_count(spark, odd_dir, written):
    mart_df = all_queries()["refresh_sales_summary"](spark, odd_dir)
    assert_repartitioned_before_aggregation(written["sales_summary"][0])
    assert_matches_reference("refresh_sales_summary", odd_dir, mart_df)


def test_backfill_shuffles_only_conflicting_rows(odd_dir, prepared, stocked, written):
    backfill_sales(stocked.with_inputs(stg_sales=prepared["stg_sales"]))
    (plan,) = written["fact_sales"]
    assert (
        len(get_shuffle_partitionings(plan)) == 1
        and "LeftSemi" in re.split(r"\bExchange ", plan)[1]
    )
    expected_sql = f"SELECT tenant_id, row_id, net, cost FROM ({REFERENCE_SQL['backfill_sales_history']})"
    assert_same_rows(
        open_tables(odd_dir), stocked["fact_sales"].toArrow(), expected_sql
    )


@pytest.mark.parametrize("fact", facts.FACTS, ids=lambda fact: fact.name)
def test_derived_facts_shuffle_feed_once(spark, odd_dir, prepared, written, fact):
    tables = get_derived_tables(spark, odd_dir)
    for dimension in DIMENSIONS:
        tables[dimension.table] = prepared[dimension.table]
    assert get_shuffle_partitionings(get_executed_plan(tables[fact.table])) == ["range"]
    assert_matches_reference(f"load_{fact.table}", odd_dir, tables[fact.table])


def test_sales_summary_view_repartitions_before_aggregation(spark, odd_dir, written):
    assert_repartitioned_before_aggregation(
        get_executed_plan(all_queries()["view_sales_summary"](spark, odd_dir))
    )


def test_sales_dashboard_repartitions_before_aggregation(spark, odd_dir, written):
    assert_repartitioned_before_aggregation(
        get_executed_plan(all_queries()["dashboard_sales"](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "source", [*TRANSACTION_SOURCES, CUSTOMER], ids=lambda source: source.name
)
def test_large_feed_shuffles_only_rows_with_duplicate_keys(
    spark, odd_dir, warehouse, written, source
):
    stage_feed(warehouse, source, InputFolder(spark, odd_dir).feed(source))
    unshuffled_plan, _ = re.split(r"\bExchange ", written[source.staging_table][0])
    assert "LeftAnti" in unshuffled_plan and "FileScan" in unshuffled_plan
    assert_matches_reference(
        LAYOUTS[source.staging_table].job, odd_dir, warehouse[source.staging_table]
    )


def test_staging_keeps_all_keys_on_hash_collision(
    spark, odd_dir, warehouse, written, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 200)
    stage_feed(warehouse, SALES, InputFolder(spark, odd_dir).feed(SALES))
    assert_matches_reference("stage_sales", odd_dir, warehouse["stg_sales"])


def test_feed_with_too_many_duplicate_keys_is_not_split(
    spark, odd_dir, written, monkeypatch
):
    monkeypatch.setattr(sizing, "_HEAP_PER_BROADCAST_ROW", 2**40)
    assert (
        stage_split_by_uniqueness(
            InputFolder(spark, odd_dir).feed(SALES), SALES, SALES.batch
        )
        is None
    )


def test_large_feed_is_read_with_more_partitions_in_same_session(
    spark, tmp_path, written
):
    inputs = InputFolder(spark, str(tmp_path))
    spark.range(0, 40_000, 1, 4).selectExpr("XXHASH64(id) AS row_id").write.parquet(
        inputs.path_of("sales_feed")
    )
    original_conf = spark.conf.getAll
    default_df = inputs["sales_feed"]
    split_df = inputs.feed(SALES)
    assert split_df.rdd.getNumPartitions() > 2 * default_df.rdd.getNumPartitions()
    assert (
        split_df.sparkSession is spark
        and spark.conf.getAll == original_conf
        and collect_sorted_rows(split_df) == collect_sorted_rows(default_df)
    )


def assert_dimension_matches_derived(
    spark, input_dir: str, warehouse, dimension
) -> None:
    surrogate_key = dimension.changes.surrogate_key
    stored_df = warehouse[dimension.table]
    expected_df = LAYOUTS[dimension.table].conform(
        get_derived_tables(spark, input_dir)[dimension.table]
    )
    assert Counter(stored_df.drop(surrogate_key).collect()) == Counter(
        expected_df.drop(surrogate_key).collect()
    )
    assert (
        stored_df.select(surrogate_key).dropna().distinct().count() == stored_df.count()
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_dimension_build_shuffles_feed_once(spark, odd_dir, written, dimension):
    warehouse = warehouse_with(spark, odd_dir, dimensions=[dimension])
    assert len(get_shuffle_partitionings(written[dimension.table][0])) == 1
    assert_dimension_matches_derived(spark, odd_dir, warehouse, dimension)


@pytest.mark.parametrize("fact", facts.FACTS, ids=lambda fact: fact.name)
def test_large_load_reads_staging_without_materializing(
    odd_dir, prepared, stocked, written, monkeypatch, fact
):
    monkeypatch.setattr(
        "tillhouse.jobs.facts.materialized_in_pieces",
        lambda _: pytest.fail("the rows were copied"),
    )
    staged_df = prepared.in_pieces(fact.source.staging_table)
    (latest_batch_date,) = staged_df.agg(F.max("batch_date")).first()
    for df in (staged_df.filter(F.col("batch_date") < latest_batch_date), staged_df):
        load_fact(stocked, fact, df)
    assert_matches_reference(f"load_{fact.table}", odd_dir, stocked[fact.table])


@pytest.mark.parametrize(
    "dimension",
    [dimensions.CUSTOMER, dimensions.EMPLOYEE],
    ids=lambda dimension: dimension.name,
)
def test_initial_dimension_load_merges_and_writes_with_one_shuffle(
    spark, odd_dir, warehouse, written, dimension
):
    stage_feed(
        warehouse, dimension.source, InputFolder(spark, odd_dir).feed(dimension.source)
    )
    load_dimension(warehouse, dimension, warehouse[dimension.source.staging_table])
    assert len(get_shuffle_partitionings(written[dimension.table][0])) == 1
    assert_dimension_matches_derived(spark, odd_dir, warehouse, dimension)


def test_clear_days_does_not_shuffle_when_many_rows_remain(
    prepared, stocked, written, monkeypatch
):
    merge_rows(stocked, facts.SALES, prepared["stg_sales"])
    original_rows = stocked["fact_sales"].collect()
    row_counts = Counter((row.tenant_id, row.sale_date) for row in original_rows)
    days_to_clear = dict(
        sorted(row_counts, key=lambda tenant_day: (row_counts[tenant_day], tenant_day))
    )
    monkeypatch.setattr(sizing, "MOST_ROWS_PER_TASK", 1)
    clear_days(stocked, facts.SALES, days_to_clear)
    _, rewrite_plan = written["fact_sales"]
    assert not get_shuffle_partitionings(rewrite_plan)
    expected_rows = (
        row for row in original_rows if row.sale_date != days_to_clear[row.tenant_id]
    )
    assert Counter(stocked["fact_sales"].collect()) == Counter(expected_rows)


def set_broadcast_row_limit(monkeypatch, row_count: int) -> None:
    monkeypatch.setattr(
        sizing, "_smallest_heap", lambda _: row_count * sizing._HEAP_PER_BROADCAST_ROW
    )


def test_expired_versions_do_not_prevent_dimension_broadcast(
    prepared, written, monkeypatch
):
    set_broadcast_row_limit(monkeypatch, dimensions.PRODUCT.current(prepared).count())
    join_product = partial(
        dimensions.PRODUCT.attach, prepared["stg_sales"], prepared, "cost_price"
    )
    assert not get_shuffle_partitionings(
        get_executed_plan(join_product())
    ) and dimensions.can_attach_without_shuffle([dimensions.PRODUCT], prepared)
    assert "Broadcast" not in get_executed_plan(join_product(on_day="batch_date"))
    assert not dimensions.can_attach_without_shuffle(
        [dimensions.PRODUCT], prepared, on_day="batch_date"
    )


@pytest.mark.parametrize("fact", facts.FACTS, ids=lambda fact: fact.name)
def test_derived_facts_shuffle_only_rows_with_duplicate_keys(
    spark, odd_dir, prepared, written, fact
):
    tables = get_derived_tables(spark, odd_dir)
    for dimension in DIMENSIONS:
        tables[dimension.table] = prepared[dimension.table]
    unshuffled_plan, _ = re.split(r"\bExchange ", get_executed_plan(tables[fact.table]))
    assert "LeftAnti" in unshuffled_plan and "FileScan" in unshuffled_plan


def test_sales_avoid_sort_merge_join_when_dimension_feeds_are_large(
    spark, odd_dir, prepared, written, monkeypatch
):
    set_broadcast_row_limit(
        monkeypatch,
        max(
            dimension.current(prepared).count() for dimension in facts.SALES.dimensions
        ),
    )
    summary_df = all_queries()["view_sales_summary"](spark, odd_dir)
    assert "SortMergeJoin" not in get_executed_plan(summary_df)
    assert_matches_reference("view_sales_summary", odd_dir, summary_df)


def test_sales_dashboard_does_not_aggregate_by_invoice(spark, odd_dir, written):
    dashboard_df = all_queries()["dashboard_sales"](spark, odd_dir)
    assert not re.search(
        r"Aggregate\(keys?=\[[^\]]*invoice_number", get_executed_plan(dashboard_df)
    )
    assert_matches_reference("dashboard_sales", odd_dir, dashboard_df)
