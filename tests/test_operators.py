"""Tests for the generic operators: correctness against brute-force results, and behaviour under key skew."""

import random
from contextlib import contextmanager
from datetime import timedelta

import pyarrow as pa
from made_up import day, collect_sorted_rows
from pyspark.sql import functions as F

from tillhouse.functions.text import clean_text
from tillhouse.operators.ranking import (
    with_banded_row_numbers,
    with_row_numbers,
    with_running_totals,
)
from tillhouse.operators.rows import (
    covering_ranges,
    keep_first_per_key,
    lookup,
    prune_for_join,
    aggregate_by,
    with_columns_no_pushdown,
)
from tillhouse.operators.scd import ScdType2
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import SALES


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_filter_does_not_reevaluate_expensive_column(spark, capsys):
    raw_df = spark.range(10).selectExpr("STRING(id) AS code")
    cleaned_df = with_columns_no_pushdown(raw_df, {"code": clean_text("code")}).filter(
        "code IS NOT NULL AND code <> '3'"
    )
    assert get_final_plan(cleaned_df, capsys).count("upper(") == 1


def test_duplicate_keys_are_dropped_before_shuffle(spark, capsys):
    deduplicated_df = keep_first_per_key(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), ["key"], ["id DESC"]
    )
    assert collect_sorted_rows(deduplicated_df) == [(998, 0), (999, 1)]
    assert (
        "WindowGroupLimit"
        in get_final_plan(deduplicated_df, capsys).split("Exchange")[1]
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, capsys):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "STRING(IF(id % 3 = 0, 0, id % 1000)) AS code"
    )
    prices_df = aggregate_by(
        spark.range(2000).selectExpr("id", "STRING(id % 1000) AS code"),
        ["code"],
        price="MAX(id)",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        totals_df = aggregate_by(
            lookup(skewed_df, prices_df, ["code"], ["price"]),
            ["code"],
            total="SUM(price * id)",
        )
        assert "skew=true" in get_final_plan(totals_df, capsys)


def test_prune_for_join_filters_to_matching_blocks_only_within_limit(spark):
    table_df = spark.range(100)
    keys_df = spark.sql("VALUES (3), (57) AS rows(id)")
    assert collect_sorted_rows(prune_for_join(table_df, keys_df, "id DIV 10")) == [
        (n,) for n in (*range(10), *range(50, 60))
    ]
    assert prune_for_join(table_df, keys_df, "id DIV 10", most_blocks=1) is table_df


def test_feeds_are_shuffled_before_cleaning_only_when_configured(
    spark, odd_dir, capsys
):
    assert "Exchange" not in get_final_plan(
        InputFolder(spark, odd_dir).feed(SALES), capsys
    )
    with settings(spark, {"spark.tillhouse.spreadInputs": "true"}):
        assert "Exchange" in get_final_plan(
            InputFolder(spark, odd_dir).feed(SALES), capsys
        )


def test_covering_ranges_include_all_values_and_skip_gaps_within_limit(spark):
    df = spark.sql("VALUES (3), (57), (51), (9000), (NULL) AS rows(id)")
    assert covering_ranges(df, "id", "id DIV 10") == [(3, 3), (51, 57), (9000, 9000)]
    ranges = covering_ranges(spark.range(1000), "id", "id DIV 10", most_ranges=4)
    assert len(ranges) == 4 and all(
        any(low <= n <= high for low, high in ranges) for n in range(1000)
    )


def test_row_numbers_and_running_totals_match_window_functions(spark):
    """One skewed group holds most rows and many ties, so it spans several range partitions."""
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 300, id % 7, 0) AS team", "id % 3 AS month", "id % 5 AS score"
    )
    order_by = "ORDER BY score DESC, id"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_row_numbers(
            df, [F.desc("score"), "id"], overall=["team"], monthly=["team", "month"]
        )
        running_totals_df = with_running_totals(
            df, [F.desc("score"), "id"], "month", {"so_far": ["team"]}
        )
    assert collect_sorted_rows(
        ranked_df, "id", "overall", "monthly"
    ) == collect_sorted_rows(
        df,
        "id",
        *(
            f"ROW_NUMBER() OVER (PARTITION BY {partition_cols} {order_by})"
            for partition_cols in ("team", "team, month")
        ),
    )
    partition_specs = {"overall": ["team"], "monthly": ["team", "month"]}
    banded_df = with_banded_row_numbers(
        df, "STRUCT(-score, id DIV 500)", [F.desc("score"), "id"], **partition_specs
    )
    assert collect_sorted_rows(banded_df) == collect_sorted_rows(ranked_df)
    assert collect_sorted_rows(
        running_totals_df, "id", "so_far"
    ) == collect_sorted_rows(
        df, "id", f"SUM(month) OVER (PARTITION BY team {order_by})"
    )


def test_scd2_merge_matches_sequential_updates(spark):
    rng = random.Random(3)
    updates = [
        {
            "code": code,
            "batch_date": day(day_number),
            "city": rng.choice(["X", "Y", None]),
            "note": day_number,
        }
        for day_number in range(1, 9)
        for code in range(40)
        if rng.random() < 0.7
    ]
    expected, current_versions = [], {}
    for row in updates:
        version = current_versions.get(row["code"])
        if version and (None in (version[3], row["city"]) or version[3] == row["city"]):
            continue
        if version:
            version[2] = row["batch_date"] - timedelta(1)
        current_versions[row["code"]] = [
            row["code"],
            row["batch_date"],
            None,
            row["city"],
            row["note"],
        ]
        expected.append(current_versions[row["code"]])

    scd = ScdType2(
        ["code"], "key", ["city", "note"], changed="{current}.city <> {listed}.city"
    )
    versions_df = scd.merge(spark.createDataFrame(pa.Table.from_pylist(updates)))
    actual = collect_sorted_rows(
        versions_df, "code", "effective_date", "expiration_date", "city", "note"
    )
    assert actual == sorted(map(tuple, expected))
