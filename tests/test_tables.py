"""Test atomic table writes, minimal file rewrites and the scratch directory."""

from dataclasses import replace
from pathlib import Path

import pytest
from made_up import TENANT_ACTIVE_FLAGS, collect_sorted_rows
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tillhouse.filesystem import Folder
from tillhouse.layouts import Layout
from tillhouse.session import materialized
from tillhouse.warehouse.tables import Table

LAYOUT = Layout(
    "test",
    "tenant_id string, n bigint",
    "key bigint",
    partition_by=("tenant_id",),
    serial="key",
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table", LAYOUT)


def numbers(spark, tenants, *values):
    df = spark.range(1).select(F.explode(F.lit(list(tenants))).alias("tenant_id"))
    return df.withColumns({"n": F.explode(F.lit(list(values))), "key": F.lit(None)})


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [
        ("tenant_id", "string"),
        ("n", "bigint"),
        ("key", "bigint"),
    ]
    assert table.read().count() == 0
    assert table.replace_where(F.lit(True)).removed.count() == 0


def test_delete_rewrites_only_affected_partitions(spark, table):
    table.append(numbers(spark, TENANT_ACTIVE_FLAGS, 1, 2))
    unaffected_files = {
        file for file in table.read().inputFiles() if "tenant_id=A/" not in file
    }
    table.replace_matching(
        numbers(spark, ["A"], 1).drop("key"), numbers(spark, ["A"], 3)
    )
    assert unaffected_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().filter("tenant_id = 'A'"), "n") == [
        (2,),
        (3,),
    ]
    assert table.read().count() == 2 * len(TENANT_ACTIVE_FLAGS)


def test_replace_tenants_deletes_tenants_with_edge_case_ids(spark, table):
    table.append(numbers(spark, TENANT_ACTIVE_FLAGS, 1))
    table.replace_tenants(
        [tenant_id for tenant_id in TENANT_ACTIVE_FLAGS if tenant_id != "a"]
    )
    assert collect_sorted_rows(table.read(), "tenant_id") == [("a",)]


def test_readers_are_isolated_from_failed_and_later_writes(spark, table):
    table.append(numbers(spark, ["A"], 1))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.overwrite(
            numbers(spark, ["A"], 2).withColumn(
                "n", F.expr("IF(n = 2, RAISE_ERROR('lost'), n)")
            )
        )
    assert collect_sorted_rows(table.read(), "n") == [(1,)]
    table.overwrite(numbers(spark, ["A"], 3))
    assert (
        collect_sorted_rows(snapshot_df, "n"),
        collect_sorted_rows(table.read(), "n"),
    ) == ([(1,)], [(3,)])
    assert any(
        load.replace(" ", "%20") in snapshot_df.inputFiles()[0]
        for load in table.unused_loads()
    )


def test_surrogate_keys_are_stable_and_never_reused(spark, table):
    table.append(numbers(spark, ["A", "B"], 1, 2))
    original_rows = collect_sorted_rows(table.read(), "n", "key")
    table.replace_where(F.expr("n = 2"))
    table.append(numbers(spark, ["A"], 3))
    *retained_rows, (_, new_key) = collect_sorted_rows(table.read(), "n", "key")
    assert retained_rows == original_rows[:2]
    assert len({key for _, key in original_rows if 0 < key < new_key}) == 4


@pytest.mark.parametrize("partition_by", [(), ("tenant_id",)])
def test_small_loads_are_compacted_and_empty_loads_are_not_committed(
    spark, tmp_path, partition_by
):
    table = Table(
        spark, f"{tmp_path}/table", replace(LAYOUT, partition_by=partition_by)
    )
    for number in range(10):
        table.append(numbers(spark, ["A"], number).coalesce(1))
        table.merge_small_loads()
        assert len(table.read().inputFiles()) < 4
    assert collect_sorted_rows(table.read(), "SUM(n)", "COUNT(DISTINCT key)") == [
        (45, 10)
    ]
    versions = sorted(Path(tmp_path, "table", "versions").iterdir())
    assert not table.append(numbers(spark, ["A"], 1).filter("n > 1"))
    assert sorted(Path(tmp_path, "table", "versions").iterdir()) == versions


def test_append_rejects_rows_missing_declared_column(spark, table):
    with pytest.raises(AnalysisException):
        table.append(numbers(spark, ["A"], 1).drop("n"))


def test_version_cannot_be_committed_twice(spark, tmp_path):
    versions = Folder(spark, tmp_path)
    versions.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        versions.create_text("1.json", "second")
    assert (versions.names(), versions.read_text("1.json")) == (["1.json"], "first")


def test_materialized_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "other").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with materialized(session.range(3)) as df:
        assert all(str(tmp_path) in file for file in df.inputFiles())
    assert list(Path(tmp_path).iterdir()) == [tmp_path / "other"]
