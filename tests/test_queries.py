"""Check each query that has reference SQL against it, on the sample data and on synthetic edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from comparison import assert_same_rows, open_tables, validate_result_schema

from tillhouse.queries.catalog import all_queries
from tillhouse.queries.statements import statements

REFERENCE_SQL = statements()
QUERIES = {
    name: query for name, query in all_queries().items() if name in REFERENCE_SQL
}

# Together, these queries run every sample feed through all pipeline stages.
SAMPLE_DATA_QUERIES = [name for name in QUERIES if name.startswith("refresh_")]
CASES = [(name, "odd_dir") for name in QUERIES] + [
    (name, "sample_dir") for name in SAMPLE_DATA_QUERIES
]

# Columns whose exact values are implementation-defined.
COLUMNS_NOT_IN_REFERENCE = {
    "product_key",
    "customer_key",
    "supplier_key",
    "store_key",
    "employee_key",
    "raw_data",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Queries run concurrently because a single one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, input_dir: str):
        return validate_result_schema(name, QUERIES[name](spark, input_dir)).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, results, name, tables):
    actual = results[name, tables].result()
    connection = open_tables(request.getfixturevalue(tables))
    assert_same_rows(connection, actual, REFERENCE_SQL[name])
    assert actual.num_rows > 0
    assert (
        set(actual.column_names) - set(connection.table("expected").columns)
        <= COLUMNS_NOT_IN_REFERENCE
    )
