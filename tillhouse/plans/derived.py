"""Derive warehouse tables from the feeds on demand, without a stored warehouse."""

import threading
from collections import ChainMap
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.layouts import LAYOUTS
from tillhouse.operators.rows import with_sql
from tillhouse.operators.sizing import (
    exceeds_single_task,
    materialize_if_large,
    count_input_rows,
)
from tillhouse.plans import Tables, customers, facts, marts
from tillhouse.plans.calendar import calendar
from tillhouse.plans.dimensions import CUSTOMER, DIMENSIONS, Dimension
from tillhouse.plans.staging import (
    stage,
    stage_split_by_uniqueness,
    stage_range_partitioned,
)
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import SOURCES, Source

# The builder for each mart, which takes the fact and dimension tables and an as-of date.
MARTS: dict[str, Callable[[Tables, date], DataFrame]] = {
    "sales_summary": lambda tables, _: marts.sales_summary(tables),
    "inventory_alerts": lambda tables, _: marts.inventory_alerts(tables),
    "customer_rfm": customers.customer_rfm,
    "employee_performance": lambda tables, _: marts.employee_performance(tables),
    "purchase_summary": lambda tables, _: marts.purchase_summary(tables),
}

# Upstream dependencies of the tables with several expensive inputs. These are opened and planned concurrently.
_DEPENDENCIES = {
    "fact_sales": (
        "stg_sales",
        "dim_product",
        "dim_store",
        "stg_customer",
        "dim_employee",
    ),
    "fact_inventory": ("stg_inventory", "dim_product", "dim_store"),
    "fact_purchases": ("stg_purchase", "dim_product", "dim_store", "dim_supplier"),
    "inventory_alerts": ("fact_inventory", "fact_sales"),
    "customer_rfm": ("fact_sales",),
}


class DerivedTables:
    """Expose each table as a lazy plan over the feeds, equivalent to loading all batches.

    A query reads and cleans only the columns that it needs. Duplicate rows and dimensions are materialized to the
    scratch folder only for large feeds. Surrogate keys are null.
    Names that are not warehouse tables, such as ``tenants``, are read from the input folder.
    """

    def __init__(self, inputs: InputFolder, as_of: date):
        self._inputs = inputs
        self._as_of = as_of
        self._plans: dict[str, DataFrame] = {}
        self._computed: dict[str, DataFrame] = {}
        self._recipes: dict[str, Callable[[], DataFrame]] = {
            "dim_date": partial(calendar, inputs.spark),
            **{
                source.staging_table: partial(self._staged, source)
                for source in SOURCES
            },
            **{
                dimension.table: partial(self._dimension, dimension)
                for dimension in DIMENSIONS
            },
            **{fact.table: partial(self._fact, fact) for fact in facts.FACTS},
            **{name: partial(self._mart, name) for name in MARTS},
        }
        self._planning = {name: threading.Lock() for name in self._recipes}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._computed:
            return self._computed[name]
        if name not in self._recipes:
            return self._inputs[name]
        with self._planning[name]:
            if name not in self._plans:
                self._plans[name] = LAYOUTS[name].declared_columns(
                    self._recipes[name]()
                )
        return self._plans[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Register a materialized copy of the table, to be read instead of deriving it."""
        self._computed[name] = df

    def prepare(self, *names: str) -> "DerivedTables":
        """Open the inputs of these tables and build their plans concurrently."""
        run_concurrently(
            self._inputs.spark, [partial(self.__getitem__, name) for name in names]
        )
        return self

    def compute_once(self, *names: str) -> "DerivedTables":
        """Eagerly materialize these tables to the scratch folder for reuse by downstream plans."""

        def materialize_table(name: str) -> None:
            self[name] = materialize(self[name])

        run_concurrently(
            self._inputs.spark, [partial(materialize_table, name) for name in names]
        )
        return self

    def inputs_of(self, name: str) -> Tables:
        """Return the input tables for a fact or mart.

        Sales facts and the customer mart only check that a customer exists. Every staged customer code has a current
        version, so they skip contact data cleaning and SCD versioning.
        """
        self.prepare(*_DEPENDENCIES.get(name, ()))
        if name not in ("fact_sales", "customer_rfm"):
            return self
        customer_codes = materialize_if_large(
            self["stg_customer"].select(*CUSTOMER.changes.key).distinct()
        )
        known_customers = with_sql(
            customer_codes, customer_key="BIGINT(NULL)", is_current="TRUE"
        )
        return ChainMap(self._computed, {CUSTOMER.table: known_customers}, self)

    def _staged(self, source: Source) -> DataFrame:
        return stage(self._inputs.feed(source), source)

    def _dimension(self, dimension: Dimension) -> DataFrame:
        """Build a dimension. Business keys repeat in the feed, so it may be broadcastable even if the feed is not."""
        return materialize_if_large(
            dimension.merge(self[dimension.source.staging_table])
        )

    def _fact(self, fact: facts.Fact) -> DataFrame:
        """Build a fact table.

        A large feed's duplicates are range-partitioned by the fact key, which colocates them within and across batches.
        """
        tables = self.inputs_of(fact.table)
        source = fact.source
        staged = None
        if source.staging_table not in self._computed:
            feed = self._inputs.feed(source)
            if exceeds_single_task(count_input_rows(feed)):
                if splits := stage_split_by_uniqueness(feed, source, source.owner):
                    return facts.build_fact_table_from_split(*splits, fact, tables)
                staged = stage_range_partitioned(feed, source, source.owner)
        return facts.build_fact_table(
            tables[source.staging_table] if staged is None else staged, fact, tables
        )

    def _mart(self, name: str) -> DataFrame:
        return MARTS[name](self.inputs_of(name), self._as_of)
