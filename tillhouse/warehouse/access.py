"""SQL views that enforce row-level security by tenant.

Every view of tenant data is filtered by :func:`apply_row_filter`, which Spark pushes down to the tenant's partitions.
The session has no unfiltered view of that data. Views are re-registered whenever the scope is set and whenever this
process publishes a table they depend on. Anyone who can run Python in the session can also set the scope, so a
multi-tenant application must give each tenant its own session and set the scope itself.
"""

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import layouts
from tillhouse.plans import Tables, dashboards, logs, views
from tillhouse.plans.tenants import tenant_list
from tillhouse.warehouse.tables import Warehouse

ADMIN, VIEWER, NO_ROLE = "admin", "viewer", "none"

SHARED_TABLES = ("dim_date", "dim_product", "dim_supplier")
PROTECTED_TABLES = (
    *layouts.FACTS,
    "dim_store",
    "dim_customer",
    "dim_employee",
    *layouts.MARTS,
)

VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    **{name: itemgetter(name) for name in (*SHARED_TABLES, *PROTECTED_TABLES)},
    "v_sales_detail": views.sales_detail,
    "v_daily_sales": views.daily_sales,
    "v_inventory_detail": views.inventory_detail,
    "v_latest_inventory": views.latest_inventory,
    "v_purchase_detail": views.purchase_detail,
    "v_daily_purchases": views.daily_purchases,
    "v_sales_summary": views.sales_summary,
    "v_inventory_alerts": views.inventory_alerts,
    "v_critical_stock": views.critical_stock,
    "v_customer_rfm": views.customer_rfm,
    "v_rfm_segments": views.rfm_segments,
    "v_customers_at_risk": views.customers_at_risk,
    "v_employee_performance": views.employee_performance,
    "v_employee_ranking": views.employee_ranking,
    "v_purchase_summary": views.purchase_summary,
    "v_run_log": logs.run_history,
    "v_error_log": logs.error_history,
    "v_tenants": tenant_list,
    "dashboard_sales": dashboards.sales,
    "dashboard_inventory": dashboards.inventory,
    "dashboard_customers": dashboards.customers,
    "dashboard_employees": dashboards.employees,
    "dashboard_purchases": dashboards.purchases,
}


class Principal(NamedTuple):
    """The identity used for access control. Only viewers have a ``tenant_id``."""

    role: str
    tenant_id: str = ""


ADMINISTRATOR = Principal(ADMIN)
NOBODY = Principal(NO_ROLE)


def get_tenant_column(df: DataFrame) -> str:
    """Return the name of the column used to filter rows by tenant."""
    return "viewer_id" if "viewer_id" in df.columns else "tenant_id"


def apply_row_filter(df: DataFrame, principal: Principal) -> DataFrame:
    """Return the rows a principal may see: all for an admin, their own tenant's for a viewer, and none otherwise."""
    if principal.role == VIEWER:
        return df.filter(F.col(get_tenant_column(df)) == principal.tenant_id)
    return df.filter(F.lit(principal.role == ADMIN))


class SessionViews:
    """Manages a session's temp views and the principal they are scoped to."""

    def __init__(self, tables: Tables, view_names: Iterable[str]):
        self._tables = tables
        self._tables_read: dict[str, set[str]] = {name: set() for name in view_names}
        self._reader = NOBODY
        self._registering = threading.Lock()

    def read(self, name: str, principal: Principal) -> DataFrame:
        """Build a view from the current table versions and return the rows visible to ``principal``."""
        df = VIEWS[name](_TableAccessTracker(self._tables, self._tables_read[name]))
        return df if name in SHARED_TABLES else apply_row_filter(df, principal)

    def show_to(self, principal: Principal) -> None:
        with self._registering:
            self._reader = principal
            self._register(self._tables_read)

    def withdraw(self) -> None:
        """Clear the views' scope and stop refreshing them."""
        if self._reader != NOBODY:
            self.show_to(NOBODY)
        self._reader = None

    def __call__(self, published_table: str) -> None:
        """Refresh the views that depend on the published table."""
        with self._registering:
            if self._reader is not None:
                self._register(
                    name
                    for name, dependencies in self._tables_read.items()
                    if published_table in dependencies
                )

    def _register(self, view_names: Iterable[str]) -> None:
        for name in view_names:
            self.read(name, self._reader).createOrReplaceTempView(name)


@dataclass(frozen=True)
class _TableAccessTracker:
    """A ``Tables`` wrapper that records which tables are accessed."""

    tables: Tables
    asked: set[str]

    def __getitem__(self, name: str) -> DataFrame:
        self.asked.add(name)
        return self.tables[name]


_VIEWS_BY_SESSION: dict[SparkSession, SessionViews] = {}
_VIEW_REPLACE_LOCK = threading.Lock()


def register_views(
    spark: SparkSession, tables: Tables, view_names: Iterable[str] = VIEWS
) -> SessionViews:
    """Register the named views over this session's tables and clear its scope, including for existing views."""
    session_views = SessionViews(tables, view_names)
    with _VIEW_REPLACE_LOCK:
        if spark in _VIEWS_BY_SESSION:
            _VIEWS_BY_SESSION[spark].withdraw()
        _VIEWS_BY_SESSION[spark] = session_views
    session_views.show_to(NOBODY)
    if isinstance(tables, Warehouse):
        tables.watch(session_views)
    return session_views


def set_scope(
    spark: SparkSession, tenant_id: str | None = None, *, admin: bool = False
) -> None:
    """Scope the session's views to one tenant, all tenants for an ``admin``, or no tenant if neither is given.

    This also refreshes the views to pick up data loaded by other processes.
    """
    principal = (
        ADMINISTRATOR
        if admin
        else NOBODY if tenant_id is None else Principal(VIEWER, tenant_id)
    )
    _VIEWS_BY_SESSION[spark].show_to(principal)
