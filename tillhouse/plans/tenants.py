"""Tenant registry lookups and helpers for filtering tables by tenant."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.plans import Tables


def active_tenants(registry: DataFrame) -> DataFrame:
    """Return the active tenants, whose data should be loaded."""
    return registry.filter("is_active")


def tenant_list(tables: Tables) -> DataFrame:
    """Return the tenant registry, one row per retail chain, ranked by name in ``list_rank``."""
    name_window = Window.orderBy("tenant_name", "tenant_id")
    return tables["tenants"].withColumn(
        "list_rank", F.row_number().over(name_window).cast("bigint")
    )


def find_tenant(registry: DataFrame, tenant_id: str) -> Row:
    """Look up a tenant by exact ID in the registry or a user's view of it. Raises ``LookupError`` if not found."""
    tenant = registry.filter(F.col("tenant_id") == tenant_id).first()
    if tenant is None:
        raise LookupError(f"tenant not found: {tenant_id}")
    return tenant


def get_tenant_ids(df: DataFrame) -> list[str]:
    """Collect the distinct tenant IDs in a DataFrame."""
    return [tenant_id for (tenant_id,) in df.select("tenant_id").distinct().collect()]


def filter_by_tenants(df: DataFrame, tenants: Collection[str] | None) -> DataFrame:
    """Filter to the given tenants. Returns all rows if ``tenants`` is ``None`` or the table is shared."""
    if tenants is None or "tenant_id" not in df.columns:
        return df
    return df.filter(F.col("tenant_id").isin(*tenants))


class TenantTables:
    """A ``Tables`` wrapper that applies :func:`filter_by_tenants` to each table."""

    def __init__(self, tables: Tables, tenants: Collection[str] | None):
        self._tables = tables
        self._tenants = tenants

    def __getitem__(self, name: str) -> DataFrame:
        return filter_by_tenants(self._tables[name], self._tenants)
