"""Definitions of the five dimensions built from source snapshots."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import lookup, aggregate_by
from tillhouse.operators.scd import ScdType1, ScdType2
from tillhouse.operators.sizing import is_broadcastable
from tillhouse.plans import Tables
from tillhouse.sources import specs

UNKNOWN_BRAND = "Khác"
HOME_COUNTRY = "Việt Nam"


@dataclass(frozen=True)
class Dimension:
    """A dimension's source, SCD strategy and default values for nulls."""

    source: specs.Source
    changes: ScdType1 | ScdType2
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.source.name

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def code(self) -> str:
        return self.changes.key[-1]

    def merge(
        self, staged_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge staged snapshots into the dimension in date order and fill nulls with the defaults."""
        merged_df = self.changes.merge(staged_df, existing_df)
        return merged_df.fillna(dict(self.defaults)) if self.defaults else merged_df

    def current(self, tables: Tables) -> DataFrame:
        """Return the current row for each business key."""
        return self.changes.current(tables[self.table])

    def fits_a_broadcast(self, tables: Tables, on_day: str | None = None) -> bool:
        """Check whether the rows :meth:`attach` needs can be broadcast. Expired versions count only with ``on_day``."""
        dim_df = tables[self.table]
        return is_broadcastable(dim_df) or (
            on_day is None and is_broadcastable(dim_df, "is_current")
        )

    def attach(
        self, df: DataFrame, tables: Tables, *columns: str, on_day: str | None = None
    ) -> DataFrame:
        """Left join dimension columns on the business key, which includes the tenant for tenant-scoped dimensions.

        Uses the current version, or the version effective on the date in the ``on_day`` column if given.
        """
        dim_df = (
            F.broadcast(tables[self.table])
            if self.fits_a_broadcast(tables, on_day)
            else tables[self.table]
        )
        if on_day is None:
            return lookup(df, self.changes.current(dim_df), self.changes.key, columns)
        as_of_condition = (
            f"{on_day} BETWEEN valid_from AND COALESCE(valid_through, {on_day})"
        )
        joined_df = lookup(
            df,
            dim_df,
            self.changes.key,
            [*columns, *self.changes.validity],
            where=as_of_condition,
        )
        return joined_df.drop("valid_from", "valid_through")


def can_attach_without_shuffle(
    dimensions: Iterable[Dimension], tables: Tables, on_day: str | None = None
) -> bool:
    """Check whether every dimension is broadcastable or was never loaded, so joining them needs no shuffle."""
    return all(
        dim.fits_a_broadcast(tables, on_day) or not tables[dim.table].inputFiles()
        for dim in dimensions
    )


def _compare_any_attribute(comparison: str, attributes: list[str]) -> str:
    return " OR ".join(
        f"{{current}}.{name} {comparison} {{listed}}.{name}" for name in attributes
    )


_PRODUCT_ATTRIBUTES = (
    "product_name brand category subcategory cost_price list_price sku barcode".split()
)

PRODUCT = Dimension(
    specs.PRODUCT,
    ScdType2(
        key=["product_code"],
        surrogate_key="product_key",
        attributes=_PRODUCT_ATTRIBUTES,
        # A null brand never matches the stored default, so it creates a new version in every snapshot.
        changed=f"{{listed}}.brand IS NULL OR {_compare_any_attribute('IS DISTINCT FROM', _PRODUCT_ATTRIBUTES)}",
    ),
    defaults={"brand": UNKNOWN_BRAND},
)

CUSTOMER = Dimension(
    specs.CUSTOMER,
    ScdType2(
        key=["tenant_id", "customer_code"],
        surrogate_key="customer_key",
        attributes="""full_name gender birth_date phone email address city customer_type loyalty_tier points
            member_since""".split(),
        # Changes to or from null are ignored because the comparison evaluates to null.
        changed=_compare_any_attribute(
            "<>",
            "full_name customer_type city loyalty_tier phone address email".split(),
        ),
    ),
)

SUPPLIER = Dimension(
    specs.SUPPLIER,
    ScdType1(
        key=["supplier_code"],
        surrogate_key="supplier_key",
        attributes="""supplier_name contact_name contact_title phone email address city country tax_code
            payment_terms""".split(),
        set_once={"country": HOME_COUNTRY},
    ),
)

STORE = Dimension(
    specs.STORE,
    ScdType1(
        key=["tenant_id", "store_code"],
        surrogate_key="store_key",
        attributes="""store_name store_type address ward district city region phone email manager_name open_date
            close_date is_active""".split(),
        kept_if_omitted={"store_type": specs.DEFAULT_STORE_TYPE},
    ),
)

EMPLOYEE = Dimension(
    specs.EMPLOYEE,
    ScdType1(
        key=["tenant_id", "employee_code"],
        surrogate_key="employee_key",
        attributes="""full_name gender birth_date phone email job_title department shift hire_date leave_date
            is_active""".split(),
    ),
)

DIMENSIONS = (PRODUCT, CUSTOMER, SUPPLIER, STORE, EMPLOYEE)
SCD2_DIMENSIONS = (PRODUCT, CUSTOMER)


def change_counts(staged_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count new, updated, unchanged and absent codes per snapshot, with running totals of all and inactive codes."""
    counts_df = aggregate_by(
        dimension.changes.effects(staged_df),
        [dimension.source.tenant, "batch_date"],
        rows_staged="COUNT(*)",
        rows_new="COUNT_IF(is_new)",
        rows_updated="COUNT_IF(is_updated)",
        inactive_change="SUM(inactive_change)",
    )
    cumulative_window = "OVER (PARTITION BY tenant_id ORDER BY batch_date)"
    return counts_df.selectExpr(
        f"'{dimension.name}' AS dimension",
        "tenant_id",
        "batch_date",
        "rows_new",
        "rows_updated",
        "rows_staged - rows_new - rows_updated AS rows_unchanged",
        f"SUM(rows_new) {cumulative_window} - rows_staged AS codes_absent",
        f"SUM(rows_new) {cumulative_window} AS codes_after",
        f"SUM(inactive_change) {cumulative_window} AS inactive_after",
    )


def version_history(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return version counts and date ranges for SCD Type 2 codes with more than one version."""
    history_df = aggregate_by(
        tables[dimension.table],
        [
            f"'{dimension.name}' AS dimension",
            dimension.source.tenant,
            f"{dimension.code} AS code",
        ],
        versions="COUNT(*)",
        current_versions="COUNT_IF(is_current)",
        first_effective="MIN(effective_date)",
        latest_effective="MAX(effective_date)",
        latest_expiration="MAX(expiration_date)",
    )
    return history_df.filter("versions > 1")
