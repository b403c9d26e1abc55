"""Slowly changing dimensions (SCD): merge any number of dated batches into a stored dimension in one pass.

``updates`` has one row per key and ``batch_date``. Each key therefore has at most one row per batch date,
however often it is duplicated in the raw feed. New rows are returned with a null surrogate key, which is
assigned when the table is written.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScdType1:
    """SCD Type 1: one row per key, with the values of its latest update.

    ``set_once`` attributes keep their first value, and ``kept_if_omitted`` attributes their latest non-null value.
    Both map an attribute to the default that replaces null.
    """

    key: Sequence[str]
    surrogate_key: str
    attributes: Sequence[str]
    set_once: Mapping[str, str] = field(default_factory=dict)
    kept_if_omitted: Mapping[str, str] = field(default_factory=dict)

    validity = ("created_date AS valid_from", "DATE(NULL) AS valid_through")

    def current(self, dimension: DataFrame) -> DataFrame:
        return dimension

    def merge(self, updates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Upsert ``updates`` into the dimension, maintaining ``created_date`` and ``updated_date``."""
        entries = updates.selectExpr(
            *self.key,
            f"BIGINT(NULL) AS {self.surrogate_key}",
            *self.attributes,
            "batch_date AS created_date",
            "batch_date AS updated_date",
            "TRUE AS is_listed",
        )
        if existing is not None:
            entries = entries.unionByName(
                existing.withColumn("is_listed", F.lit(False))
            )

        latest_first = f"PARTITION BY {', '.join(self.key)} ORDER BY updated_date DESC, is_listed DESC"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

        def aggregate_over_key(aggregate: str, default: str | None = None) -> Column:
            value = F.expr(f"{aggregate} OVER ({latest_first} {unbounded_frame})")
            return F.coalesce(value, F.lit(default))

        merged = entries.withColumns(
            {
                self.surrogate_key: aggregate_over_key(f"MAX({self.surrogate_key})"),
                "created_date": aggregate_over_key("MIN(created_date)"),
                **{
                    name: aggregate_over_key(
                        f"MIN_BY({name}, (is_listed, created_date))", default
                    )
                    for name, default in self.set_once.items()
                },
                **{
                    name: aggregate_over_key(f"FIRST({name}) IGNORE NULLS", default)
                    for name, default in self.kept_if_omitted.items()
                },
                "is_latest": F.expr(f"LAG(is_listed) OVER ({latest_first}) IS NULL"),
            }
        )
        return merged.filter("is_latest").drop("is_listed", "is_latest")

    def effects(self, updates: DataFrame) -> DataFrame:
        """Classify each update by its effect on an initially empty dimension; see :meth:`ScdType2.effects`."""
        over_clause = f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY batch_date)"
        inactive_flag = "INT(NOT is_active)" if "is_active" in self.attributes else "0"
        return updates.selectExpr(
            *self.key,
            "batch_date",
            f"LAG(batch_date) {over_clause} IS NULL AS is_new",
            f"LAG(batch_date) {over_clause} IS NOT NULL AS is_updated",
            f"{inactive_flag} - LAG({inactive_flag}, 1, 0) {over_clause} AS inactive_change",
        )


@dataclass(frozen=True)
class ScdType2:
    """SCD Type 2: a key gets a new version whenever ``changed`` holds between its current version and an update.

    ``changed`` is a SQL condition over ``{current}.attribute`` and ``{listed}.attribute`` (the incoming value);
    null counts as false.
    """

    key: Sequence[str]
    surrogate_key: str
    attributes: Sequence[str]
    changed: str

    validity = ("effective_date AS valid_from", "expiration_date AS valid_through")

    def current(self, dimension: DataFrame) -> DataFrame:
        return dimension.filter("is_current")

    def merge(self, updates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Apply ``updates`` and return all versions, with ``effective_date``, ``expiration_date`` and ``is_current``.

        Existing versions and their surrogate keys are preserved. An update on a version's effective date overwrites
        its attributes in place.
        """
        add_next_day = (
            "(version, i) -> STRUCT(version, GET(versions, i + 1).day AS next_day)"
        )
        df = self._histories(updates, existing).selectExpr(
            *self.key, f"INLINE(TRANSFORM(versions, {add_next_day}))"
        )
        return df.selectExpr(
            *self.key,
            "version.day AS effective_date",
            f"version.surrogate_key AS {self.surrogate_key}",
            "version.attributes.*",
            "DATE_SUB(next_day, 1) AS expiration_date",
            "next_day IS NULL AS is_current",
        )

    def effects(self, updates: DataFrame) -> DataFrame:
        """Classify each update by its effect on an initially empty dimension.

        A row is flagged ``is_new``, ``is_updated`` or neither. ``inactive_change`` is its contribution to the change
        in the number of inactive keys.
        """
        df = self._histories(updates, None).selectExpr(
            *self.key,
            "versions.day AS opened",
            "POSEXPLODE(entries.day) AS (position, batch_date)",
        )
        return df.selectExpr(
            *self.key,
            "batch_date",
            "position = 0 AS is_new",
            "position > 0 AND ARRAY_CONTAINS(opened, batch_date) AS is_updated",
            "0 AS inactive_change",
        )

    def _histories(self, updates: DataFrame, existing: DataFrame | None) -> DataFrame:
        """Return one row per key, with its ``entries`` in date order and the ``versions`` that they create.

        Change detection compares an update with the latest version rather than with the previous update.
        A window function cannot express that, so each key's entries are reduced in order with ``AGGREGATE``.
        """

        def to_entries(df: DataFrame, date_col: str, surrogate_key: str) -> DataFrame:
            entry = f"""STRUCT(
                {date_col} AS day, {surrogate_key} IS NULL AS is_listed, {surrogate_key} AS surrogate_key,
                STRUCT({", ".join(self.attributes)}) AS attributes)"""
            return df.selectExpr(*self.key, f"{entry} AS entry")

        entries = to_entries(updates, "batch_date", "BIGINT(NULL)")
        if existing is not None:
            entries = entries.union(
                to_entries(existing, "effective_date", self.surrogate_key)
            )

        last = "ELEMENT_AT(opened, -1)"
        versions_expr = f"""AGGREGATE(SLICE(entries, 2, SIZE(entries)), SLICE(entries, 1, 1), (opened, entry) -> CASE
            WHEN entry.day = {last}.day THEN CONCAT(SLICE(opened, 1, SIZE(opened) - 1), ARRAY(STRUCT(
                entry.day AS day, entry.is_listed AS is_listed, {last}.surrogate_key AS surrogate_key,
                entry.attributes AS attributes)))
            WHEN NOT entry.is_listed OR ({self.changed.format(current=f"{last}.attributes", listed="entry.attributes")})
                THEN CONCAT(opened, ARRAY(entry))
            ELSE opened END)"""
        histories = entries.groupBy(*self.key).agg(
            F.expr("SORT_ARRAY(COLLECT_LIST(entry)) AS entries")
        )
        return histories.withColumn("versions", F.expr(versions_expr))
