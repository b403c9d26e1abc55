"""Mix sources to target weights using balanced sampling.

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with probability 0.4. With
independent sampling, the word count would miss its target depending on which long documents were selected. The cube
method balances the sample so that both the word count and the document count match their expected values.

The flight phase runs on blocks of a few hundred documents from one source. Undecided units are repeatedly merged into
new blocks. The last of them join a reserved block for the landing phase, so that a leftover long document can be
balanced against documents of typical length. No task has to load an entire source.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import cube
from tillhouse.llm.scratch import Store, scratch_tables
from tillhouse.llm.texts import word_count
from tillhouse.operators.ranking import with_row_numbers
from tillhouse.operators.rows import aggregate_by, union_all, with_sql
from tillhouse.session import materialize

_MIX_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordering sources by code point with null last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    ranked = with_row_numbers(sources, [F.col("source").asc_nulls_last()], place=[])
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    budget: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
    block_documents: int = 256,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's word count ``size``, ``source_size``, source ``target``, ``copies`` and sampled words ``taken``.

    ``budget`` times the total word count is allocated across sources by weight. Each target is capped at
    ``most_copies`` times the source size, and any excess is redistributed to the other sources. The result is
    deterministic for the same rows and seed, regardless of partitioning.

    Null text has size 0, and a null source is treated like any other. Sources without a positive weight are not
    sampled. Rows with the same id, source and text (including nulls) are all counted and get the same number of copies.
    Existing columns with the five output names are overwritten, all other columns are preserved, and empty input
    produces empty output.
    """
    if budget < 0 or most_copies < 1 or block_documents < 2 * cube.MAX_LANDING_UNITS:
        raise ValueError(
            "budget must not be negative, most_copies must be positive, and blocks must not be tiny"
        )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    source = _source_key(source_column)
    doc_hash = F.xxhash64(F.lit(seed), id_column, text_column)

    with scratch_tables() as store:
        doc_sizes = docs.select(
            source.alias("source"),
            doc_hash.alias("draw"),
            word_count(text_column).alias("size"),
        )
        units = store(
            aggregate_by(
                doc_sizes, ["source", "draw"], size="MAX(size)", words="SUM(size)"
            )
        )
        weights = weights.groupBy(_source_key("source").alias("source")).agg(
            F.max("weight").alias("weight")
        )
        totals = aggregate_by(
            units,
            ["source"],
            source_size="SUM(words)",
            blocks=f"CEIL(COUNT(*) / {block_documents})",
        )
        sources = store(
            with_sql(
                totals.join(weights, "source", "left"),
                weight="GREATEST(DOUBLE(weight), 0)",
            )
        )
        units_with_targets = units.join(
            _with_targets(sources, budget, most_copies), "source"
        )
        units_with_copies = _draw_copies(
            units_with_targets, block_documents // cube.MAX_LANDING_UNITS, store
        )
        plan = materialize(
            units_with_copies.selectExpr(
                "source", "draw", *_MIX_COLUMNS[:-1], "size * copies AS taken"
            )
        )

    keyed_docs = docs.select(
        source.alias("source"), doc_hash.alias("draw"), F.struct("*").alias("doc")
    )
    passthrough_columns = (
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _MIX_COLUMNS
    )
    return keyed_docs.join(plan, ["source", "draw"]).select(
        *passthrough_columns, *_MIX_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return each row, with its columns unchanged, once per copy assigned by :func:`plan_mix`."""
    column_args = {
        "id_column": id_column,
        "source_column": source_column,
        "text_column": text_column,
    }
    nested_column_args = {param: f"doc.`{name}`" for param, name in column_args.items()}
    plan = plan_mix(
        docs.select(F.struct("*").alias("doc")),
        weights,
        **nested_column_args,
        **options,
    )
    return plan.selectExpr("doc", "EXPLODE(ARRAY_REPEAT(0, copies))").select("doc.*")


def _source_key(column: str) -> Column:
    """Encode the source as a non-null string join key."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _with_targets(sources: DataFrame, budget: float, most_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, iteratively redistributing the excess from capped sources by weight."""
    weight = F.col("weight")
    max_words = F.col("source_size") * float(most_copies)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _draw_copies(units: DataFrame, merge_factor: int, store: Store) -> DataFrame:
    """Sample the number of ``copies`` of each unit using the cube method.

    After each flight phase, the undecided units from every ``merge_factor`` blocks are merged into one block.
    """
    rate_expr = "COALESCE(TRY_DIVIDE(target, source_size), 0)"
    units = with_sql(
        units.drop("weight"),
        sure=f"FLOOR({rate_expr})",
        chance=f"{rate_expr} - FLOOR({rate_expr})",
    )
    block_id = F.expr("PMOD(draw, blocks) AS block")
    pending = units.filter("PMOD(draw, blocks) > 0")
    landing_dfs = [units.filter("PMOD(draw, blocks) = 0")]
    decided_dfs = []
    while not pending.isEmpty():
        flight_result = store(
            pending.groupBy("source", block_id).applyInArrow(
                _make_seeded_block_transform(cube.fly), units.schema
            )
        )
        decided_dfs.append(flight_result.filter("chance IN (0, 1)"))
        undecided = flight_result.filter("chance NOT IN (0, 1)")
        landing_dfs.append(undecided.filter("blocks = 1"))
        pending = with_sql(
            undecided.filter("blocks > 1"), blocks=f"CEIL(blocks / {merge_factor})"
        )
    landing_result = (
        union_all(landing_dfs)
        .groupBy("source")
        .applyInArrow(_make_seeded_block_transform(cube.settle), units.schema)
    )
    return with_sql(
        union_all([landing_result, *decided_dfs]), copies="INT(sure + chance)"
    )


def _make_seeded_block_transform(
    update_probabilities: Callable[..., np.ndarray],
) -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow transform whose RNG is seeded only from the block's units, so task retries are deterministic."""

    def transform_block(units: pa.Table) -> pa.Table:
        units = units.sort_by("draw")
        rng = np.random.default_rng([units["draw"][0].as_py() % 2**64, len(units)])
        probabilities = update_probabilities(
            units["words"].to_numpy().astype(float), units["chance"].to_numpy(), rng
        )
        return units.set_column(
            units.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    return transform_block
