"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, PII redaction, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.quality import drop_poor_quality
from tillhouse.llm.queries import (
    MIX_LIMITS,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    train_quality_model,
)
from tillhouse.llm.scratch import scratch_tables
from tillhouse.session import materialize
from tillhouse.sources.feeds import InputFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table, including null and blank texts."""
    model = train_quality_model(docs, InputFolder(spark, sf_dir)["labels"])
    return drop_poor_quality(docs, model, threshold=QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (Jaccard similarity >= 0.8, five-word shingles).

    Texts with no words are never treated as duplicates. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. Each row keeps its id and appears at most twice."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_LIMITS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and whether the ids decode to its text.

    Null texts are treated as empty, and duplicate rows are preserved.
    """
    hashed_df = docs.withColumn(
        "digest", F.xxhash64(F.coalesce("text", F.lit("")).cast("binary"))
    )
    decoded_df = bpe.encode(
        hashed_df,
        bpe.Vocabulary.load(),
        keep=("doc_id", "source", "digest"),
        and_decode=True,
    )
    return decoded_df.selectExpr(
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
        "XXHASH64(decoded) = digest AS round_trips",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mix", mix),
    ("tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = InputFolder(spark, sf_dir)["documents"]
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables() as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
