"""Queries that run each operator with its production settings on a full table from an input folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.jaccard import jaccard_components
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.personal_data import BASE_KINDS, find_personal_data
from tillhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tillhouse.llm.secret_scan import BASE_RULES, find_secrets
from tillhouse.llm.vector_copies import link_near_duplicate_vectors
from tillhouse.sources.feeds import InputFolder

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_LIMITS = {"budget": 1.5, "most_copies": 2}


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and near-duplicate group (Jaccard similarity >= 0.85)."""
    return jaccard_components(
        InputFolder(spark, sf_dir)["documents"], width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was ``held_out`` from training."""
    inputs = InputFolder(spark, sf_dir)
    docs = inputs["documents"]
    scored = score_quality(
        docs, train_quality_model(docs, inputs["labels"]), threshold=QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for emails, IP addresses, cards and phone numbers."""
    return _summarize_spans(
        find_personal_data(InputFolder(spark, sf_dir)["documents"]), BASE_KINDS
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = InputFolder(spark, sf_dir)["embeddings"]
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def embedding_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count, near-duplicate group (cosine similarity >= 0.95) and ``kept`` flag."""
    return link_near_duplicate_vectors(
        InputFolder(spark, sf_dir)["embeddings"], threshold=0.95
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size, using each at most twice."""
    docs = InputFolder(spark, sf_dir)["documents"]
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_LIMITS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    decoded = bpe.encode(
        InputFolder(spark, sf_dir)["documents"], bpe.Vocabulary.load(), and_decode=True
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest for assignments, access keys and hex keys."""
    return _summarize_spans(
        find_secrets(InputFolder(spark, sf_dir)["documents"]),
        [rule.kind for rule in BASE_RULES],
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(InputFolder(spark, sf_dir)["pages"]).select(
        "page_id", "url", "text", "n_chars"
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out 20% of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _summarize_spans(scanned_docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
