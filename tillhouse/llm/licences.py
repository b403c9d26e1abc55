"""Detect the licence of each file in a corpus, using only native Spark SQL.

Passages that contain licence keywords are matched to templates by cosine similarity of sparse TF-IDF vectors over word
unigrams and bigrams. A file without its own notice inherits from the licence file in its nearest ancestor directory.

IDF is computed over the licences. Computing it over the corpus would downweight the terms that distinguish the corpus's
most common licence, and make a file's result depend on which other files are scanned with it.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from tillhouse.llm.scratch import scratch_tables
from tillhouse.llm.texts import sanitize_text
from tillhouse.operators.rows import (
    any_of,
    keep_first_per_key,
    lookup,
    aggregate_by,
    with_sql,
)
from tillhouse.session import materialize, shuffle_partitions

# Keywords that mark a passage as a candidate notice, and a pattern for common licence file names.
_LICENCE_KEYWORDS = "licen|copyright|rights reserved|permission|redistribut|warrant|public domain|cc by|cc0 1".split(
    "|"
)
_LICENCE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser|[0-9.]+(txt)?))?$"

# Matches a line that is blank apart from comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_WORD_PATTERN = r"[0-9]+\.[0-9]+|[\p{L}\p{N}]+"

_CONTENT_KEY = ["content", "is_licence_file"]
_MATCH_ORDER = [f"licence = '{RIGHTS_RESERVED}'", "cosine DESC"]


def scan_licences(
    files: DataFrame,
    *,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.6,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, path, ``licence``, ``cosine`` similarity, ``origin`` and declaring ``licence_path``.

    ``origin`` is ``licence_file`` or ``header`` for a notice anywhere in the file's own text, ``inherited`` for one
    from the nearest directory with a recognised licence file, or ``none``, in which case the match columns are null.
    Paths are slash-separated and must start with the repository name if the input spans multiple repositories.

    A match requires a cosine similarity of at least ``threshold``. Any licence takes precedence over a bare "all rights
    reserved" notice. Matches are then ranked by highest similarity, earliest paragraph (projects list their own licence
    before those of bundled code), longest template, and finally licence name and path. ``templates`` are broadcast, so
    keep their size in the megabyte range.

    Null text declares no licence, and a row with a null path neither inherits nor propagates one. Ids are passed
    through and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    text = sanitize_text(text_column)
    path = F.col(path_column)
    path_parts = F.filter(F.split(path, "/"), lambda part: ~part.isin("", "."))
    prepared_files = files.select(
        F.col(id_column).alias("id"),
        path.alias("path"),
        F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ).alias("directory"),
        F.coalesce(path.rlike(_LICENCE_FILE_PATTERN), F.lit(False)).alias(
            "is_licence_file"
        ),
        F.unhex(F.md5(text)).alias("content"),
        text.alias("text"),
    )
    with scratch_tables() as store:
        template_vectors = store(_build_template_vectors(files.sparkSession, templates))
        matches = store(
            _find_best_matches(
                _extract_passages(prepared_files), template_vectors, threshold
            )
        )
        scanned_files = materialize(
            lookup(
                prepared_files.drop("text"),
                matches,
                _CONTENT_KEY,
                ["licence", "cosine"],
            )
        )

    licence_files = scanned_files.filter(
        "is_licence_file AND licence IS NOT NULL AND directory IS NOT NULL"
    )
    directory_licences = keep_first_per_key(
        licence_files, ["directory"], [*_MATCH_ORDER, "licence", "path"]
    )
    licence_lookup = directory_licences.selectExpr(
        "directory AS ancestor", "STRUCT(licence, cosine, path) AS above"
    )
    ancestor_licences = lookup(
        _explode_ancestor_directories(scanned_files),
        licence_lookup,
        ["ancestor"],
        ["above"],
        how="inner",
    )
    nearest_licences = keep_first_per_key(
        ancestor_licences, ["directory"], ["depth DESC"]
    )
    return lookup(scanned_files, nearest_licences, ["directory"], ["above"]).selectExpr(
        f"id AS `{id_column}`",
        f"path AS `{path_column}`",
        "COALESCE(licence, above.licence) AS licence",
        "COALESCE(cosine, above.cosine) AS cosine",
        """CASE WHEN licence IS NOT NULL THEN IF(is_licence_file, 'licence_file', 'header')
            WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "IF(licence IS NULL, above.path, path) AS licence_path",
    )


def _has_licence_keyword(text: Column) -> Column:
    return any_of(text.contains(keyword) for keyword in _LICENCE_KEYWORDS)


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract candidate passages for each distinct file content.

    Candidates are the lines and paragraphs that contain a licence keyword, plus either those paragraphs concatenated
    or, for a licence file, the full text.
    """
    lowercased = files.select(
        "content", "is_licence_file", F.explode(F.array(F.lower("text"))).alias("text")
    )
    segmented = lowercased.filter(_has_licence_keyword(F.col("text"))).select(
        "content",
        "is_licence_file",
        F.filter(F.split("text", "\n"), _has_licence_keyword).alias("lines"),
        F.filter(F.split("text", _PARAGRAPH_BREAK_PATTERN), _has_licence_keyword).alias(
            "paragraphs"
        ),
        F.when(F.col("is_licence_file"), F.col("text")).alias("whole"),
    )
    combined_expr = "ARRAY(COALESCE(whole, ARRAY_JOIN(paragraphs, ' ')))"
    passages_expr = f"POSEXPLODE(ARRAY_DISTINCT(CONCAT(paragraphs, lines, {combined_expr}))) AS (place, passage)"
    return segmented.selectExpr("content", "is_licence_file", passages_expr).distinct()


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each unigram and bigram ``term`` in each key's ``passage``, with its sublinear term frequency ``tf``."""
    tokenized = passages.select(
        *keys, F.regexp_extract_all("passage", F.lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams_expr = "ZIP_WITH(words, SLICE(words, 2, SIZE(words)), (word, following) -> CONCAT(word, ' ', following))"
    terms = tokenized.selectExpr(
        *keys, f"EXPLODE(CONCAT(words, {bigrams_expr})) AS term"
    ).filter("term IS NOT NULL")
    return aggregate_by(terms, [*keys, "term"], tf="1 + LN(COUNT(*))")


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per template and term, with the term's ``idf`` and L2-normalized TF-IDF weight (``share``)."""
    tagged_templates = {
        name: (*variants, f"SPDX-License-Identifier: {name}")
        for name, variants in templates.items()
    }
    texts = [
        (name, text.lower())
        for name, variants in tagged_templates.items()
        for text in variants
    ]
    exploded = spark.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(texts)), "array<array<string>>"))
    )
    passages = exploded.selectExpr(
        "pos AS template", "col[0] AS licence", "col[1] AS passage"
    )

    licences_per_term = F.size(
        F.collect_set("licence").over(Window.partitionBy("term"))
    )
    terms = _compute_term_frequencies(passages, ["template", "licence"]).withColumn(
        "idf", 1 + F.ln(len(templates) / licences_per_term)
    )
    terms_with_norm = with_sql(
        terms, norm="SQRT(SUM(POW(tf * idf, 2)) OVER (PARTITION BY template))"
    )
    return terms_with_norm.selectExpr(
        "term", "idf", "template", "licence", "norm", "tf * idf / norm AS share"
    )


def _find_best_matches(
    passages: DataFrame, template_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the best ``licence`` and its ``cosine`` similarity for each file content that has a match.

    Passages are repartitioned once, before tokenization, so the aggregations over their terms need no further shuffle.
    Out-of-vocabulary terms get the minimum IDF of 1 and still contribute to the passage vector's norm.
    """
    passage_key = [*_CONTENT_KEY, "place"]
    partitioned = passages.repartition(
        shuffle_partitions(passages.sparkSession), *passage_key
    )
    terms = _compute_term_frequencies(partitioned, passage_key).join(
        F.broadcast(template_vectors.select("term", "idf").distinct()), "term", "left"
    )
    norm_expr = (
        f"SQRT(SUM(weight * weight) OVER (PARTITION BY {', '.join(passage_key)}))"
    )
    unit_vectors = with_sql(terms, weight="tf * COALESCE(idf, 1)").selectExpr(
        *passage_key, "term", f"weight / {norm_expr} AS own_share"
    )
    shared_terms = unit_vectors.join(F.broadcast(template_vectors), "term")
    similarities = aggregate_by(
        shared_terms,
        [*passage_key, "template", "licence", "norm"],
        cosine="ROUND(SUM(own_share * share), 6)",
    )
    matches = similarities.filter(F.col("cosine") >= threshold)
    best_matches = keep_first_per_key(
        matches, _CONTENT_KEY, [*_MATCH_ORDER, "place", "norm DESC", "licence"]
    )
    return best_matches.select(*_CONTENT_KEY, "licence", "cosine")


def _explode_ancestor_directories(files: DataFrame) -> DataFrame:
    """Pair each distinct ``directory`` with itself and every ``ancestor``, including the root at ``depth`` 0."""
    directories = files.filter("directory IS NOT NULL").select("directory").distinct()
    depths = directories.selectExpr(
        "directory", "EXPLODE(SEQUENCE(0, SIZE(SPLIT(directory, '/')))) AS depth"
    )
    return with_sql(depths, ancestor="SUBSTRING_INDEX(directory, '/', depth)")
