"""Licence detection from each file's own notice, falling back to the licence file in its nearest ancestor folder.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors. IDF is computed from the templates, so
terms that distinguish licences get the most weight and a file's score is independent of the other files.
Only built-in Spark expressions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from starcast.llm.corpus import deduplicate_by_key
from starcast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from starcast.operators.joins import salted_join
from starcast.operators.layout import repartition_if_small
from starcast.runtime import materialise

TERM_PATTERN = r"\d++(?:\.\d++)?|\p{L}++"
NOTICE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]e|copyright|rights reserved|public domain|permission|redistribut"
)
LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+|\.lesser)?(?:\.(?:txt|md|rst))?$"
COMMENT_HEADER_PATTERN = (
    r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%).*+))++"
)
HEADER_WINDOW_CHARS = 300
NEGATION_PATTERN = (
    r"(?i)(?:not|never|no longer|n['’]t)\s++(?:be\s++)?(?:licen[cs]ed|released|distributed|available|covered)\s++"
    r"(?:under|by)\b(?:[^.,;!?\n]|\.\d|, version)*+"
)
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK = r"[.!?]\s(?!\d)"
MAX_TEMPLATE_CHARACTERS = 16 << 20


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``inherited_from`` and ``mentioned`` for each file.

    ``files`` holds documents with a ``path`` column. A licence grant in the file's own header takes precedence.
    Otherwise the file inherits from the nearest folder with a licence file, whose id is returned as ``inherited_from``.
    An unrecognised licence file still shadows those in parent folders. A notice in the body, or a bare "all rights
    reserved", applies only if no known licence is inherited. ``mentioned`` is always the best match in the body, such
    as the licence of a bundled component.

    A null text matches no notice, and a null path inherits nothing. A very long text is split once, in a single task.
    """
    files = deduplicate_by_key(files.select("doc_id", "path", "text"))
    notices = match_notices(repartition_if_small(files), templates, min_cosine)
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    folder = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    file_matches = materialise(
        files.select("doc_id", "path", folder.alias("folder")).join(
            notices, "doc_id", "left"
        )
    )
    with_license_file = salted_join(
        file_matches, _find_nearest_license_files(file_matches), ["folder"], "left"
    )
    header = col("header")
    body = col("body")
    license_file = col("governor")
    inherited = when(
        license_file["license"].isNotNull(), license_file.dropFields("doc_id")
    )
    grants = [
        when(match["license"] != ALL_RIGHTS_RESERVED, match) for match in (header, body)
    ]
    resolved = coalesce(grants[0], inherited, grants[1], header, body)
    is_inherited = (
        grants[0].isNull()
        & (inherited.isNotNull() | resolved.isNull())
        & (license_file["doc_id"] != col("doc_id"))
    )
    return with_license_file.select(
        "doc_id",
        "path",
        *[resolved[name].alias(name) for name in ("license", "cosine")],
        when(is_inherited, license_file["doc_id"]).alias("inherited_from"),
        body["license"].alias("mentioned"),
    )


def match_notices(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the ``doc_id`` of each matching file, with the best (license, cosine) in its ``header`` and ``body``.

    Any grant outranks a bare "all rights reserved", which often precedes one. Ties are broken by licence name.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates are broadcast, and must hold 1 to {MAX_TEMPLATE_CHARACTERS:,} characters."
        )
    template_index = _build_template_index(files, templates)
    passage_keys = ["doc_id", "passage", "is_header"]
    unseen_idf = lit(1 + math.log(1 + len(templates)))
    term_frequencies = _compute_term_frequencies(
        _extract_candidate_passages(files), passage_keys
    ).join(broadcast(template_index), "term", "left")
    vectors = _l2_normalise(
        term_frequencies, col("tf") * coalesce("idf", unseen_idf), passage_keys
    )
    weight_pairs = vectors.select(
        *passage_keys, col("weight").alias("own_weight"), inline("postings")
    )
    cosine = F.round(F.sum(col("own_weight") * col("weight")), 9)
    scores = weight_pairs.groupBy(*passage_keys, "template", "license").agg(
        cosine.alias("cosine")
    )
    match = struct("license", "cosine")
    sort_key = struct(col("license") == ALL_RIGHTS_RESERVED, -col("cosine"), "license")
    sections = {"header": col("is_header"), "body": ~col("is_header")}
    best_matches = [
        min_by(match, when(in_section, sort_key)).alias(name)
        for name, in_section in sections.items()
    ]
    return (
        scores.where(col("cosine") >= min_cosine).groupBy("doc_id").agg(*best_matches)
    )


def _extract_candidate_passages(files: DataFrame) -> DataFrame:
    """Extract the whole licence files, comment headers, paragraphs, sentences and lines that contain a notice keyword.

    ``is_header`` is true for passages in a licence file, and for those that start within the leading comment or the
    first ``HEADER_WINDOW_CHARS`` characters. Negated clauses such as "not licensed under ..." are removed first.
    """
    text = col("text")
    is_license_file = col("path").rlike(LICENSE_FILE_PATTERN).eqNullSafe(True)
    header_comment = regexp_extract(text, COMMENT_HEADER_PATTERN, 0)
    passages = concat(
        array(when(is_license_file, text), header_comment),
        split(text, PARAGRAPH_BREAK),
        split(text, f"{PARAGRAPH_BREAK}|{SENTENCE_BREAK}"),
        split(text, rf"\n|{SENTENCE_BREAK}"),
    )
    notices = array_distinct(
        F.filter(passages, lambda passage: passage.rlike(NOTICE_KEYWORD_PATTERN))
    )

    def to_passage_struct(notice: Column, index: Column) -> Column:
        is_header = is_license_file | left(text, col("head") + length(notice)).contains(
            notice
        )
        return struct(
            index.alias("passage"), is_header.alias("is_header"), notice.alias("text")
        )

    candidate_files = files.where(text.rlike(NOTICE_KEYWORD_PATTERN)).withColumn(
        "text", regexp_replace(text, NEGATION_PATTERN, "")
    )
    with_header_length = candidate_files.withColumn(
        "head", greatest(length(header_comment), lit(HEADER_WINDOW_CHARS))
    )
    return with_header_length.select(
        "doc_id", inline(transform(notices, to_passage_struct))
    )


def _compute_term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    terms = texts.select(
        *keys,
        explode(regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0)).alias("term"),
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _l2_normalise(terms: DataFrame, weight: Column, keys: list[str]) -> DataFrame:
    return terms.withColumn(
        "weight", weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(keys)))
    )


def _build_template_index(
    files: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of the templates, with one row per ``term`` holding its ``idf`` and ``postings``."""
    template_array = array(
        [
            struct(lit(name).alias("license"), lit(text).alias("text"))
            for name, text in templates
        ]
    )
    template_rows = files.sparkSession.range(0, 1, 1, 1).select(
        posexplode(template_array).alias("template", "entry")
    )
    term_frequencies = _compute_term_frequencies(
        template_rows.select("template", "entry.*"), ["template", "license"]
    )
    idf = 1 + log(
        (1 + len(templates)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    vectors = _l2_normalise(
        term_frequencies.withColumn("idf", idf), col("tf") * col("idf"), ["template"]
    )
    postings = collect_list(struct("template", "license", "weight"))
    return vectors.groupBy("term", "idf").agg(postings.alias("postings"))


def _find_nearest_license_files(file_matches: DataFrame) -> DataFrame:
    """Map each ``folder`` to its nearest licence file (``governor``), taking the highest-scoring if there are several."""
    sort_key = struct(-zeroifnull("header.cosine"), "doc_id")
    best_license_file = min_by(
        struct("doc_id", "header.license", "header.cosine"), sort_key
    )
    license_files_by_folder = file_matches.where(
        col("path").rlike(LICENSE_FILE_PATTERN)
    ).groupBy(col("folder").alias("ancestor"))
    folders = file_matches.select("folder").dropna().distinct()
    depths = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = depths.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    licensed_ancestors = salted_join(
        ancestors,
        license_files_by_folder.agg(best_license_file.alias("governor")),
        ["ancestor"],
        "inner",
    )
    return licensed_ancestors.groupBy("folder").agg(
        max_by("governor", "depth").alias("governor")
    )
