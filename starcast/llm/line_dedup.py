"""Boilerplate line removal by log template mining with a fixed-depth parse tree (based on Drain, He et al., 2017).

The tree routes a line by its token count and then by its leading tokens. Within a leaf, a line's template consists of
its most frequent (position, token) pairs; the other positions are variable fields, however often their values recur.
Aggregate counts replace a log parser's incremental updates, so the result does not depend on row order. A variant is a
distinct whitespace-normalised line, identified by ``VARIANT_KEYS``. Only built-in Spark expressions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from starcast.llm.corpus import deduplicate_by_key, normalize_whitespace, select_texts
from starcast.operators.joins import join_dimension, salted_join
from starcast.runtime import materialise

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
VARIANT_KEYS = ["leaf", "wording"]
TEMPLATE_KEYS = ["leaf", "template"]


def remove_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    min_similarity: float = 0.7,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents.

    With ``keep_first``, a template's lines are kept in the document with the smallest id, so one copy of a heavily
    duplicated text remains. Texts are split on line feeds, and blank lines are kept. No document is dropped: its text
    may become empty, and a null text stays null. Other columns are preserved, and ``n_lines_removed`` is added or
    replaced.
    """
    parsed = materialise(
        extract_line_templates(
            select_texts(docs), min_documents, leading_tokens, min_similarity
        )
    )
    template_stats = parsed.groupBy(TEMPLATE_KEYS).agg(
        count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first")
    )
    recurring = salted_join(
        parsed,
        template_stats.where(col("n_docs") >= min_documents),
        TEMPLATE_KEYS,
        "inner",
    )
    lines_to_remove = (
        recurring.where(col("doc_id") > col("first")) if keep_first else recurring
    )
    removals_by_doc = lines_to_remove.groupBy("doc_id").agg(
        collect_list("line_no").alias("doomed")
    )

    rows = (
        deduplicate_by_key(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(removals_by_doc, "doc_id", "left")
    )
    rows = rows.withColumn(
        "lines", when(col("doomed").isNotNull(), split("row.text", "\n"))
    )
    retained_line_nos = array_except(
        sequence(lit(0), array_size("lines") - 1), "doomed"
    )
    text = coalesce(
        array_join(
            transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
        ),
        "row.text",
    )
    n_removed = coalesce(array_size("doomed"), lit(0))
    cleaned = col("row").withField("text", text).withField("n_lines_removed", n_removed)
    return rows.select(cleaned.alias("row")).select("row.*")


def extract_line_templates(
    texts: DataFrame, min_documents: int, leading_tokens: int, min_similarity: float
) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and the ``leaf`` and ``template`` hashes of each line in a frequent leaf.

    A leaf is frequent if it has at least ``min_documents`` lines. All tokens containing a digit are treated as equal.
    Lines with the same template match on at least a ``min_similarity`` fraction of their tokens, including at least
    one token without a digit. Any other line is its own template.
    """
    lines = materialise(_route_lines_to_leaves(texts, leading_tokens))
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .where(col("count") >= min_documents)
        .select("leaf")
    )
    candidates = materialise(salted_join(lines, frequent_leaves, ["leaf"], "inner"))
    templates = _find_shared_templates(
        materialise(_fields(candidates, texts)),
        min_documents,
        leading_tokens,
        min_similarity,
    )
    parsed = salted_join(candidates, templates, VARIANT_KEYS, "left")
    return parsed.select(
        "doc_id", "line_no", "leaf", coalesce("template", "wording").alias("template")
    )


def _find_shared_templates(
    fields: DataFrame, min_documents: int, leading_tokens: int, min_similarity: float
) -> DataFrame:
    """Return the ``template`` of each variant whose template has a support of at least ``min_documents``.

    Other lines in a leaf can make a rare template's variable values more frequent than its fixed tokens. Unmatched
    lines are therefore recounted on their own and retried with a wider search until their leaf yields no new template.
    """
    results = []
    proposed = materialise(
        _assign_templates_by_top_tokens(
            _rank_tokens_by_frequency(fields, min_documents, min_similarity)
        )
    )
    while True:
        shared_flags = proposed.groupBy(TEMPLATE_KEYS).agg(
            (F.sum("n_docs") >= min_documents).alias("is_shared")
        )
        flagged = materialise(
            salted_join(proposed, shared_flags, TEMPLATE_KEYS, "inner")
        )
        can_retry = bool_or("is_shared") if results else lit(True)
        results.append(flagged.where("is_shared").select(*VARIANT_KEYS, "template"))
        n_unmatched = F.sum(when(~col("is_shared"), col("n_docs")))
        leaves = flagged.groupBy("leaf").agg(
            (can_retry & (n_unmatched >= min_documents)).alias("is_open")
        )
        active_leaves = materialise(leaves.where("is_open").select("leaf"))
        if active_leaves.isEmpty():
            return reduce(DataFrame.union, results)
        unmatched = join_dimension(
            flagged.where(~col("is_shared")), active_leaves, "leaf", "inner"
        )
        fields = unmatched.select(
            *VARIANT_KEYS, "n_docs", "n_tokens", inline("ranked")
        ).drop("rarity")
        ranked = materialise(
            _rank_tokens_by_frequency(fields, min_documents, min_similarity)
        )
        proposed = materialise(
            _assign_templates_by_token_run(ranked, min_documents, leading_tokens)
        )


def _rank_tokens_by_frequency(
    fields: DataFrame, min_documents: int, min_similarity: float
) -> DataFrame:
    """Rank each variant's recurring tokens by descending frequency, keeping variants with at least ``n_fixed`` of them."""
    support = fields.groupBy("leaf", "field").agg(F.sum("n_docs").alias("support"))
    recurring = salted_join(
        fields,
        support.where(col("support") >= min_documents),
        ["leaf", "field"],
        "inner",
    )
    ranked = sort_array(
        collect_list(
            struct((-col("support")).alias("rarity"), "position", "field", "is_word")
        )
    )
    variants = recurring.groupBy(*VARIANT_KEYS, "n_docs", "n_tokens").agg(
        ranked.alias("ranked")
    )
    # Round before ceil, because floating-point error puts a product such as 0.28 * 25 just above the integer.
    n_fixed = greatest(ceil(F.round(col("n_tokens") * min_similarity, 9)), lit(1)).cast(
        "int"
    )
    is_similar = (size("ranked") >= n_fixed) & array_contains("ranked.is_word", True)
    return variants.where(is_similar).withColumn("n_fixed", n_fixed)


def _assign_templates_by_top_tokens(variants: DataFrame) -> DataFrame:
    """Assign each variant a ``template`` built from its most frequent word and its most frequent other tokens."""
    top_word = get(F.filter("ranked", lambda token: token["is_word"]), 0)["field"]
    other_tokens = F.slice(
        array_remove(col("ranked.field"), top_word), 1, col("n_fixed") - 1
    )
    return variants.withColumn("template", top_word.bitwiseXOR(_combined(other_tokens)))


def _assign_templates_by_token_run(
    variants: DataFrame, min_documents: int, leading_tokens: int
) -> DataFrame:
    """Assign each variant the highest-support ``template`` built from its leading tokens and a run of its other tokens.

    A template's fixed tokens have similar frequencies, so they are adjacent in rank. Runs form a circular sliding
    window whose rolling hash swaps one token per step, which keeps the cost linear in the line length.
    """
    leading = F.filter("ranked", lambda token: token["position"] < leading_tokens)
    rest = F.filter("ranked", lambda token: token["position"] >= leading_tokens)
    split_variants = variants.withColumns(
        {"leading": leading, "rest": rest, "width": col("n_fixed") - size(leading)}
    )
    width = col("width")
    first_run = F.slice("rest", 1, col("width"))
    initial_tokens = concat("leading", first_run)
    incoming_tokens = concat(F.slice("rest", width + 1, size("rest")), first_run)
    swaps = arrays_zip(col("rest").alias("old"), incoming_tokens.alias("new"))
    steps = split_variants.where(width > 0).select(
        *VARIANT_KEYS,
        "n_docs",
        _combined(initial_tokens["field"]).alias("first"),
        size(array_remove(initial_tokens["is_word"], False)).alias("n_words"),
        F.slice(swaps, 1, when(width < size("rest"), size("rest")).otherwise(1)).alias(
            "exchanges"
        ),
    )
    steps = steps.select(
        *VARIANT_KEYS,
        "n_docs",
        "first",
        "n_words",
        posexplode("exchanges").alias("step", "swap"),
    )
    cumulative_window = (
        Window.partitionBy(VARIANT_KEYS)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hash_delta = bit_xor(col("swap.old.field").bitwiseXOR(col("swap.new.field"))).over(
        cumulative_window
    )
    word_count_delta = F.sum(
        col("swap.new.is_word").cast("int") - col("swap.old.is_word").cast("int")
    ).over(cumulative_window)
    runs = steps.withColumns(
        {
            "template": col("first").bitwiseXOR(hash_delta),
            "n_words": col("n_words") + word_count_delta,
        }
    )
    runs = materialise(
        runs.where(col("n_words") > 0).select(*VARIANT_KEYS, "n_docs", "template")
    )
    shared_templates = (
        runs.groupBy(TEMPLATE_KEYS)
        .agg(F.sum("n_docs").alias("support"))
        .where(col("support") >= min_documents)
    )
    best_template = F.max(struct("support", "template"))["template"]
    assignments = (
        salted_join(runs, shared_templates, TEMPLATE_KEYS, "inner")
        .groupBy(VARIANT_KEYS)
        .agg(best_template.alias("template"))
    )
    return variants.join(assignments, VARIANT_KEYS, "left").withColumn(
        "template", coalesce("template", "wording")
    )


def _combined(field_hashes: Column) -> Column:
    return aggregate(
        field_hashes,
        lit(0).cast("bigint"),
        lambda acc, field_hash: acc.bitwiseXOR(field_hash),
    )


def _mask_numeric_tokens(line: Column) -> Column:
    return regexp_replace(line, TOKEN_WITH_DIGIT, WILDCARD)


def _route_lines_to_leaves(texts: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with hashes of its parse tree ``leaf`` and its normalised text (``wording``)."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(col("line").rlike(r"\S")).withColumn(
        "line", normalize_whitespace(col("line"))
    )
    leaf = xxhash64(
        size(split("line", " ")),
        _mask_numeric_tokens(substring_index("line", " ", leading_tokens)),
    )
    return lines.select(
        "doc_id", "line_no", leaf.alias("leaf"), xxhash64("line").alias("wording")
    )


def _fields(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Explode each variant into one row per token position, reading tokens from the first document that contains it."""
    doc_occurrences = candidates.groupBy(*VARIANT_KEYS, "doc_id").agg(
        F.min("line_no").alias("line_no")
    )
    variants = doc_occurrences.groupBy(VARIANT_KEYS).agg(
        count("*").alias("n_docs"),
        F.min("doc_id").alias("doc_id"),
        min_by("line_no", "doc_id").alias("line_no"),
    )
    variants_by_doc = variants.groupBy("doc_id").agg(
        collect_list(struct(*VARIANT_KEYS, "n_docs", "line_no")).alias("wanted")
    )
    doc_lines = texts.join(variants_by_doc, "doc_id").select(
        "wanted", split("text", "\n").alias("lines")
    )
    tokens = split(
        _mask_numeric_tokens(normalize_whitespace(get("lines", "line_no"))), " "
    )
    tokenized = doc_lines.select("lines", inline("wanted")).select(
        *VARIANT_KEYS, "n_docs", tokens.alias("tokens")
    )
    with_token_count = tokenized.withColumn("n_tokens", size("tokens"))
    return with_token_count.select(
        *VARIANT_KEYS,
        "n_docs",
        "n_tokens",
        posexplode("tokens").alias("position", "token"),
    ).select(
        *VARIANT_KEYS,
        "n_docs",
        "n_tokens",
        "position",
        xxhash64("position", "token").alias("field"),
        (col("token") != WILDCARD).alias("is_word"),
    )
