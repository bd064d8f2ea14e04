"""Detect benchmark contamination, even with altered numbers, names or units, using only Spark expressions.

Documents and benchmark items are normalized to templates, with those tokens replaced by typed placeholders. Sliding
windows over the templates are joined by hash, and a match counts if the document substitutes values consistently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from tidemill.llm.staging import staging
from tidemill.operators.joins import join_on
from tidemill.runtime import materialize
from tidemill.sources.tables import repartition_if_needed

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13
MIN_ITEM_TOKENS = 5

# Broadcast up to this many 8-byte window hashes to filter out non-matching corpus windows before any shuffle.
MAX_BROADCAST_HASHES = 8_000_000

_BLOCK_WINDOWS = 256
_PLACEHOLDERS = _NUMBER, _UNIT, _NAME = "<number>", "<unit>", "<name>"
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# English number words, and unit names and symbols for length, mass, volume, time, speed, currency and ratio.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion""".split()
_UNIT_WORDS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons
    ms sec second seconds min minute minutes h hour hours day days week weeks month months year years
    mph kph $ € £ ¥ cent cents dollar dollars euro euros % percent ° degree degrees""".split()


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_matched: int = MIN_MATCHED_TOKENS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Tokens are words, numbers and unit symbols; punctuation and whitespace are ignored. Capitalised words are treated
    as names, and items are also matched in all lowercase or all uppercase. An item has leaked when matching windows
    cover ``min_matched`` of its tokens, or all of them if it is shorter. A window with substituted values counts only
    if it is at least half literal words and, across the match, equal values stay equal and distinct names stay distinct.

    Null items and items under five tokens never match. Items with identical text are deduplicated to the lowest ID.
    The result has the document key, ``item_id``, ``item_tokens``, ``matched_tokens`` and ``reparameterised``.
    """
    with staging(docs_df.sparkSession) as stage:
        item_windows_df = stage(_build_benchmark_windows(benchmark_df, window_size))
        hash_count, widths = item_windows_df.agg(
            F.count_distinct("hash"), F.collect_set("width")
        ).first()

        templates_df = _with_template(
            repartition_if_needed(select_keyed_texts(docs_df))
        )
        windows_df = _explode_windows(
            templates_df.withColumn(
                "width", F.explode(F.lit(sorted(widths)).cast("array<int>"))
            )
        )
        if hash_count <= max_broadcast_hashes:
            windows_df = windows_df.join(
                F.broadcast(item_windows_df.select("hash").distinct()),
                "hash",
                "left_semi",
            )
        candidates_df = windows_df.select(
            *DOCUMENT_KEY,
            "hash",
            _values_hash(),
            "at",
            _slice_window("tokens").alias("found"),
        )

        coverage_df = _compute_coverage(
            join_on(candidates_df, item_windows_df, ["hash", "values_hash"])
        )
        return materialize(
            coverage_df.filter(
                F.col("matched_tokens") >= F.least("item_tokens", F.lit(min_matched))
            )
        )


def contamination_report(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag, matching ``item_ids`` and maximum ``matched_tokens``."""
    doc_summary_df = leaks_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("matched_tokens").alias("matched_tokens"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return join_on(
        select_keyed_texts(docs_df), doc_summary_df, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return exclude_documents(docs_df, find_contamination(docs_df, benchmark_df))


def _with_template(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``tokens`` and a ``template`` with placeholders for numbers, units and names."""

    def to_template_token(raw_token: Column, token: Column) -> Column:
        is_name = (raw_token != token) & raw_token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        return (
            F.when(
                token.isin(_NUMBER_WORDS) | ((token >= "0") & (token < ":")), _NUMBER
            )
            .when(token.isin(_UNIT_WORDS), _UNIT)
            .when(is_name, _NAME)
            .otherwise(token)
        )

    return (
        texts_df.withColumn(
            "written", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("tokens", F.transform("written", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("written", "tokens", to_template_token))
        .drop("text", "written")
    )


def _explode_windows(templates_df: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens, with its 1-based start ``at`` and template ``hash``.

    Texts are first split into overlapping blocks, so that no row carries all the tokens of a very long text.
    """

    def start_positions(step: int) -> Column:
        last_start = F.size("template") - F.col("width") + 1
        return F.when(last_start >= 1, F.sequence(F.lit(1), last_start, F.lit(step)))

    def slice_block(start: Column) -> Column:
        length = _BLOCK_WINDOWS + F.col("width") - 1
        return F.struct(
            start.alias("first"),
            *(F.slice(name, start, length).alias(name) for name in array_cols),
        )

    array_cols = ("template", "tokens")
    other_cols = [name for name in templates_df.columns if name not in array_cols]
    blocks_df = templates_df.select(
        *other_cols, F.inline(F.transform(start_positions(_BLOCK_WINDOWS), slice_block))
    )
    windows_df = blocks_df.withColumn("in_block", F.explode(start_positions(1)))
    window_start = F.col("first") + F.col("in_block") - 1
    return windows_df.withColumns(
        {"at": window_start, "hash": F.xxhash64(_slice_window("template"))}
    )


def _slice_window(column_name: str) -> Column:
    return F.slice(column_name, F.col("in_block"), F.col("width"))


def _values_hash() -> Column:
    """Hash the tokens of mostly-placeholder windows, so they match only exact copies and not every table or list."""
    literal_count = F.size(
        reduce(F.array_remove, _PLACEHOLDERS, _slice_window("template"))
    )
    return F.when(
        2 * literal_count < F.col("width"), F.xxhash64(_slice_window("tokens"))
    ).alias("values_hash")


def _build_benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    items_df = benchmark_df.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    case_variants_df = items_df.select(
        "item_id",
        F.xxhash64("text").alias("item_hash"),
        F.explode(F.array("text", F.lower("text"))).alias("text"),
    )
    templates_df = _with_template(case_variants_df).withColumn(
        "item_tokens", F.size("tokens")
    )
    eligible_df = templates_df.filter(F.col("item_tokens") >= MIN_ITEM_TOKENS)
    windows_df = _explode_windows(
        eligible_df.withColumn("width", F.least("item_tokens", F.lit(window_size)))
    )
    return windows_df.select(
        "item_id",
        "item_hash",
        "item_tokens",
        "hash",
        _values_hash(),
        "width",
        F.col("at").alias("item_at"),
        _slice_window("template").alias("kind"),
        _slice_window("tokens").alias("expected"),
    ).distinct()


def _compute_coverage(matches_df: DataFrame) -> DataFrame:
    """Count matched item tokens per document and item. Windows with the same relative offset form one match."""
    pair_keys = [*DOCUMENT_KEY, "item_id", "item_hash", "item_tokens"]
    positions = F.sequence("item_at", F.col("item_at") + F.col("width") - 1).alias(
        "place"
    )
    token_pairs_df = matches_df.select(
        *pair_keys,
        (F.col("at") - F.col("item_at")).alias("shift"),
        (F.col("found") == F.col("expected")).alias("verbatim"),
        F.inline(F.arrays_zip(positions, "kind", "expected", "found")),
    )

    def count_distinct_if(condition: Column, *cols: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct(*cols))))

    is_placeholder = F.col("kind").isin(*_PLACEHOLDERS)
    is_name = F.col("kind") == _NAME
    values_agree = count_distinct_if(
        is_placeholder, "expected", "found"
    ) == count_distinct_if(is_placeholder, "expected")
    names_are_distinct = count_distinct_if(
        is_name, "expected", "found"
    ) == count_distinct_if(is_name, "found")
    is_consistent = values_agree & names_are_distinct
    verbatim_positions = F.collect_set(F.when(F.col("verbatim"), F.col("place")))
    alignments_df = token_pairs_df.groupBy(*pair_keys, "shift").agg(
        F.when(is_consistent, F.collect_set("place"))
        .otherwise(verbatim_positions)
        .alias("places"),
        (is_consistent & ~F.bool_and("verbatim")).alias("changed"),
    )
    matched_positions_df = alignments_df.select(
        *pair_keys, "changed", F.explode("places").alias("place")
    )
    coverage_df = matched_positions_df.groupBy(*pair_keys).agg(
        F.size(F.collect_set("place")).alias("matched_tokens"),
        F.bool_or("changed").alias("reparameterised"),
    )
    return coverage_df.drop("item_hash")
