"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.decontamination import contamination_report, find_contamination
from tidemill.llm.documents import text_or_empty
from tidemill.llm.language_model import score_texts
from tidemill.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tidemill.llm.near_dedup import LSHForest, near_duplicate_groups
from tidemill.llm.packing import tokenize_and_split, pack_pieces
from tidemill.llm.passage_dedup import remove_passages, find_duplicate_passages
from tidemill.llm.quality_rules import quality_report
from tidemill.llm.similarity import Similarity
from tidemill.llm.token_shards import write_token_shards
from tidemill.llm.toxicity import DOCUMENT_TOXICITY_THRESHOLD, train_toxicity_model
from tidemill.runtime import new_work_dir
from tidemill.sources.tables import load_table


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return each piece's position and the CRC-32 of its token ids."""
    pieces = tokenize_and_split(
        load_table(spark, data_dir, "documents"), tokenizer_path
    )
    return pack_pieces(_with_checksum(pieces))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return per-document line counts and a hash of the remaining text."""
    docs = load_table(spark, data_dir, "documents")
    with_counts = docs.select(
        "doc_id",
        "text",
        F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
    )
    deduped = apply_keep_bitmaps(
        with_counts, build_keep_bitmaps(docs), count_column="n_dropped"
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all token ids as wavelet-matrix shards, then read them back for each document's position and CRC-32."""
    shard_dir = output_dir or new_work_dir(spark, "token_shards")
    shards = write_token_shards(
        load_table(spark, data_dir, "documents"), shard_dir, tokenizer_path
    )
    return _with_checksum(shards.documents())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition metrics and whether it passes the quality rules."""
    return quality_report(load_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names and units."""
    docs = load_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_contamination(docs, load_table(spark, data_dir, "benchmark"))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have Jaccard similarity >= 0.8; flag each minimum id as ``kept``."""
    groups = near_duplicate_groups(
        load_table(spark, data_dir, "documents"), LSHForest(Similarity(shingle_words=4))
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; return the removed spans and remaining text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_passages(
        docs, find_duplicate_passages(docs), list_column="passages"
    ).selectExpr(
        "doc_id",
        "size(passages) > 0 AS has_repeats",
        "aggregate(passages, 0L, (words, passage) -> words + passage.end - passage.start) AS n_removed_words",
        "transform(passages, passage -> struct(passage.start AS start, passage.end AS end)) AS removed_spans",
        "sort_array(array_distinct(passages.source_doc_id)) AS source_doc_ids",
        "text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hidden Markov language model on 90% of the documents and score all of them."""
    return score_texts(
        load_table(spark, data_dir, "documents"), held_out=_is_in_fold(0, of=10)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels; score every document and extract its offending sentences."""
    docs = load_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, training_labels(spark, data_dir))
    return docs.select(
        "doc_id", model.assess(text_or_empty()).alias("assessment")
    ).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "assessment.score",
        (F.col("assessment.score") >= DOCUMENT_TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        F.col("assessment.sentences").alias("offending_sentences"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split of the labels; one third is held out for evaluation."""
    return load_table(spark, data_dir, "labels").filter(~_label_is_held_out())


def _label_is_held_out() -> Column:
    return _is_in_fold(1, of=3)


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` cast to a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
