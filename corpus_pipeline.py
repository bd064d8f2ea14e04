"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Null text is treated as empty and passes
all filters, null and duplicate IDs are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.decontamination import drop_contaminated
from tidemill.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tidemill.llm.near_dedup import drop_near_duplicates
from tidemill.llm.packing import tokenize_and_split, pack_pieces
from tidemill.llm.queries import training_labels
from tidemill.llm.staging import materialize_to_parquet
from tidemill.llm.toxicity import drop_toxic, train_toxicity_model
from tidemill.runtime import build_session, new_work_dir
from tidemill.sources.storage import Storage
from tidemill.sources.tables import load_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop rows that score 0.7 or higher."""
    model = train_toxicity_model(
        load_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop rows that become blank as a result.

    ``n_chars`` is recomputed for rows that had lines removed.
    """
    wrapped_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cleaned_docs = apply_keep_bitmaps(
        wrapped_docs, build_keep_bitmaps(docs), count_column="n_dropped"
    )
    is_unchanged = F.col("n_dropped") == 0
    text = F.col("text")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(text)),
        )
    return (
        cleaned_docs.filter(is_unchanged | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest-ID row per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each piece with its position, token IDs and their CRC-32."""
    return pack_pieces(tokenize_and_split(docs)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage's output is written under its name and read by the next stage.

    Output is renamed to its final path only once fully written. With ``resume``, a run on the same input skips the
    stages already completed in ``output_dir``. If output exists for any stage that still has to run,
    ``FileExistsError`` is raised up front, so no result depends on stale upstream data.
    """
    storage = Storage(spark)
    base_dir = output_dir or new_work_dir(spark, "corpus_pipeline")
    output_exists = [storage.exists(f"{base_dir}/{name}") for name, _ in STAGES]
    start_index = [*output_exists, False].index(False) if resume else 0
    if any(output_exists[start_index:]):
        raise FileExistsError(
            f"{base_dir} holds the table of a stage that has to be run"
        )

    docs = load_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        if stage_index >= start_index:
            with storage.scratch_folder(base_dir) as staging_dir:
                materialize_to_parquet(
                    stage(spark, docs, sf_dir), f"{staging_dir}/{name}"
                )
                storage.rename(f"{staging_dir}/{name}", f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn the documents of a data folder into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets a new table for each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that an earlier run finished",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus-pipeline"),
        arguments.data_dir,
        arguments.output_dir,
        arguments.resume,
    )
