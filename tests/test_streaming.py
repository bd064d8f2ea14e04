"""Tests that streaming results match batch results despite out-of-order input, restarts and replayed micro-batches."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_tables_equal, row_multiset
from tidemill.plans.corpus.queries import stamp_corpus
from tidemill.sources.tables import SCHEMAS
from tidemill.streaming import duckdb_sql, queries
from tidemill.streaming.delivery import build_late_delivery_job
from tidemill.streaming.jobs import read_parquet_stream, replay_table

STREAMS = {
    queries.stream_weekly_impressions: ("ad_delivery", duckdb_sql.WEEKLY_TOTALS),
    queries.stream_unmapped_product_codes: ("ad_delivery", duckdb_sql.UNMAPPED_CODES),
    queries.stream_campaign_buy_conflicts: ("ad_delivery", duckdb_sql.BUY_CONFLICTS),
    queries.stream_late_delivery: ("ad_delivery", duckdb_sql.LATE_ROWS_BY_DAY),
    queries.stream_benefit_scores: ("plan_benefits", duckdb_sql.MATCHED_PAIR_SCORES),
    queries.stream_enrollment_load: ("enrollment_feed", duckdb_sql.LOADED_ROWS_BY_DAY),
    queries.stream_stamp_files: ("source_files", None),
}


def random_split(dataset, table_name, num_splits):
    table = pq.read_table(f"{dataset.folder}/{table_name}.parquet")
    shuffled_indices = random.Random(4).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[i::num_splits]) for i in range(num_splits)]


def committed_batch_ids(output):
    return sorted(
        int(path.name)
        for path in Path(output, "checkpoint/commits").glob("*")
        if path.name.isdigit()
    )


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, output, query
):
    table_name, expected_sql = STREAMS[query]
    source_dir = tmp_path / f"{table_name}.parquet"
    source_dir.mkdir()
    for path in Path(awkward.folder).iterdir():
        if path.name != source_dir.name:
            (tmp_path / path.name).symlink_to(path)
    first_batch, second_batch, third_batch = random_split(awkward, table_name, 3)

    pq.write_table(first_batch, source_dir / "1.parquet")
    pq.write_table(second_batch, source_dir / "2.parquet")
    query(spark, str(tmp_path), output)
    # Delete the last batch's commit file to simulate a crash between writing the batch and committing it.
    for path in Path(output, "checkpoint/commits").glob("*1*"):
        path.unlink()
    pq.write_table(third_batch, source_dir / "3.parquet")
    result_df = query(spark, str(tmp_path), output)

    assert committed_batch_ids(output) == [0, 1, 2]
    expected = (
        awkward.sql(expected_sql)
        if expected_sql
        else stamp_corpus(spark, awkward.folder).toArrow()
    )
    assert_tables_equal(result_df.toArrow(), expected)


def test_single_file_is_replayed_in_batches_exactly_once(spark, awkward, output):
    for _ in range(2):
        totals_df = queries.stream_weekly_impressions(
            spark, awkward.folder, output, batches=4
        )
        assert_tables_equal(totals_df.toArrow(), awkward.sql(duckdb_sql.WEEKLY_TOTALS))
        assert committed_batch_ids(output) == [0, 1, 2, 3]


def test_first_file_is_not_reprocessed_when_second_file_arrives(
    spark, awkward, tmp_path, output
):
    source_dir = tmp_path / "ad_delivery.parquet"
    source_dir.mkdir()
    for i, batch in enumerate(random_split(awkward, "ad_delivery", 2)):
        pq.write_table(batch, source_dir / f"{i}.parquet")
        totals_df = queries.stream_weekly_impressions(spark, str(tmp_path), output)
    assert_tables_equal(totals_df.toArrow(), awkward.sql(duckdb_sql.WEEKLY_TOTALS))


def test_single_file_directory_is_batched_like_standalone_file(
    spark, awkward, tmp_path, output
):
    (tmp_path / "ad_delivery.parquet").mkdir()
    shutil.copy(
        f"{awkward.folder}/ad_delivery.parquet",
        tmp_path / "ad_delivery.parquet/only.parquet",
    )
    queries.stream_late_delivery(spark, str(tmp_path), output)
    assert committed_batch_ids(output) == [0, 1, 2]


@pytest.mark.parametrize(
    "names",
    [["ad_delivery.parquet"], [f"ad_delivery.parquet/{n}.parquet" for n in (1, 2)]],
)
def test_file_modified_after_ingestion_is_rejected(
    spark, awkward, tmp_path, output, names
):
    table = pq.read_table(f"{awkward.folder}/ad_delivery.parquet")
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(table[:10], tmp_path / name)
    queries.stream_late_delivery(spark, str(tmp_path), output, batches=1)
    pq.write_table(table[:400], tmp_path / names[0])
    with pytest.raises(RuntimeError, match=f"{names[0]} has changed"):
        queries.stream_late_delivery(spark, str(tmp_path), output)


def test_micro_batch_size_is_capped_by_byte_limit(spark, tmp_path, output):
    spark.range(0, 1200, numPartitions=12).write.parquet(str(tmp_path / "table"))
    max_bytes = 2 * max(
        path.stat().st_size for path in (tmp_path / "table").glob("*.parquet")
    )
    batch_sizes = []
    stream_df = replay_table(
        spark,
        str(tmp_path / "table"),
        "id bigint",
        f"{output}/inbox",
        batches=2,
        batch_bytes=max_bytes,
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output}/checkpoint"
    ).awaitTermination()
    assert batch_sizes == [200] * 6


def test_unmapped_rows_output_preserves_source_records(spark, typical, output):
    summary = queries.stream_unmapped_product_codes(
        spark, typical.folder, output
    ).collect()
    delivery_df = spark.read.parquet(f"{typical.folder}/ad_delivery.parquet")
    unmapped_rows = row_multiset(
        spark.read.parquet(f"{output}/unmapped_rows").select(*delivery_df.columns)
    )
    assert (
        unmapped_rows <= row_multiset(delivery_df)
        and unmapped_rows.total() == sum(row.row_count for row in summary) > 0
    )


def test_missing_checkpoint_fails_stream_instead_of_corrupting_totals(
    spark, awkward, output
):
    queries.stream_weekly_impressions(spark, awkward.folder, output)
    shutil.rmtree(f"{output}/checkpoint")
    with pytest.raises(
        StreamingQueryException, match="ahead of the stream's checkpoint"
    ):
        queries.stream_weekly_impressions(spark, awkward.folder, output)


def test_small_state_store_uses_few_partitions_and_preserves_session_config(
    spark, awkward, output, settings
):
    settings({"spark.sql.shuffle.partitions": "2000"})
    queries.stream_late_delivery(spark, awkward.folder, output)
    assert len(list(Path(output, "checkpoint/state/0").glob("[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_running_stream_updates_table_as_files_arrive(spark, awkward, tmp_path, output):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    job = build_late_delivery_job(
        read_parquet_stream(spark, str(source_dir), SCHEMAS["ad_delivery"]), output
    )
    streaming_query = job.follow("100 milliseconds")
    expected_count = 0
    try:
        for i, batch in enumerate(random_split(awkward, "ad_delivery", 2)):
            pq.write_table(batch, tmp_path / "piece")
            (tmp_path / "piece").rename(source_dir / f"{i}.parquet")
            expected_count += len(batch)
            streaming_query.processAllAvailable()
            assert (
                sum(row.row_count for row in job.result().collect()) == expected_count
            )
    finally:
        streaming_query.stop()
