"""Streaming jobs produce the same table regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import make_request, make_response, make_wb_body
from tests.support import (
    add_table_file,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    get_data_dir,
    collect_sorted_rows,
    setting,
)
from yearbook.jobs import JOBS
from yearbook.sources import responses
from yearbook.sources.tables import BATCH_BYTES_SETTING
from yearbook.storage.editions import EditionWriter, require_edition
from yearbook.storage.incremental import UpsertTable
from yearbook.streaming.observations import stream_series_summary
from yearbook.streaming.responses import (
    stream_decode_responses,
    stream_request_timeouts,
)
from yearbook.streaming.runner import TRIGGER_INTERVAL_KEY

STREAMED_TABLES = {
    "stream_decode_responses": ["payloads"],
    "stream_daily_fetch_counts": ["payloads"],
    "stream_request_timeouts": ["payloads", "series_requests"],
    "stream_panel_upserts": ["observations"],
    "stream_series_summary": ["observations"],
    "stream_range_alerts": ["observations"],
    "stream_data_links": ["portal_pages"],
}


def read_source_table(name):
    return pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")


def make_out_of_order_batches(name):
    """Split the table into three shuffled batches, with a third of its rows duplicated."""
    table = read_source_table(name)
    indices = [*range(table.num_rows), *range(0, table.num_rows, 3)]
    random.Random(7).shuffle(indices)
    return [table.take(indices[start::3]) for start in range(3)]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_out_of_order_batches_and_failure_after_write(
    spark, data, out, monkeypatch, name
):
    for static_table in ("indicator_catalog", "range_rules", "pages"):
        add_table_file(data, static_table, read_source_table(static_table))
    batches_by_table = {
        table: make_out_of_order_batches(table) for table in STREAMED_TABLES[name]
    }
    for table, batches in batches_by_table.items():
        add_table_file(data, table, batches[0])
    assert_matches_sql_definition(spark, name, data, out)

    for table, batches in batches_by_table.items():
        add_table_file(data, table, batches[1])
        add_table_file(data, table, batches[2])
    original_finish = EditionWriter.finish

    def finish_then_fail(edition):
        original_finish(edition)
        raise RuntimeError("stopped before the batch was acknowledged")

    with setting(spark, BATCH_BYTES_SETTING, 1):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(EditionWriter, "finish", finish_then_fail)
            JOBS[name](spark, str(data), out)
        assert_matches_sql_definition(spark, name, data, out)
    assert len(list(Path(out).rglob("checkpoint/commits/[0-9]*"))) == 3


def test_late_arriving_response_within_timeout_clears_flag(spark, data, out):
    def get_flagged_requests():
        return stream_request_timeouts(spark, str(data), out).select(
            "request_id", "n_timely"
        )

    add_table_file(
        data,
        "series_requests",
        [make_request(1), make_request(2), make_request(3, requested_at=at(90))],
    )
    first_batch = [(1, 0, None), (1, 30.000001, 200), (2, -0.000001, 200), (4, 5, 200)]
    add_table_file(
        data,
        "payloads",
        [
            make_response(n, "", request_id=r, fetched_at=at(0, s), status=status)
            for n, (r, s, status) in enumerate(first_batch)
        ],
    )
    assert_same_rows(get_flagged_requests(), [(1, 1), (2, 0), (3, 0)])

    add_table_file(
        data, "payloads", [make_response(9, "", request_id=2, fetched_at=at(0, 30))]
    )
    add_table_file(data, "series_requests", [make_request(4)])
    assert_same_rows(get_flagged_requests(), [(1, 1), (3, 0)])
    assert_same_rows(get_flagged_requests(), [(1, 1), (3, 0)])


def test_processes_new_file_with_old_modification_time(spark, data, out):
    add_table_file(data, "payloads", [make_response(1, make_wb_body({2000: 1}))])
    stream_decode_responses(spark, str(data), out)
    add_table_file(data, "payloads", [make_response(2, make_wb_body({2000: 2}))])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        data / "payloads.parquet" / "part-0001.parquet", (one_year_ago, one_year_ago)
    )
    assert stream_decode_responses(spark, str(data), out).count() == 2


def test_small_batch_writes_one_file_and_preserves_session_conf(spark, data, out):
    add_table_file(
        data,
        "payloads",
        [make_response(i, make_wb_body({2000: 1})) for i in range(100)],
    )
    with setting(spark, "spark.sql.shuffle.partitions", 200):
        original_conf = spark.conf.getAll
        assert len(stream_decode_responses(spark, str(data), out).inputFiles()) == 1
        assert spark.conf.getAll == original_conf


def test_task_size_stays_bounded_as_batch_size_grows(spark, tmp_path, monkeypatch):
    body = make_wb_body({year: 1 for year in range(1990, 2010)})
    responses_per_task = 50
    monkeypatch.setattr(
        responses, "_TASK_BYTES", responses_per_task * len(body), raising=False
    )
    for n_responses in (200, 1_200):
        data = tmp_path / str(n_responses)
        add_table_file(
            data, "payloads", [make_response(i, body) for i in range(n_responses)]
        )
        decoded_df = stream_decode_responses(spark, str(data), str(data / "out"))
        rows_per_task = [
            n_rows
            for _, n_rows in decoded_df.groupBy(F.input_file_name()).count().collect()
        ]
        assert sum(rows_per_task) == 20 * n_responses
        assert max(rows_per_task) < 2 * 20 * responses_per_task


def test_bad_responses_are_quarantined_once(spark, data, out):
    # The second body is synthetic and intentionally truncated.
    rows = [
        make_response(1, make_wb_body({2000: 1})),
        make_response(2, "[{"),
        make_response(3, None, status=503),
    ]
    add_table_file(data, "payloads", rows * 2)
    assert stream_decode_responses(spark, str(data), out).count() == 1
    quarantine_df = require_edition(
        spark, f"{out}/streams/decoded_responses/quarantine"
    ).read("rows")
    assert_same_rows(
        quarantine_df.select("response_id", "outcome"),
        [(2, "malformed"), (3, "retryable")],
    )


def test_stream_with_trigger_interval_keeps_running_and_upserts_only_changed_rows(
    spark, data, out, monkeypatch
):
    batches = Queue()
    original_merge = UpsertTable.merge

    def merge_and_record(table, rows):
        checkpointed_df = rows.checkpoint()
        original_merge(table, checkpointed_df)
        batches.put(collect_sorted_rows(checkpointed_df.select("entity", "n_years")))

    monkeypatch.setattr(UpsertTable, "merge", merge_and_record)
    add_table_file(
        data, "observations", [("A", 2000, "X", 1.0, at()), ("B", 2000, "X", 1.0, at())]
    )
    with setting(spark, TRIGGER_INTERVAL_KEY, "100 milliseconds"), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(stream_series_summary, spark, str(data), out)
        try:
            for year_offset in (1, 2):
                batches.get(timeout=120)
                add_table_file(
                    data, "observations", [("A", 2000 + year_offset, "X", 1.0, at())]
                )
            assert_same_rows(batches.get(timeout=120), [("A", 3)])
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result().select("entity", "n_years"), [("A", 3), ("B", 1)])
