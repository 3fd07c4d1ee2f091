"""Tests for reconciling download requests with responses. Response bodies are synthetic."""

from datetime import date

from tests.samples import make_request, make_response, make_wb_body
from tests.support import assert_same_rows, at, frame
from yearbook.operators.downloads import reliability_by_month, unfinished_downloads


def test_unfinished_downloads_report_reason_and_next_page(spark):
    requests = [
        make_request(1, "silent", at(1)),
        make_request(2, "silent", at(0)),
        *[
            make_request(request_id, code)
            for request_id, code in enumerate(
                ["busy", "holed", "headless", "endless"], start=3
            )
        ],
        *[
            make_request(request_id, code)
            for request_id, code in enumerate(
                ["recovered", "refused", "cut off"], start=7
            )
        ],
        make_request(10, "unpaged", provider="who"),
    ]
    responses = [
        (2, 1, 200, make_wb_body({})),
        (3, 1, 200, make_wb_body({}, pages=5)),
        (3, 3, None, None),
        *[(4, page, 200, make_wb_body({}, pages=4)) for page in (1, 2, 4)],
        (5, 2, 200, make_wb_body({}, pages=2)),
        (6, 1, 200, make_wb_body({}, pages=10**12)),
        (7, 1, 429, None),
        (7, 1, 200, make_wb_body({})),
        (8, 1, 404, make_wb_body({}, pages=3)),
        (9, 1, 200, make_wb_body({}, pages=3)[:-1]),
        (10, 1, 200, make_wb_body({}, pages=3)),
    ]
    payloads = [
        make_response(n, body, request_id=r, page=p, status=s)
        for n, (r, p, s, body) in enumerate(responses)
    ]
    unfinished_df = unfinished_downloads(
        frame(spark, "series_requests", requests),
        frame(spark, "payloads", payloads * 2),
    )
    assert_same_rows(
        unfinished_df.select("code", "reason", "next_page"),
        [
            ("silent", "unanswered", 1),
            ("busy", "retryable", 3),
            ("holed", "missing_pages", 3),
            ("headless", "missing_pages", 1),
            ("endless", "missing_pages", 2),
        ],
    )


def test_reliability_is_grouped_by_utc_request_month(spark):
    requests = [
        make_request(1, requested_at=at(31, -1)),
        make_request(2),
        make_request(3, requested_at=at(31)),
    ]
    payloads = [
        make_response(1, None, request_id=1, status=None),
        make_response(2, "[]", request_id=1, attempt=2, fetched_at=at(31, 0.5)),
        make_response(3, None, request_id=2, attempt=5, status=None),
        make_response(4, "[]", request_id=99),
    ]
    result_df = reliability_by_month(
        frame(spark, "series_requests", requests), frame(spark, "payloads", payloads)
    )
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert_same_rows(
        result_df,
        [("wb", january, 2, 0, 1, 2, 1, 1.5), ("wb", february, 1, 1, 0, 0, 0, None)],
    )
