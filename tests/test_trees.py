"""Tests for distributed listing and reading of directories with many small files. All file contents are synthetic."""

import gzip

import pytest
from pyspark.sql import DataFrameReader

from tests.samples import make_wb_body
from tests.support import assert_same_rows, collect_sorted_rows, started_tasks
from yearbook.plans.fetch.decoding import decode_drop_folder
from yearbook.sources.landing import scan_response_files
from yearbook.storage import files, trees


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def test_decodes_drop_folder_without_listing_all_files_on_driver(
    spark, tmp_path, monkeypatch
):
    bodies = {
        f"provider=wb/entity={n}/code=X/page-1.json": make_wb_body({2000: n}).encode()
        for n in range(1_500)
    }
    write_files(tmp_path, bodies)
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda *_, **__: pytest.fail("This reader holds every file's status."),
    )
    with started_tasks(spark) as get_task_count:
        decoded_rows = collect_sorted_rows(decode_drop_folder(spark, str(tmp_path)))
    assert_same_rows(
        decoded_rows, [("wb", str(n), "X", 2000, n, 1) for n in range(1_500)]
    )
    assert get_task_count() < len(bodies) / 5


def test_distributed_listing_matches_spark_file_listing(spark, tmp_path, monkeypatch):
    root = tmp_path / "a b%20é"
    partition_path = "provider=wb/entity=a%2Fb+ %25/code="
    contents = {
        "page-1.json": b"\xef\xbb\xbf[\r\n\xff\0",
        "page 2.json.gz": gzip.compress(b"[]"),
        "more/p.json": b"{}",
    }
    ignored = {
        "empty.json": b"",
        "_SUCCESS": b"1",
        ".old/page-1.json": b"1",
        "page-3.json._COPYING_": b"1",
    }
    write_files(root / partition_path, contents | ignored)

    def scan_rows():
        return collect_sorted_rows(
            scan_response_files(spark, f"{root}/").selectExpr(
                "hex(body)", "* EXCEPT (body)"
            )
        )

    distributed_rows = scan_rows()
    assert [row[3:7] for row in distributed_rows] == [
        ("wb", "a/b+ %", "", page) for page in (2, 1, 1)
    ]
    assert trees.tree_fingerprint(spark, str(root)) == files.fingerprint(
        spark, str(root)
    )
    monkeypatch.setattr(trees, "_is_open_to_arrow", lambda url: False)
    assert scan_rows() == distributed_rows


def test_empty_drop_folder_returns_no_rows(spark, tmp_path):
    assert decode_drop_folder(spark, str(tmp_path)).collect() == []
