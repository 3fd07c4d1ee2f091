"""Tests that shared computation runs once and slow outputs do not block other writes."""

import threading

import pytest
from yearbook.storage.editions import get_current_edition, new_edition


def test_slow_table_build_does_not_block_other_writes(spark, out):
    quick_table_written = threading.Event()
    with new_edition(spark, out) as edition:
        edition.build_and_write(
            "slow", lambda: spark.range(3 if quick_table_written.wait(60) else 0)
        )
        edition.write("quick", spark.range(2))
        edition.wait_for("quick")
        quick_table_written.set()
    assert get_current_edition(spark, out).read("slow").count() == 3


def test_failed_table_build_prevents_edition_commit(spark, out):
    with pytest.raises(ZeroDivisionError), new_edition(spark, out) as edition:
        edition.write("fine", spark.range(2))
        edition.build_and_write("broken", lambda: spark.range(1 // 0))
    assert get_current_edition(spark, out) is None
