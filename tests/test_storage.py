"""Tests for editions, incremental tables and the shared checkpoint folder."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, frame, get_physical_plan
from yearbook.errors import MissingInputError, YearbookError
from yearbook.sinks.named_table import store_named_table
from yearbook.storage.editions import (
    new_edition,
    require_edition,
    list_superseded_folders,
)
from yearbook.storage.formats import read_table, write_table
from yearbook.storage.incremental import AppendOnlyTable, UpsertTable
from yearbook.storage.workspace import get_shared_folder

KEY_VALUE_SCHEMA = "key int, value int"


def largest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_strings_and_timestamps_round_trip(spark, out, fmt):
    # Generate strings from characters that commonly cause escaping or encoding problems.
    fragments = [
        *"\",\\\n\r\t\0 #'aé🙂",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
        "NaN",
    ]
    rng = random.Random(11)
    texts = [
        None,
        "__yearbook_empty_cell__",
        *["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(3_000)],
    ]
    rows = [(text, at(0, i / 1e6), rng.choice(texts)) for i, text in enumerate(texts)]
    df = frame(spark, "first string, instant timestamp, last string", rows)
    write_table(df, out, fmt)
    assert_same_rows(read_table(spark, out, fmt, df.schema), rows)


def test_edition_replaces_tables_atomically(spark, out):
    with pytest.raises(MissingInputError, match="Publish first"):
        require_edition(spark, out, "Publish first.")
    with new_edition(spark, out, author="first") as edition:
        edition.write("a", spark.range(1))
        edition.write("b", spark.range(1))

    with pytest.raises(PySparkException, match="disk on fire"), new_edition(
        spark, out
    ) as edition:
        edition.write("a", spark.range(2))
        edition.write(
            "b",
            spark.range(2).selectExpr(
                "if(id = 1, raise_error('disk on fire'), id) AS id"
            ),
        )
    first_edition = require_edition(spark, out)
    assert (first_edition.notes, first_edition.read("a").count()) == (
        {"author": "first"},
        1,
    )

    with new_edition(spark, out) as edition:
        edition.write("a", spark.range(3))
    assert list(require_edition(spark, out).tables) == ["a"]
    assert first_edition.read("b").count() == 1
    assert len(list_superseded_folders(spark, out)) == 2


def test_unrelated_files_in_output_folder_are_preserved(spark, out):
    Path(out).mkdir()
    Path(out, "notes.txt").write_text("mine")
    for _ in range(2):
        with new_edition(spark, out) as edition:
            edition.write("a", spark.range(1))
    assert Path(out, "notes.txt").read_text() == "mine"


def test_upsert_table_compacts_parts_and_ignores_replays(spark, out):
    assert (
        UpsertTable(spark, out, KEY_VALUE_SCHEMA, ["key"], largest).read().count() == 0
    )
    part_counts = []
    for value in [1, 2, 3, 3, 5, 4, 1]:
        table = UpsertTable(spark, out, KEY_VALUE_SCHEMA, ["key"], largest)
        table.merge(frame(spark, KEY_VALUE_SCHEMA, [(0, value), (value, value)]))
        part_counts.append(len(table.parts))
    assert part_counts == [1] * 7
    assert_same_rows(table.read(), [(0, 5), *[(value, value) for value in range(1, 6)]])
    assert len(list_superseded_folders(spark, out)) == 12
    assert not {
        Path(folder).name for folder in list_superseded_folders(spark, out)
    } & set(table.parts)


def test_append_only_table_deduplicates_keys_across_batches(spark, out, monkeypatch):
    monkeypatch.setattr(AppendOnlyTable, "parts_per_rewrite", 3)
    schema = "seen_at timestamp, key int"
    for keys in ([1, 2], [], [2, 3], [90], [1], [1, 90, 4]):
        table = AppendOnlyTable(spark, out, schema, ["key"], "seen_at")
        batch_df = frame(spark, schema, [(at(key), key) for key in keys])
        table.append_new(batch_df)
    assert_same_rows(table.read().select("key"), [(1,), (2,), (3,), (4,), (90,)])
    assert len(table.parts) == 2
    assert "GreaterThanOrEqual(_bucket" in get_physical_plan(
        table.read_around(batch_df)
    )


def fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session, checkpoint_dirs = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert get_shared_folder(session) == "hdfs://cluster/shared"
    assert checkpoint_dirs == ["hdfs://cluster/shared/"]
    with pytest.raises(YearbookError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session("yarn", {})[0])
    assert Path(get_shared_folder(fake_session("local[2]", {})[0])).is_dir()


def test_small_merge_does_not_rewrite_or_shuffle_base_part(spark, out):
    table = UpsertTable(spark, out, KEY_VALUE_SCHEMA, ["key"], largest)
    table.merge(spark.range(20_000).selectExpr("int(id) AS key", "0 AS value"))
    (base_part,) = table.parts
    for key in range(4):
        table.merge(frame(spark, KEY_VALUE_SCHEMA, [(key, 1)]))
        assert base_part in table.parts
    assert tuple(table.read().selectExpr("count(1)", "sum(value)").first()) == (
        20_000,
        4,
    )
    assert "LeftAnti, BuildRight" in get_physical_plan(table.read())


def test_late_row_lookup_prunes_to_matching_day_or_bucket(spark, out):
    schema = "seen_at timestamp, key int"
    history_df = frame(spark, schema, [(at(day), day) for day in range(100)])
    for name, time_column in (("by_day", "seen_at"), ("by_key", None)):
        table = AppendOnlyTable(spark, f"{out}/{name}", schema, ["key"], time_column)
        table.append_new(history_df)
        assert_same_rows(
            table.read_around(history_df.where("key IN (3, 99)")).select("key"),
            [(3,), (99,)],
        )


def test_store_named_table_overwrites_only_tables_it_created(spark, out):
    spark.range(1).write.option("path", f"{out}/theirs").saveAsTable("someone_elses")
    with pytest.raises(YearbookError, match="choose another"):
        store_named_table(spark.range(2), "someone_elses", out)
    assert spark.table("someone_elses").count() == 1
    for df in (spark.range(2), spark.range(3), spark.range(4).toDF("renamed")):
        store_named_table(df, "our_own", f"{out}/ours")
        assert_same_rows(spark.table("our_own"), df)
