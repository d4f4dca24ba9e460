"""Tests for warehouse tables, working copies and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stubline.session import map_concurrently
from stubline.sources import warehouse
from stubline.sources.scratch import materialize, scratch_folder, scratch_scope
from stubline.sources.tables import Extracts
from stubline.sources.warehouse import DELETED, Warehouse, WorkingCopy
from tests.support import make_df, rows

SCHEMA = "name string, total long"


@pytest.fixture
def table(spark, out):
    return Warehouse(spark, out).table("totals", SCHEMA, ["name"])


def test_table_is_empty_before_first_write(table):
    assert table.read().columns == ["name", "total"]
    assert rows(table.read()) == []


def test_append_is_idempotent_per_label(spark, table):
    for label in ["first/try 1-*", "first/try 1-*", "second"]:
        table.append(make_df(spark, SCHEMA, [("a", 1)]), label)
    assert rows(table.read()) == [("a", 1), ("a", 1)]


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, table, out, crash_while_writing
):
    with crash_while_writing(out, "totals"):
        table.append(make_df(spark, SCHEMA, [("a", 1)]), "load")
    assert rows(table.read()) == []
    table.append(make_df(spark, SCHEMA, [("a", 1)]), "load")
    assert rows(table.read()) == [("a", 1)]


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    snapshot_df = table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    table.replace(make_df(spark, SCHEMA, [("b", 2)]))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("b", 2)])


def test_upserts_update_insert_and_delete_by_key(spark, table, out):
    change_schema = f"{SCHEMA}, {DELETED} boolean"
    table.append(make_df(spark, SCHEMA, [("a", 1), ("b", 1), (None, 1)]))
    table.upsert(
        make_df(
            spark, change_schema, [("a", 0, True), ("c", 2, False), (None, 2, None)]
        )
    )
    table.upsert(make_df(spark, SCHEMA, [("c", 3)]))
    assert rows(table.read()) == [(None, 2), ("b", 1), ("c", 3)]
    assert rows(Warehouse(spark, out).table("totals").read()) == rows(table.read())
    assert rows(table.read(only=make_df(spark, "name string", [(None,), ("a",)]))) == [
        (None, 2)
    ]


def test_running_totals_are_correct_after_compaction_and_replays(
    spark, table, monkeypatch
):
    monkeypatch.setattr(warehouse, "_UPSERTS_PER_REWRITE", 3)
    for batch_id in [0, 1, 2, 2, 3, 1]:
        delta_df = make_df(spark, SCHEMA, [(None, 1), (f"only {batch_id}", batch_id)])
        table.accumulate(delta_df, f"delivery {batch_id}", {"total": F.sum})
    assert [commit.mode for commit in table.commits()].count("replace") == 1
    assert rows(table.read()) == [(None, 4), *((f"only {n}", n) for n in range(4))]


def test_working_copy_stores_only_changes(spark, database, out):
    extracts = Extracts(spark, database(gig=[(1, 1, 1)]))
    new_gig_df = extracts["gig"].withColumn("gig_id", col("gig_id") + 1)
    WorkingCopy(extracts, out).stored("gig").append(new_gig_df)
    assert rows(WorkingCopy(extracts, out)["gig"]) == [(1, 1, 1), (2, 1, 1)]
    assert rows(Warehouse(spark, out).table("gig").read()) == [(2, 1, 1)]
    assert rows(extracts["gig"]) == [(1, 1, 1)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (thread_df,) = map_concurrently(spark, materialize, [outer_df])
        file = Path.from_uri(thread_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists() and outer_df.count() == 3


def test_reading_tables_does_not_modify_session_config(spark, sample):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Extracts(session, sample)["ticket"].count()
    assert session.conf.getAll == original_conf


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
