"""Appends, rewrites and merges of one table at the same time."""

import tempfile
import threading
from datetime import datetime, timezone

import pytest

from obsflow.operators.anomaly_table import deduplicate
from obsflow.plans.common import run_namespace
from obsflow.schemas import ANOMALY_SCHEMA
from obsflow.sources import tables
from obsflow.sources.tables import append_batch, append_micro_batch, compact_table, ensure_anomaly_table, rewrite_table, table_location

T0 = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)


@pytest.fixture
def table(spark):
    name = f"{run_namespace()}.alerts"
    ensure_anomaly_table(spark, name, tempfile.mkdtemp(prefix="alerts-"))
    return name


def rows(spark, *numbers):
    return spark.createDataFrame([(f"hr-{n}", "8867-4", n, T0) for n in numbers], ANOMALY_SCHEMA)


def values(spark, name):
    spark.catalog.refreshTable(name)
    return sorted(r.metric_value for r in spark.table(name).collect())


def test_rows_appended_during_a_rewrite_are_kept(spark, table):
    root = tempfile.mkdtemp(prefix="versions-")
    stream = append_micro_batch(spark, table, "checkpoint-a")
    stream(rows(spark, 1, 1, 2), 0)

    def slowly(df):
        append_batch(rows(spark, 3, 3), table)  # while the rewrite is under way
        stream(rows(spark, 4), 1)
        return deduplicate(df)

    rewrite_table(spark, table, slowly, root)
    assert values(spark, table) == [1, 2, 3, 3, 4]
    for number in (0, 1):  # micro-batches that run again after a restart
        stream(rows(spark, 9), number)
    assert values(spark, table) == [1, 2, 3, 3, 4]
    stream(rows(spark, 5), 2)
    rewrite_table(spark, table, deduplicate, root)
    stream(rows(spark, 9), 2)
    assert values(spark, table) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("moment", ["_put", "_reveal"])
def test_append_that_a_switch_overtakes(spark, table, monkeypatch, moment):
    """The table gets a new version between the append's look at its location
    and the moment its rows are there."""
    root = tempfile.mkdtemp(prefix="versions-")
    append_batch(rows(spark, 1), table)
    plain, before = getattr(tables, moment), []

    def overtaken(*args):
        if before:
            return plain(*args)
        before.append(True)
        if moment == "_reveal":
            plain(*args)
        rewrite_table(spark, table, lambda df: df, root)
        if moment == "_put":
            plain(*args)

    monkeypatch.setattr(tables, moment, overtaken)
    append_batch(rows(spark, 2), table)
    assert values(spark, table) == [1, 2]


def test_readers_see_whole_appends_only(spark, table, monkeypatch):
    append_batch(rows(spark, 1), table)
    seen, plain = [], tables._reveal
    monkeypatch.setattr(tables, "_reveal", lambda *args: (seen.append(values(spark, table)), plain(*args)))
    append_micro_batch(spark, table, "checkpoint-b")(rows(spark, 2, 3, 4, 5).repartition(4), 0)
    assert seen == [[1]]  # all files of the micro-batch are written, none is in the table
    assert values(spark, table) == [1, 2, 3, 4, 5]


def test_rewrite_that_breaks_off_changes_nothing(spark, table):
    append_batch(rows(spark, 1, 2), table)
    where = table_location(spark, table)
    with pytest.raises(Exception):
        rewrite_table(spark, table, lambda df: df.selectExpr("*", "raise_error('made up for the test') as e"), tempfile.mkdtemp(prefix="versions-"))
    assert table_location(spark, table) == where and values(spark, table) == [1, 2]


def test_merging_while_a_job_appends(spark, table):
    root = tempfile.mkdtemp(prefix="versions-")
    stream = append_micro_batch(spark, table, "checkpoint-c")
    stream(rows(spark, 0), 0)
    writer = threading.Thread(target=lambda: [stream(rows(spark, n, n), n) for n in range(1, 15)])
    writer.start()
    merges = 0
    while writer.is_alive():
        merges += compact_table(spark, table, root) > 0
    writer.join()
    compact_table(spark, table, root)
    assert merges > 1
    assert values(spark, table) == sorted([0] + 2 * list(range(1, 15)))
    assert len(spark.table(table).inputFiles()) == 1
    assert compact_table(spark, table, root) == 0
