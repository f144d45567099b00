"""Append-only stores: incomplete attempts are invisible, replays are skipped."""

import os
import uuid

from logsieve.config import work_root
from logsieve.sources import store as store_module
from logsieve.sources.store import KeyedStore, SnapshotTable


def _root(spark):
    return f"{work_root(spark)}/store-test-{uuid.uuid4().hex[:8]}".removeprefix("file:")


def test_snapshot_versions_and_replays(spark):
    table = SnapshotTable(spark, _root(spark), "x long")
    assert table.read() is None and table.latest() is None
    assert table.publish(spark.range(3).toDF("x"), 0)
    assert not table.publish(spark.range(99).toDF("x"), 0)
    assert table.publish(spark.range(5).toDF("x"), 1)
    assert table.versions() == [0, 1]
    assert table.read(0).count() == 3 and table.read().count() == 5
    assert table.read_before(1).count() == 3 and table.read_before(0) is None


def test_incomplete_attempts_are_not_read(spark):
    root = _root(spark)
    store = KeyedStore(spark, root, date_col=None)
    rows = spark.createDataFrame([(0, 1), (0, 2)], "topic_partition int, msg_offset long")
    assert store.write_batch(rows, "b-1")
    # An attempt cut short by a failure: data files but no _SUCCESS marker.
    broken = f"{root}/ingest=b-2/attempt=a0"
    spark.createDataFrame([(0, 3)], "topic_partition int, msg_offset long").write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert sorted(r["msg_offset"] for r in store.read().collect()) == [1, 2]
    assert store.write_batch(spark.createDataFrame([(0, 3)], "topic_partition int, msg_offset long"), "b-2")
    assert not store.write_batch(rows, "b-1")
    assert sorted(r["msg_offset"] for r in store.read().collect()) == [1, 2, 3]


def test_a_reading_task_does_not_sort_the_batch_to_drop_copies(spark, monkeypatch):
    monkeypatch.setattr(store_module, "_TASK_MESSAGES", 20)
    batch = spark.range(200).selectExpr("cast(id % 2 as int) topic_partition", "id msg_offset", "cast('x' as binary) value")
    fresh = KeyedStore(spark, _root(spark), date_col=None).unseen(batch.unionByName(batch), "b-0", 0)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan.rsplit("Exchange", 1)[1]
    # The larger the batch, the more tasks.
    assert "msg_offset" in plan and ", 20)" in plan.rsplit("Exchange", 1)[1]
    assert fresh.count() == 200


def test_unseen_drops_keys_stored_by_other_batches(spark):
    store = KeyedStore(spark, _root(spark), date_col=None)
    first = spark.createDataFrame([(0, 1), (0, 2), (1, 7)], "topic_partition int, msg_offset long")
    store.write_batch(first, "b-1")
    batch = spark.createDataFrame([(0, 2), (0, 2), (0, 3), (1, 7), (2, 1)], "topic_partition int, msg_offset long")
    got = sorted(tuple(r) for r in store.unseen(batch, "b-2").collect())
    assert got == [(0, 3), (2, 1)]
    assert sorted(tuple(r) for r in store.unseen(first, "b-1").collect()) == [(0, 1), (0, 2), (1, 7)]


def test_marks_skip_the_lookup_only_when_offsets_are_new(spark):
    store = KeyedStore(spark, _root(spark), date_col=None)
    schema = "topic_partition int, msg_offset long"
    first = spark.createDataFrame([(0, 1), (0, 2), (1, 5)], schema)
    store.write_batch(store.unseen(first, "s-0", 0), "s-0")
    store.record_marks()
    assert sorted(tuple(r) for r in store.marks.read(0).collect()) == [(0, 2), (1, 5)]
    # New offsets only: no repeats, and the marks move up.
    second = spark.createDataFrame([(0, 3), (1, 6), (2, 0)], schema)
    assert store.unseen(second, "s-1", 1).count() == 3
    store.write_batch(second, "s-1")
    store.record_marks()
    # A redelivered offset below the marks is found and dropped.
    third = spark.createDataFrame([(0, 2), (0, 4), (2, 0), (2, 1)], schema)
    assert sorted(tuple(r) for r in store.unseen(third, "s-2", 2).collect()) == [(0, 4), (2, 1)]


def test_marks_cover_batches_beyond_the_predicate_cap(spark, monkeypatch):
    from logsieve.sources import store as store_module

    monkeypatch.setattr(store_module, "_MAX_RANGE_PREDICATES", 2)
    store = KeyedStore(spark, _root(spark), date_col=None)
    schema = "topic_partition int, msg_offset long"
    first = spark.createDataFrame([(p, o) for p in range(5) for o in range(3)], schema)
    store.write_batch(store.unseen(first, "s-0", 0), "s-0")
    store.record_marks()
    assert sorted(tuple(r) for r in store.marks.read(0).collect()) == [(p, 2) for p in range(5)]
    again = spark.createDataFrame([(4, 2), (4, 3), (0, 5), (1, 6)], schema)
    assert sorted(tuple(r) for r in store.unseen(again, "s-1", 1).collect()) == [(0, 5), (1, 6), (4, 3)]


def test_compaction_stands_in_for_covered_batches(spark):
    import datetime as dt

    store = KeyedStore(spark, _root(spark))
    schema = "topic_partition int, msg_offset long, log_date date"
    day = dt.date(2025, 3, 3)
    for b in range(3):
        rows = spark.createDataFrame([(0, 10 * b + i, day) for i in range(4)], schema)
        store.write_batch(rows, f"s-{b:03d}")
    before = sorted(tuple(r) for r in store.read().select("topic_partition", "msg_offset", "ingest").collect())
    assert store.compact("g-001")
    assert not store.compact("g-002")
    after = sorted(tuple(r) for r in store.read().select("topic_partition", "msg_offset", "ingest").collect())
    assert after == before
    store.write_batch(spark.createDataFrame([(0, 99, day)], schema), "s-003")
    assert store.read().count() == 13
    fresh = spark.createDataFrame([(0, 5), (0, 99), (0, 100)], "topic_partition int, msg_offset long")
    assert sorted(r["msg_offset"] for r in store.unseen(fresh, "s-004").collect()) == [5, 100]
    assert store.compact("g-002") and store.read().count() == 13


DAYS = "topic_partition int, msg_offset long, log_date date"


def _store_of_days(spark, batches=3):
    """A made-up store: every batch has rows of two days and one row without a date."""
    import datetime as dt

    store = KeyedStore(spark, _root(spark))
    for b in range(batches):
        days = (dt.date(2025, 3, 3), dt.date(2025, 3, 4), None)
        rows = [(0, 10 * b + i, days[i % 3]) for i in range(7)]
        store.write_batch(spark.createDataFrame(rows, DAYS), f"s-{b:03d}")
    return store


def _all(store):
    return sorted(map(str, store.read().select("topic_partition", "msg_offset", "log_date", "ingest").collect()))


def test_file_report_equals_what_lies_in_storage(spark):
    store = _store_of_days(spark)
    stored = {}
    for folder, _, names in os.walk(store.root):
        data = [n for n in names if n.endswith(".parquet")]
        if data:
            found = stored.setdefault(folder.rsplit("=", 1)[1], [0, 0])
            found[0] += len(data)
            found[1] += sum(os.path.getsize(f"{folder}/{n}") for n in data)
    report = {str(r.log_date or "__HIVE_DEFAULT_PARTITION__"): r for r in store.file_report().collect()}
    assert {day: [r.files, r.bytes] for day, r in report.items()} == stored
    assert sorted(r.records for r in report.values()) == [6, 6, 9]
    assert store.compact()
    assert {r.files for r in store.file_report().collect()} == {1}
    assert KeyedStore(spark, _root(spark)).file_report().count() == 0


def test_only_dates_with_several_small_files_are_merged(spark, monkeypatch):
    store = _store_of_days(spark)
    before = _all(store)
    assert store.compact() and _all(store) == before
    merged = set(store.manifest.read()[1])
    import datetime as dt

    store.write_batch(spark.createDataFrame([(0, 99, dt.date(2025, 3, 3))], DAYS), "s-099")
    assert store.compact()
    # The other dates keep the files they have.
    assert len(merged & set(store.manifest.read()[1])) == 2
    # Files above the wanted size stay; a date that needs more than one is dealt to several.
    size = max(size for _, size in store.manifest.read()[1].values())
    monkeypatch.setattr(store_module, "FILE_BYTES", size)
    other = _store_of_days(spark, 5)
    before = _all(other)
    assert other.compact() and _all(other) == before
    assert max(files for files, _ in other.manifest.read()[1].values()) > 1


def test_a_batch_written_but_not_listed_is_listed_by_its_replay(spark, monkeypatch):
    store = KeyedStore(spark, _root(spark), date_col=None)
    rows = spark.createDataFrame([(0, 1)], "topic_partition int, msg_offset long")
    with monkeypatch.context() as stopped:
        stopped.setattr(store.manifest, "commit", lambda *a: None)
        store.write_batch(rows, "s-000")
    assert store.read() is None
    assert store.write_batch(rows, "s-000") and not store.write_batch(rows, "s-000")
    assert store.read().count() == 1


def test_rewriting_puts_changed_rows_in_place(spark):
    store = _store_of_days(spark)
    assert store.rewrite(lambda rows: rows.where("msg_offset < 10"))
    assert store.read().count() == 7
    assert not KeyedStore(spark, _root(spark)).rewrite(lambda rows: rows)
