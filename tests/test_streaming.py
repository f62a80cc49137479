"""Streaming jobs give the batch result, across batches and after a restart."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from churnscope.operators.profiling import monthly_activity
from churnscope.sources.tables import PURCHASES_SCHEMA, valid_purchases
from churnscope.streaming import purchases as streams


def _log_rows():
    # Made-up purchase log: a replay split across files, invalid rows and a late row.
    d = dt.date
    ts = dt.datetime
    return [
        [
            ("C1", d(2025, 1, 5), 10.0, ts(2025, 1, 6, 2)),
            ("C1", d(2025, 1, 5), 10.0, ts(2025, 1, 6, 3)),  # same-day repeat, kept
            ("C2", d(2025, 1, 7), 5.5, ts(2025, 1, 8, 1)),
            (None, d(2025, 1, 7), 1.0, ts(2025, 1, 8, 1)),
        ],
        [
            ("C2", d(2025, 1, 7), 5.5, ts(2025, 1, 8, 1)),  # replay of a row from the first file
            ("C3", d(1970, 1, 1), 3.0, ts(2025, 2, 1, 1)),
            ("C3", d(2025, 2, 1), None, ts(2025, 2, 2, 1)),
            ("C1", d(2025, 2, 3), -4.0, ts(2025, 2, 4, 1)),
        ],
        [
            ("C4", d(2025, 1, 20), 7.0, ts(2025, 3, 1, 1)),  # 40 days late, still January
            ("C2", d(2025, 3, 2), 9.0, ts(2025, 3, 3, 1)),
            ("C2", d(2025, 3, 2), 9.0, ts(2025, 3, 3, 1)),  # replay inside one file
        ],
    ]


def _write_files(spark, folder, chunks, first=0):
    for i, rows in enumerate(chunks, start=first):
        spark.createDataFrame(rows, PURCHASES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_ingest_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _log_rows()
    source = f"{root}/source"
    _write_files(spark, source, chunks[:2])
    args = (f"{root}/table", f"{root}/quarantine", f"{root}/progress")
    streams.ingest_purchases(spark, f"{source}/*", *args, max_files_per_trigger=1)
    # The stream stops after the first two files; the third arrives before the restart.
    _write_files(spark, source, chunks[2:], first=2)
    streams.ingest_purchases(spark, f"{source}/*", *args, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in streams.read_ingested(spark, f"{root}/table").collect())
    raw = spark.createDataFrame([r for c in chunks for r in c], PURCHASES_SCHEMA)
    want = sorted(tuple(r) for r in valid_purchases(raw).collect())
    assert got == want
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == 3


def test_files_out_of_order_lose_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _log_rows()[::-1]  # the newest rows first, and a replay before its original
    source, args = f"{root}/source", (f"{root}/table", f"{root}/quarantine", f"{root}/progress")
    for i, chunk in enumerate(chunks):  # the stream stops after each file
        _write_files(spark, source, [chunk], first=i)
        streams.ingest_purchases(spark, f"{source}/*", *args)
    got = sorted(tuple(r) for r in streams.read_ingested(spark, f"{root}/table").collect())
    raw = spark.createDataFrame([r for c in chunks for r in c], PURCHASES_SCHEMA)
    assert got == sorted(tuple(r) for r in valid_purchases(raw).collect())


def test_repeated_batch_is_stored_once(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    raw = spark.createDataFrame(_log_rows()[0], PURCHASES_SCHEMA)
    for _ in range(2):  # as after a failure between the write and the stream's own record of it
        assert streams.store_new_purchases(raw, 0, path).count() == 3
    assert streams.store_new_purchases(raw, 1, path).count() == 0
    assert streams.read_ingested(spark, path).count() == 3


def test_monthly_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _log_rows()
    source = f"{root}/source"
    _write_files(spark, source, chunks)
    streams.monthly_activity_stream(spark, f"{source}/*", f"{root}/monthly", f"{root}/progress", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in streams.read_monthly_activity(spark, f"{root}/monthly").collect())
    raw = spark.createDataFrame([r for c in chunks for r in c], PURCHASES_SCHEMA)
    want = sorted(
        tuple(r) for r in monthly_activity(valid_purchases(raw)).select("month", "buyers", "purchases", "revenue").collect()
    )
    assert got == want


def test_score_refresh_equals_batch_scoring(spark, data_root):
    from churnscope.plans import model_jobs, stream_jobs

    base = f"{data_root}/sf0.001"
    streamed = sorted(tuple(r) for r in stream_jobs.streaming_score_refresh(spark, base).collect())
    batch = sorted(tuple(r) for r in model_jobs.batch_scoring_run(spark, base).collect())
    assert streamed == batch


def test_alerts_are_issued_changed_and_withdrawn(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    d = dt.date
    row = lambda customer, day, late=0: (customer, day, 1.0, dt.datetime.combine(day, dt.time(23)) + dt.timedelta(days=late))
    chunks = [
        [row("A", d(2025, 1, 1)), row("B", d(2025, 1, 10)), row("C", d(2025, 2, 1))],
        [row("C", d(2025, 2, 20))],  # ten days on, B is due as well
        [row("B", d(2025, 1, 30), 30), row("A", d(2025, 2, 25))],  # a late purchase disproves B's alert, and A returns
        [row("D", d(2025, 3, 2))],  # B is due again, since January 30
    ]
    expected = [
        {("A", d(2025, 1, 1), None)},
        {("A", d(2025, 1, 1), None), ("B", d(2025, 1, 10), None)},
        {("A", d(2025, 1, 1), d(2025, 2, 25))},
        {("A", d(2025, 1, 1), d(2025, 2, 25)), ("B", d(2025, 1, 30), None)},
    ]
    for i, (chunk, alerts) in enumerate(zip(chunks, expected, strict=True)):  # the stream stops after each file
        _write_files(spark, f"{root}/source", [chunk], first=i)
        streams.inactivity_alert_stream(spark, f"{root}/source/*", f"{root}/alerts", f"{root}/progress")
        found = streams.read_alerts(spark, f"{root}/alerts").collect()
        assert {(r.customer_id, r.last_purchase, r.returned_on) for r in found} == alerts
        assert all((r.alert_date - r.last_purchase).days == 31 for r in found)


def test_alerts_do_not_depend_on_batches(spark):
    rng = random.Random(1)
    start = dt.date(2025, 1, 1)
    rows = [(f"C{rng.randrange(12)}", start + dt.timedelta(days=rng.randrange(250)), 1.0, dt.datetime(2025, 9, 9, i % 24)) for i in range(90)]
    days = spark.createDataFrame([r[:2] for r in rows], "customer_id string, day date").distinct()
    expected = sorted(map(str, streams.inactivity_alerts(days, max(r[1] for r in rows)).collect()))
    for size in (90, 23):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _write_files(spark, f"{root}/source", [rows[i : i + size] for i in range(0, 90, size)])
        streams.inactivity_alert_stream(spark, f"{root}/source/*", f"{root}/alerts", f"{root}/progress", max_files_per_trigger=1)
        assert sorted(map(str, streams.read_alerts(spark, f"{root}/alerts").collect())) == expected


def test_merged_batches_are_read_once(spark, monkeypatch):
    monkeypatch.setattr(streams, "MERGED_BATCHES", 3)
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    table = streams.BatchTable(spark, path, streams.DAYS)
    for batch in range(8):
        rows = spark.createDataFrame([(f"C{batch}", dt.date(2025, 1, 1))], streams.DAYS)
        for _ in range(2):  # a batch may run again
            assert [r.customer_id for r in table.write(batch, rows).collect()] == [f"C{batch}"]
    assert {n for n in table.folders() if n < 0} == {-3, -6}
    for before in [*range(9), None]:
        found = table.read(before)
        assert sorted(r.customer_id for r in found.collect()) == [f"C{i}" for i in range(8 if before is None else before)]
    assert len({f.rsplit("/batch=", 1)[1].split("/")[0] for f in table.read().inputFiles()}) == 4
