"""CSV deliveries come back character by character, and bad ones are refused."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest

from churnscope.sources import deliveries, tables

HEADER = "customer_id,transaction_date,amount,loaded_at"
LOADED = dt.datetime(2025, 3, 2, 1, 2, 3, 123456)
# Ids made up for the test, with everything that CSV can garble.
IDS = ["C1", " C1", "C1 ", "c1", "a,b", 'say "x"', '"', "two\nlines", "cr\rhere", "both\r\nhere", "", "Zoë 中", "\\", '\\"', "#1", "NULL", "\t"]


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
        f.write(text)
    return folder


def quoted(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def test_every_character_comes_back(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [f"{quoted(i)},2025-03-01,{0.1 + 0.2},2025-03-02 01:02:03.123456" for i in IDS]
    write(folder, "with breaks [1].csv", "\n".join([HEADER, *lines]) + "\n")
    write(folder, "plain.csv", f"{HEADER}\nC2,2025-03-01,-0.5,2025-03-02T01:02:03.123456\nC3,2025-03-01,1e3,2025-03-02 01:02:03.123456\n")
    load = deliveries.load_purchases(spark, folder)
    found = {r.customer_id: (r.transaction_date, r.amount, r.loaded_at) for r in load.valid.collect()}
    day = dt.date(2025, 3, 1)
    assert found == {**{i: (day, 0.1 + 0.2, LOADED) for i in IDS}, "C2": (day, -0.5, LOADED), "C3": (day, 1000.0, LOADED)}
    assert load.quarantine.collect() == []


def test_rejected_lines_are_kept_with_their_reason(spark):
    lines = ["C1,2025-03-01,5,2025-03-02 00:00:00", ",2025-03-01,5,2025-03-02 00:00:00", "C2,,,2025-03-02 00:00:00", "C3,2025-03-01,five,2025-03-02 00:00:00", "C4,2025-03-01"]
    folder = write(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "a.csv", "\n".join([HEADER, *lines, lines[0]]))
    load = deliveries.load_purchases(spark, folder)
    assert [r.customer_id for r in load.valid.collect()] == ["C1"]
    reasons = {(r.customer_id, r.reason, r.unreadable_line) for r in load.quarantine.collect()}
    assert reasons == {
        (None, "null_customer_id", None), ("C2", "null_transaction_date;null_amount", None),
        ("C3", "unreadable_line", lines[3]), ("C4", "unreadable_line", lines[4]),
    }


def test_customer_master(spark):
    text = 'customer_id,signup_date,true_lifetime_days,last_purchase_date\nA,2025-02-01,90,\nA,2025-01-01,80,\n"",,,\nB,x,1,\n'
    load = deliveries.load_shoppers(spark, write(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "a.csv", text))
    assert sorted((r.customer_id, str(r.signup_date), r.true_lifetime_days) for r in load.master.collect()) == [("", "None", None), ("A", "2025-01-01", 80)]
    assert {r.reason for r in load.quarantine.collect()} == {"null signup_date", "unreadable_line"}


def test_missing_files_and_other_columns_are_errors(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        deliveries.load_purchases(spark, f"{folder}/none.csv")
    with pytest.raises(FileNotFoundError):
        deliveries.load_purchases(spark, folder)
    write(folder, "a.csv", "customer_id,amount,transaction_date,loaded_at\nC1,5,2025-03-01,2025-03-02 00:00:00\n")
    with pytest.raises(Exception, match="(?i)header"):
        deliveries.load_purchases(spark, folder).valid.collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_equals_pythons_reader(spark, line_end):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.csv", "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=line_end)
        out.writerow(HEADER.split(","))
        out.writerows([i, "2025-03-01", 1.5, "2025-03-02 00:00:00"] for i in IDS if i)
    raw = deliveries.read_delivery(spark, folder, tables.PURCHASES_SCHEMA)
    with open(f"{folder}/a.csv", newline="", encoding="utf-8") as f:
        expected = [r["customer_id"] for r in csv.DictReader(f)]
    if line_end == "\r\n":
        expected = [i.replace("\r\n", "\n") for i in expected]
    assert sorted(r.customer_id for r in raw.collect()) == sorted(expected)
