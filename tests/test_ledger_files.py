"""Ledger decoding and appends, folder listings, CSV round trips and file streams."""

import datetime as dt
import os

import pandas as pd
from quarry.session import work_path
from quarry.sources import csv as csv_source
from quarry.sources import versions
from quarry.sources.tables import SHOP_ORDERS_SCHEMA


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _make_folder(root, entries):
    for name, content in entries:
        full = os.path.join(root, name)
        if content is None:
            os.makedirs(full, exist_ok=True)
            with open(os.path.join(full, "n.csv"), "w") as fh:
                fh.write("n")
        else:
            with open(full, "w") as fh:
                fh.write(content)


ENTRIES = [("a.csv", "x"), ("b c.csv", "y"), ("p+q%.csv", "z"), ("empty.done", ""), ("_SUCCESS", "s"), (".hid", "h"), ("sub", None)]


ORDERS = [
    (1, 1, 10, 100, 1, "Visa", dt.datetime(2026, 3, 1, 1, 2, 3, 456789)),
    (1, 1, 10, 100, 1, "Visa", dt.datetime(2026, 3, 1, 1, 2, 3, 456789)),
    (2, 2, None, 50, 2, " paypal ", None),
    (3, None, 11, 70, None, 'cr,"edit"', dt.datetime(2026, 3, 2)),
    (4, 2, 12, None, 3, "\tcash", dt.datetime(2026, 3, 3)),
    (5, 3, 13, 80, 1, "Espèces", dt.datetime(2026, 3, 4)),
]


def _orders(spark):
    return spark.createDataFrame(ORDERS, SHOP_ORDERS_SCHEMA)


def _write_csv(df, path):
    df.repartition(2).write.options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_text_and_rows(spark):
    path = work_path(spark, "test-csv")
    _write_csv(_orders(spark), path)
    got = csv_source.read_order_csv(spark, path)
    assert got.schema == SHOP_ORDERS_SCHEMA
    assert _bag(got) == _bag(_orders(spark))
    inferred = csv_source.read_order_csv(spark, path, schema=None)
    assert dict(inferred.dtypes)["order_id"] in ("int", "bigint")


def test_ingest_quarantines_unusable_lines(spark):
    path = work_path(spark, "test-ingest")
    _write_csv(_orders(spark), path)
    # A made-up export file with a non-integer amount and a short line.
    extra = os.path.join(_local(path), "extra.csv")
    with open(extra, "w") as fh:
        fh.write("order_id,shop_id,user_id,order_amount,total_items,payment_method,created_at\n")
        fh.write("9,1,1,12x,1,Visa,2026-03-05T00:00:00.000000\n")
        fh.write("10,1,1,5,1,Visa,2026-03-05T00:00:00.000000\n")
    clean, report = csv_source.ingest_order_exports(
        spark, path, work_path(spark, "test-clean"), work_path(spark, "test-quarantine")
    )
    assert sorted(r.order_id for r in clean.collect()) == [1, 1, 5, 10]
    r = report.first()
    assert (r.n_usable, r.n_quarantined) == (4, 4)


HEADER = "order_id,shop_id,user_id,order_amount,total_items,payment_method,created_at"
# Made-up export files: line breaks, quotes and commas in fields, other column orders, and records with faults.
EXPORTS = {
    "a [1].csv": HEADER + '\n1,2,3,4,5,"Visa\ncard, ""gold"" ",2026-03-05T00:00:00.000000\n\n2,2,3,4,,,\n1,2,3,4,5,"",\n',
    "b.csv": "created_at,payment_method,order_amount,user_id,shop_id,order_id,extra\n2026-03-06T00:00:00,cash,40,30,20,10,x\n",
    "c.csv": '"order_id","shop_id","user_id","order_amount"\n11,2,3,4\n' + HEADER + "\n",
    "d.csv": HEADER
    + '\n1,2,3,,5,Visa,\n1,2,3,4,x9,Visa,\n1,2,3,5.5,5,"two\nlines",\n1,2,3,4,5,Visa,yesterday\n1\n1,2,3,4,5,Visa,,9\n1,2,3,4,5,Visa,,9,9\n'
    + "1,2,3,4,5,Visa,,9,9,9\n",
    "empty.csv": "",
}


def test_order_exports_by_record(spark, tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / name).write_text(text)
    quarantine = work_path(spark, "test-quarantine")
    clean, report = csv_source.ingest_order_exports(spark, str(tmp_path), work_path(spark, "test-clean"), quarantine, escape='"')
    first = (1, 2, 3, 4, 5)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [
            (*first, 'Visa\ncard, "gold" ', dt.datetime(2026, 3, 5)), (2, 2, 3, 4, None, None, None), (*first, None, None),
            (10, 20, 30, 40, None, "cash", dt.datetime(2026, 3, 6)), (11, 2, 3, 4, None, None, None),
        ],
        key=str,
    )
    bad = {r.raw_record: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert bad == {
        HEADER: "too many fields",
        "1,2,3,,5,Visa,": "order_amount is empty",
        "1,2,3,4,x9,Visa,": "total_items is not of type bigint",
        '1,2,3,5.5,5,"two\nlines",': "order_amount is not of type bigint",
        "1,2,3,4,5,Visa,yesterday": "created_at is not of type timestamp_ntz",
        "1": "shop_id is empty",
        "1,2,3,4,5,Visa,,9": "too many fields",
        "1,2,3,4,5,Visa,,9,9": "too many fields",
        "1,2,3,4,5,Visa,,9,9,9": "too many fields",
    }
    assert tuple(report.first()) == (5, 9)


def test_export_without_files(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    clean, report = csv_source.ingest_order_exports(spark, str(tmp_path), str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert clean.count() == 0 and tuple(report.first()) == (0, 0)


def test_versions_switch_together_and_old_ones_go(spark, tmp_path):
    path = str(tmp_path / "set")
    assert versions.current_version(spark, path) is None
    writer = versions.VersionWriter(spark, path)
    for i in range(1, 4):
        writer.publish(a=spark.range(i), b=spark.range(10 * i))
    assert (versions.read_current(spark, path, "a").count(), versions.read_current(spark, path, "b").count()) == (3, 30)
    assert len(list((tmp_path / "set").glob("version-*"))) == 2
    spark.range(7).write.parquet(f"{path}/version-unfinished/a")  # a run that broke off before its commit
    assert versions.read_current(spark, path, "a").count() == 3
    # A later run goes on from there and leaves alone what it did not write.
    versions.VersionWriter(spark, path).publish(a=spark.range(4))
    assert versions.read_current(spark, path, "a").count() == 4
    assert len(list((tmp_path / "set").glob("version-*"))) == 4
