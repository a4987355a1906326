"""Checksums, CSV reading, typing rules and streaming resume on small built inputs."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise.functions.parsing import parse_date_text, parse_flag
from churnwise.schemas import RAW_SCHEMAS
from churnwise.sources.checksums import checksums_pass, verify_checksums
from churnwise.sources.csv import read_headed_csv
from churnwise.streaming import jobs as sj
from churnwise.streaming.keyed_table import read_current


def test_flag_rule(spark):
    texts = ["True", "1", "yes", " YES\t", "\nfalse", " false ", "0", "no", None, "unknown", "t", "y", "1.0", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_flag("t")).collect()]
    assert got == [True, True, True, True] + [False] * 10


def test_date_rule(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-01-05 10:11:12", "2024-01-05T10:11:12.25", "31/12/2023",
             "2024-1-5", " 2024-01-05", "2024-01-05\n", "", None, "TBD", "2024-01-05 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] is not None for r in df.select(parse_date_text("t")).collect()]
    assert got == [True, False, True, True, False, False, False, False, False, False, False, False]


def test_checksums_cover_every_status(spark):
    # Made-up file contents and manifest lines for the test.
    files = [("data/a.csv", b"a,b\n1,2\n"), ("data/b.csv", b"x\r\ny\r\n"), ("data/c.csv", b"")]
    sha = {p: hashlib.sha256(c).hexdigest() for p, c in files}
    manifest = [
        "# sha256 of exports",
        "",
        "   \t ",
        f"{sha['data/a.csv'].upper()}  data/a.csv",
        f"{sha['data/b.csv']}\tdata/b.csv",
        f"  {'0' * 64}  data/c.csv",
        f"{sha['data/a.csv'].upper()}  data/missing.csv",
        f"{sha['data/a.csv'].upper()}  data/a.csv",
    ]
    files_df = spark.createDataFrame(
        [(p, None, len(c), bytearray(c)) for p, c in files],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    report = verify_checksums(files_df, spark.createDataFrame([(m,) for m in manifest], "line string"))
    got = sorted((r["path"], r["status"]) for r in report.collect())
    assert got == [("data/a.csv", "OK"), ("data/a.csv", "OK"), ("data/b.csv", "OK"),
                   ("data/c.csv", "MISMATCH"), ("data/missing.csv", "MISSING")]
    assert not checksums_pass(report)
    assert checksums_pass(report.where(F.col("status") == "OK"))


def test_csv_binds_by_header_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "accounts.csv")
    # Made-up account rows for the test, columns in a different order than the schema.
    text = (
        'seats,churn_flag,account_id,account_name,is_trial,industry,country,signup_date,referral_source,plan_tier\n'
        '12,True,A-1,"  Name, ""quoted""\nsecond line ",False,NA,US,2024-01-01,,Pro\n'
        ',n/a,A-2,None,#N/A,Retail,null,TBD,organic,<NA>\n'
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_headed_csv(spark, path, RAW_SCHEMAS["accounts"])
    rows = {r["account_id"]: r for r in df.collect()}
    assert df.columns == [f.name for f in RAW_SCHEMAS["accounts"].fields]
    assert rows["A-1"]["account_name"] == '  Name, "quoted"\nsecond line '
    assert rows["A-1"]["seats"] == 12 and rows["A-1"]["industry"] is None and rows["A-1"]["referral_source"] is None
    assert rows["A-2"]["seats"] is None and rows["A-2"]["account_name"] is None and rows["A-2"]["plan_tier"] is None
    assert rows["A-2"]["signup_date"] == "TBD"


@pytest.fixture()
def usage_landing(spark, small_dir):
    """The sf0.001 usage table split into four files in a landing folder."""
    folder = tempfile.mkdtemp(prefix="landing-")
    usage = spark.read.schema(RAW_SCHEMAS["feature_usage"]).parquet(f"{small_dir}/feature_usage.parquet")
    parts = usage.withColumn("_p", F.pmod(F.col("usage_id"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/batch{i}")
    return folder, usage


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_stream_resumes_and_counts_each_row_once(spark, usage_landing, compact_every):
    landing, usage = usage_landing
    stage = tempfile.mkdtemp(prefix="stream-")
    table, ckpt, source = f"{stage}/table", f"{stage}/ckpt", f"{stage}/in/feature_usage.parquet"
    os.makedirs(source)
    batches = sorted(os.listdir(landing))

    def land(name):
        for f in os.listdir(os.path.join(landing, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(landing, name, f), os.path.join(source, f"{name}-{f}"))

    def run():
        stream = sj.table_stream(spark, f"{stage}/in", "feature_usage", max_files_per_trigger=1)
        q = sj.run_keyed_aggregation(
            sj.subscription_usage_updates(stream), ["subscription_id"], table, ckpt, compact_every=compact_every
        )
        q.awaitTermination()

    land(batches[0])
    land(batches[1])
    run()
    land(batches[2])
    land(batches[3])
    run()
    got = {r["subscription_id"]: (r["events"], r["total_usage_count"]) for r in read_current(spark, table, ["subscription_id"]).collect()}
    expected = {
        r["subscription_id"]: (r["events"], r["total"])
        for r in usage.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.count("*").alias("events"), F.sum(F.coalesce("usage_count", F.lit(0))).alias("total"))
        .collect()
    }
    assert got == expected


def test_export_folder_reader_feeds_checksums(spark):
    from churnwise.sources.tables import read_export_folder, read_manifest_file

    root = tempfile.mkdtemp(prefix="exports-")
    os.makedirs(os.path.join(root, "data", "raw"))
    # Made-up export files for the test.
    contents = {"data/raw/a.csv": b"id\n1\n", "data/raw/b.csv": b"id\r\n2\r\n"}
    for rel, body in contents.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(body)
    files = read_export_folder(spark, root)
    assert sorted(r["path"] for r in files.collect()) == sorted(contents)
    manifest_path = os.path.join(root, "checksums.txt")
    with open(manifest_path, "w", encoding="utf-8") as fh:
        fh.write("# sha256 of raw exports\n\n")
        for rel, body in contents.items():
            fh.write(f"{hashlib.sha256(body).hexdigest()}  {rel}\n")
    manifest = read_manifest_file(spark, manifest_path)
    files = files.where(F.col("path") != "checksums.txt")
    assert checksums_pass(verify_checksums(files, manifest))
    assert verify_checksums(files, manifest).count() == 2


def _python_date(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?", text):
        return None
    head, rest = text[:10], text[11:]
    try:
        day = dt.date.fromisoformat(head)
        if not rest:
            return dt.datetime(day.year, day.month, day.day)
        hh, mm, ss = int(rest[0:2]), int(rest[3:5]), int(rest[6:8])
        frac = rest[9:] if len(rest) > 8 else ""
        micros = int((frac + "000000")[:6]) if frac else 0
        return dt.datetime(day.year, day.month, day.day, hh, mm, ss, micros)
    except ValueError:
        return None


def _python_flag(text):
    return text is not None and text.strip(" \t\n\r\x0b\x0c").lower() in ("true", "1", "yes")


def test_typing_rules_match_plain_python_on_random_text(spark):
    import random

    rnd = random.Random(11)
    words = ["True", "true", " TRUE", "yes ", "YES", "1", "\n1\t", "0", "no", "False", "t", "y", "1.0", "", "N/A",
             "unknown", "\x0bYes\x0c", "tru e", "yesyes"]
    texts = []
    for _ in range(400):
        y, m, d = rnd.randint(1990, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        hh, mi, ss = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        texts.append(rnd.choice([
            base, f"{base} {hh:02d}:{mi:02d}:{ss:02d}", f"{base}T{hh:02d}:{mi:02d}:{ss:02d}",
            f"{base} {hh:02d}:{mi:02d}:{ss:02d}.{rnd.randint(0, 999999)}", f"{d:02d}/{m:02d}/{y}",
            f" {base}", f"{base}\n", base.replace("-", "/"), f"{y}-{m}-{d}",
        ]))
    texts += words + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", parse_date_text("t").alias("d"), parse_flag("t").alias("f")).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row["d"] == _python_date(text), repr(text)
        assert row["f"] == _python_flag(text), repr(text)


def test_daily_feature_usage_from_out_of_order_batches(spark, usage_landing):
    landing, usage = usage_landing
    stage = tempfile.mkdtemp(prefix="stream-daily-")
    source = f"{stage}/in/feature_usage.parquet"
    os.makedirs(source)
    for name in sorted(os.listdir(landing), reverse=True):
        for f in os.listdir(os.path.join(landing, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(landing, name, f), os.path.join(source, f"{name}-{f}"))
    stream = sj.table_stream(spark, f"{stage}/in", "feature_usage", max_files_per_trigger=1)
    keys = ["usage_day", "feature_name", "subscription_id"]
    q = sj.run_keyed_aggregation(sj.daily_feature_subscription_updates(stream), keys, f"{stage}/table",
                                 f"{stage}/ckpt", compact_every=3)
    q.awaitTermination()
    got = {(r["usage_day"], r["feature_name"]): (r["events"], r["total_usage_count"], r["subscriptions"])
           for r in sj.roll_up_daily_feature_usage(read_current(spark, f"{stage}/table", keys)).collect()}
    ts = parse_date_text("usage_date")
    expected = {
        (r["d"], r["feature_name"]): (r["e"], r["t"], r["s"])
        for r in usage.where(ts.isNotNull() & F.col("feature_name").isNotNull())
        .groupBy(ts.cast("date").alias("d"), "feature_name")
        .agg(F.count("*").alias("e"), F.sum(F.coalesce("usage_count", F.lit(0))).alias("t"),
             F.countDistinct("subscription_id").alias("s"))
        .collect()
    }
    assert got == expected
