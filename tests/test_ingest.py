import os

from pyspark.sql import functions as F

from sparkwright import sinks
from sparkwright.plans import ingest


def test_every_line_lands_once_and_rerun_is_stable(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "reviews")
    first = sorted(ingest.ingest_reviews(spark, tables, out_dir=out).collect())
    second = sorted(ingest.ingest_reviews(spark, tables, out_dir=out).collect())
    assert first == second
    snapshot = sinks.read_snapshot(spark, out)
    total = spark.read.parquet(os.path.join(tables, "review_lines.parquet")).count()
    assert snapshot.count() == total
    assert snapshot.select("line_id").distinct().count() == total
    assert ingest.quarantine(snapshot).count() + len(first) == total


def test_point_reasons(spark, lines):
    # Made-up point lines: good, missing tag, junk.
    texts = ["1 2 3 4 5 6 7 t", "1 2 3 4 5 6 7", "x 1 2 3 4 5 6 7", ""]
    out = {r["line_id"]: r["reason"] for r in ingest.point_outcomes(lines(texts), 7).collect()}
    assert out == {1: None, 2: "bad_dims", 3: "unparsable", 4: "unparsable"}


def test_labeled_point_reasons(spark, lines):
    texts = ["1.0,2.0,3", "1.0,2.0,9", "1.0,2", "1.0,2.0,3.5", "1,2,3,4"]
    out = {r["line_id"]: r["reason"] for r in ingest.labeled_point_outcomes(lines(texts), 6, 2).collect()}
    assert out == {1: None, 2: "bad_label", 3: "bad_dims", 4: "unparsable", 5: "bad_dims"}


def test_quarantine_summary_law(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    summary = ingest.quarantine_summary(spark, tables)
    per_table = {r["table_name"]: r["n"] for r in summary.groupBy("table_name").agg(F.sum("n_lines").alias("n")).collect()}
    for name, accepted in [("review_lines", ingest.accepted_reviews), ("point_lines", ingest.accepted_points)]:
        lines = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        outcomes = ingest.review_outcomes(lines.select("line_id", "file_name", "line_no", "line", "received_at")) \
            if name == "review_lines" else ingest.point_outcomes(lines)
        assert per_table.get(name, 0) == lines.count() - accepted(outcomes).count()


def test_snapshot_reader_ignores_uncommitted_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    sinks.write_snapshot(spark.range(3), table)
    (tmp_path / "t" / "snapshot=999999999999999-zzzz").mkdir()
    assert sinks.read_snapshot(spark, table).count() == 3



def test_late_reviews_counts(spark, tmp_path):
    # Made-up review lines: arrival 40 days and 2 days after the review, and one without time.
    rows = [(1, "f", 1, "2024-02-10 00:00:00", "p,u,4.0,1704067200"),
            (2, "f", 2, "2024-02-10 00:00:00", "p,u,4.0,1707350400"),
            (3, "f", 3, "2024-02-10 00:00:00", "p,u,4.0")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, received_at string, line string")
    df.withColumn("received_at", F.to_timestamp("received_at")).write.parquet(str(tmp_path / "review_lines.parquet"))
    r = ingest.late_reviews(spark, str(tmp_path)).collect()
    assert [(x["n_reviews"], x["n_late"]) for x in r] == [(2, 1)]


def splits(table):
    return table._jdf.queryExecution().optimizedPlan().toString().count("split(")


def test_review_lines_are_split_once(lines):
    rows = lines(["a,b,1.0"]).withColumn("received_at", F.lit(None).cast("timestamp"))
    assert splits(ingest.accepted_reviews(ingest.review_outcomes(rows))) == 1


def test_point_lines_are_split_once(lines):
    rows = lines(["1.0,2.0,3"])
    assert splits(ingest.accepted_labeled_points(ingest.labeled_point_outcomes(rows))) == 1
    assert splits(ingest.accepted_points(ingest.point_outcomes(rows))) == 1
