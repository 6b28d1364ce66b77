import time
from sparkwright.operators import text as tops
from sparkwright.sources.documents import parse_documents
from sparkwright.streaming import ingest, text

LINES = "line_id bigint, file_name string, line_no int, line string"
REVIEW_LINES = "line_id bigint, file_name string, line_no int, received_at timestamp, line string"


def land(spark, landing, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")


def stop_after_first_batch(query):
    deadline = time.time() + 60
    while time.time() < deadline and not query.recentProgress and query.isActive:
        time.sleep(0.1)
    query.stop()


def test_word_counts_survive_stops(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up documents, landed in three files over two runs.
    batches = [["a b a", "", "  "], ["b  c", "a"], ["c c c", "😀 a"]]
    all_texts = []
    line_id = 0
    for i, texts in enumerate(batches):
        rows = []
        for j, t in enumerate(texts):
            line_id += 1
            rows.append((line_id, f"f{i}", j + 1, t))
        all_texts += rows
        land(spark, landing, f"part-{i}", rows, LINES)
        if i == 1:
            stop_after_first_batch(text.start_corpus_counts(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1,
                                                            trigger={"processingTime": "0 seconds"}))
            text.start_corpus_counts(spark, f"{landing}/*", out, ckpt).awaitTermination()
    text.start_corpus_counts(spark, f"{landing}/*", out, ckpt).awaitTermination()
    text.start_corpus_counts(spark, f"{landing}/*", out, ckpt).awaitTermination()
    docs = parse_documents(spark.createDataFrame(all_texts, LINES))
    expected = sorted(tops.word_count(tops.tokenize(docs)).collect())
    assert sorted(text.word_counts(spark, out).collect()) == expected
    vocab = text.vocabulary(spark, out).collect()[0]
    assert (vocab["n_documents"], vocab["n_words"]) == (7, len(expected))


def test_streamed_points_and_set_aside_lines(spark, tmp_path):
    from sparkwright.streaming import points

    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up point lines: two good ones, one without its tag, one junk line.
    rows = [(1, "p0", 1, "0 0 t"), (2, "p0", 2, "9 9 t"), (3, "p0", 3, "5 5"), (4, "p0", 4, "x y t")]
    land(spark, landing, "part-0", rows, LINES)
    points.start_assign_clusters(spark, f"{landing}/*", [[0.0, 0.0], [10.0, 10.0]], out, ckpt, dims=2).awaitTermination()
    got = {r["point_id"]: (r["cluster"], r["dist"]) for r in points.assignments(spark, out).collect()}
    assert got == {1: (0, 0.0), 2: (1, 2.0)}
    reasons = {r["line_id"]: r["reason"] for r in points.set_aside(spark, out).collect()}
    assert reasons == {3: "bad_dims", 4: "unparsable"}


def test_ingested_files_are_recorded(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ckpt")
    land(spark, landing, "part-0", [(1, "r0", 1, None, "p,u,1.0"), (2, "r0", 2, None, "")], REVIEW_LINES)
    ingest.ingest_new_files(spark, f"{landing}/*", table, ckpt)
    assert {r["file_name"]: r["n_lines"] for r in ingest.ingested_files(spark, table).collect()} == {"r0": 2}


def test_weeks_close_and_late_reviews_are_set_aside(spark, tmp_path):
    from sparkwright.streaming import weekly

    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    monday = 1577664000  # 2019-12-30, in seconds
    day = 86400
    # Made-up reviews in files of three days; the week ends on 2020-01-06 and closes on 2020-02-05.
    files = {"2020/01/05": [f"p1,u1,4.0,{monday}", f"p2,u1,2.0,{monday + 6 * day}", "p9,u1,1.0"],
             "2020/02/04": [f"p1,u2,3.0,{monday + day}", f"p3,u2,5.0,{monday + 30 * day}"],
             "2020/02/05": [f"p2,u3,5.0,{monday}", f"p2,u3,5.0,{monday}", f"p3,u4,4.0,{monday + 30 * day}"]}
    for i, (name, texts) in enumerate(files.items()):
        land(spark, landing, f"part-{i}", [(10 * i + j, f"r/{name}/a.csv", j, None, t) for j, t in enumerate(texts)], REVIEW_LINES)
        for _ in range(2):
            weekly.start_weekly_top(spark, f"{landing}/*", out, ckpt, n=1).awaitTermination()
    found = sorted((str(r.week_start), r.rank, r.product_id, r.n_reviews, r.mean_rating) for r in weekly.weekly_top(spark, out, 1).collect())
    assert found == [("2019-12-30", 1, "p1", 2, 3.5), ("2020-01-27", 1, "p3", 2, 4.5)]
    assert sorted(r.line_id for r in weekly.late_reviews(spark, out).collect()) == [20, 21]
    assert {str(r.week_start) for r in weekly.open_weeks(spark, f"{out}/weeks").collect()} == {"2020-01-27"}


def test_centers_follow_files_one_by_one(spark, tmp_path):
    from sparkwright.streaming import centers

    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up points of four files, two of which land together in the other order; one holds no point.
    files = [[("a", ["0 2 t", "9 9 t", "junk"])], [("c", ["7 7 t"]), ("b", ["2 0 t", "1 1 t"])], [("d", ["5"])]]
    first = {"a": 1, "b": 11, "c": 21, "d": 31}
    for i, group in enumerate(files):
        land(spark, landing, f"part-{i}", [(first[f] + j, f, j, t) for f, texts in group for j, t in enumerate(texts)], LINES)
        for _ in range(2):
            centers.start_centers(spark, f"{landing}/*", [[0.0, 0.0], [10.0, 10.0]], out, ckpt).awaitTermination()
    w = 0.9 * 1 + 2  # files a and b give the first center one and two points
    near = ((0.9 * 0 + 3) / w, (0.9 * 2 + 1) / w), w * 0.9 * 0.9, 3
    v = 0.9 * 0.9 * 1
    far = ((v * 9 + 7) / (v + 1),) * 2, (v + 1) * 0.9, 2
    for row, (center, weight, n) in zip(centers.current_centers(spark, out).collect(), (near, far)):
        assert row.n_points == n and abs(row.weight - weight) < 1e-12
        assert max(abs(x - y) for x, y in zip(row.center, center)) < 1e-12
    assert sorted(r.line_id for r in centers.set_aside(spark, out).collect()) == [3, 31]
