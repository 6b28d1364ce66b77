import math
import random
from collections import Counter

from pyspark.sql import functions as F

from sparkwright.functions.text import utf16_length
from sparkwright.operators import sketches
from sparkwright.operators import text as ops
from sparkwright.sources.documents import parse_documents

CASES = [
    ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb\t", ["a\tb\t"]),
    ("Word, word WORD", ["Word,", "word", "WORD"]),
]


def tokens_of(spark, lines, texts):
    docs = parse_documents(lines(texts))
    rows = ops.tokenize(docs).orderBy("doc_id", "pos").collect()
    out = {i + 1: [] for i in range(len(texts))}
    for r in rows:
        out[r["doc_id"]].append(r["word"])
    return [out[i + 1] for i in range(len(texts))]


def test_tokenize_edge_cases(spark, lines):
    got = tokens_of(spark, lines, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_trailing_carriage_return_is_removed_once(spark, lines):
    docs = parse_documents(lines(["a b\r", "\r", "x\r\r", "c\rd"])).orderBy("doc_id").collect()
    assert [d["text"] for d in docs] == ["a b", "", "x\r", "c\rd"]


def test_utf16_length(spark):
    df = spark.createDataFrame([("😀",), ("é",), ("",), ("abc",)], "word string")
    assert [r[0] for r in df.select(utf16_length(F.col("word"))).collect()] == [2, 2, 0, 3]


def test_average_word_length_truncates(spark, lines):
    docs = parse_documents(lines(["a a a bbbb"]))
    r = ops.average_word_length(ops.word_count(ops.tokenize(docs))).collect()[0]
    assert r["avg_len"] == 2 and r["avg_len_exact"] == 2.5


def test_average_word_length_empty_is_null(spark, lines):
    docs = parse_documents(lines(["   "]))
    r = ops.average_word_length(ops.word_count(ops.tokenize(docs))).collect()[0]
    assert r["avg_len"] is None and r["avg_len_exact"] is None


def test_three_strategies_agree_with_python(spark, lines):
    # Made-up text for the test, with double, leading and trailing spaces and repeats.
    texts = ["the cat  the", " dog", "", "   ", "the\tcat", "dog dog dog ", "😀 😀 é"] * 3
    expected = Counter(w for t in texts for w in (([""] if t == "" else (t.rstrip(" ").split(" ") if t.rstrip(" ") else []))))
    docs = parse_documents(lines(texts))
    tokens = ops.tokenize(docs)
    for result in (ops.word_count(tokens), ops.word_count_salted(tokens, 3), ops.word_count_by_partition(docs, 4)):
        assert dict((r["word"], r["count"]) for r in result.collect()) == dict(expected)


def test_document_lengths_and_frequency(spark, lines):
    docs = parse_documents(lines(["a b a", "", "  ", "b"]))
    lengths = {r["doc_id"]: (r["n_tokens"], r["n_distinct"]) for r in ops.document_lengths(docs).collect()}
    assert lengths == {1: (3, 2), 2: (1, 1), 3: (0, 0), 4: (1, 1)}
    freq = {r["word"]: (r["n_docs"], r["count"]) for r in ops.document_frequency(docs).collect()}
    assert freq == {"a": (1, 2), "b": (2, 2), "": (1, 1)}


def test_top_words_ties_by_code_point(spark, lines):
    docs = parse_documents(lines(["b a B c c", "a b"]))
    top = ops.top_words(ops.word_count(ops.tokenize(docs)), 3).collect()
    assert [(r["rank"], r["word"], r["count"]) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_corpus_statistics_per_file(spark):
    rows = [(1, "f1", 1, "a bb"), (2, "f1", 2, "a"), (3, "f2", 1, "  ")]
    docs = parse_documents(spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string"),
                           keep_source=True)
    stats = {r["file_name"]: r for r in ops.corpus_statistics(docs, by=("file_name",)).collect()}
    assert (stats["f1"]["n_documents"], stats["f1"]["n_tokens"], stats["f1"]["n_words"], stats["f1"]["avg_len"]) == (2, 3, 2, 1)
    assert (stats["f2"]["n_documents"], stats["f2"]["n_tokens"], stats["f2"]["n_words"], stats["f2"]["avg_len"]) == (1, 0, 0, None)


def test_heavy_hitters_guarantees(spark, lines):
    # Made-up corpus: a few frequent words over a long tail of distinct ones.
    texts = [" ".join(["hot"] * 50 + ["warm"] * 10 + [f"w{i}_{j}" for j in range(40)]) for i in range(60)]
    docs = parse_documents(lines(texts)).repartition(4)
    tokens = ops.tokenize(docs)
    exact = Counter(w for t in texts for w in t.split(" "))
    n = sum(exact.values())
    phi = 0.05
    got = {r["word"]: r["count_estimate"] for r in sketches.heavy_hitters(tokens, phi).collect()}
    for w, c in exact.items():
        if c >= phi * n:
            assert w in got
        if c < phi * n / 2:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= phi * n / 2


def test_misra_gries_summary_is_bounded(spark, lines):
    texts = [" ".join(f"u{i}_{j}" for j in range(100)) for i in range(50)]
    summary = sketches.misra_gries(ops.tokenize(parse_documents(lines(texts))).coalesce(1), capacity=20)
    assert summary.count() <= 20


def test_approx_vocabulary_size_within_two_percent(spark, lines):
    texts = [" ".join(f"v{i}_{j}" for j in range(200)) for i in range(100)] + [""]
    r = sketches.approx_vocabulary_size(parse_documents(lines(texts))).collect()[0]
    exact = 100 * 200 + 1
    assert abs(r["n_words_estimate"] - exact) / exact < 0.02
    assert r["n_documents"] == 101


def test_word_count_report_matches_vocabulary(spark, data_dir):
    from sparkwright.plans import text

    r = text.word_count_report(spark, f"{data_dir}/sf0.001").collect()[0]
    assert r["n_words"] == text.vocabulary_size(spark, f"{data_dir}/sf0.001").collect()[0]["n_words"]
    assert r["n_documents"] == text.count_documents(spark, f"{data_dir}/sf0.001").collect()[0]["n_documents"]


def test_keywords_equal_brute_force_with_a_word_in_every_document(spark):
    draw = random.Random(6)
    texts = [" ".join(["the", *draw.choices("abcdefghijklmnop", k=draw.randint(0, 30))]) for _ in range(90)] + ["", "   ", None, "the the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, ops.document_keywords(docs).collect()))
    counts = [Counter([""] if t == "" else t.rstrip(" ").split(" ") if t and t.strip(" ") else []) for t in texts]
    n_docs = Counter(w for c in counts for w in c)
    expected = []
    for i, words in enumerate(counts):
        scores = sorted((-n * math.log(len(texts) / n_docs[w]), w, n) for w, n in words.items())
        expected += [(i, rank, w, n, -s) for rank, (s, w, n) in enumerate(scores[:10], 1)]
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert all(math.isclose(a[4], b[4], abs_tol=1e-12) for a, b in zip(found, expected))
