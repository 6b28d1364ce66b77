"""Operators on texts against plain Python, with null, empty, repeated and very long texts.

All texts, personal data included, are made up for these tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkwright.llm import (decontamination, line_dedup, mixing, ngram_join, page_text, personal_data, quality, queries,
                             substring_dedup, token_counts)
from sparkwright.llm.span_tagger import SpanTagger
from sparkwright.llm.stored import stored

ODD = [None, "", "  ", "one", "One", "word " * 3000, "é 字 🎉", "a\tb\nc"]


def made_texts(n: int, seed: int = 1) -> list:
    """Random texts that share passages, with near copies and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passages = [" ".join(draw.choices(words, k=60)) for _ in range(4)]
    texts = [*ODD, *ODD]
    while len(texts) < n:
        text = " ".join(draw.choices(words, k=draw.randint(1, 120)))
        if draw.random() < 0.4:
            text += " " + draw.choice(passages) + " " + " ".join(draw.choices(words, k=9))
        texts.append(text)
        if draw.random() < 0.3:
            copy = text.split(" ")
            copy[draw.randrange(len(copy))] = "changed"
            texts += [" ".join(copy), text]
    return texts


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_documents_equal_brute_force(documents):
    texts = made_texts(150)
    sets = []
    for text in texts:
        words = words_of(text.lower() if text and text.isascii() else text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))
    for _ in texts:  # smallest ids spread along links until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents(texts)).collect()}
    assert found == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_repeated_passages_equal_brute_force(documents):
    texts = made_texts(120)
    split = [words_of(t) for t in texts]
    times = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    for row in substring_dedup.remove_repeated_passages(documents(texts)).collect():
        words, gone = split[row.doc_id], set()
        for i in range(len(words) - 34):
            if times[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert {k for r in row.runs or [] for k in range(r.start, r.end)} == gone


def test_benchmark_passages_equal_brute_force(spark, documents):
    texts = made_texts(80)
    items = [(1, texts[20]), (2, "W3 w7"), (3, None), (4, "..."), (None, texts[30]), (1, texts[20])]
    table = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = plain(text)
        n = min(len(words), 10)
        for i in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[i:i + n]), set()).add("null" if item is None else str(item))
    for row in decontamination.find_passages(documents(texts), table).collect():
        words, hit, found = plain(texts[row.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(found))


def test_token_counts_equal_the_library(documents):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    draw = random.Random(4)
    parts = [" ", "  ", "a", "the", "ing", "\n", "é", "字", "🎉", "▁", "<s>", "aaa", "\0", "11", " " * 20]
    texts = [*made_texts(30), *["".join(draw.choices(parts, k=20)) for _ in range(200)], "x" * 5000]
    for row in token_counts.count_tokens(documents(texts), file, 100).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 100)


def test_copied_lines_leave_later_documents(documents):
    a, b, c = "one two three four five six", "seven eight nine ten eleven", "own line of the later text"
    texts = [None, "", f"{a}\n{b}", f"{c}\n{a}\n{b}", f"{a}\n{b}", "x\ny", "x\ny", b]
    rows = {r.doc_id: r for r in line_dedup.remove_copied_lines(documents(texts)).collect()}
    assert [rows[i].text for i in range(8)] == [None, "", f"{a}\n{b}", c, "", "x\ny", "x\ny", ""]
    assert [rows[i].n_removed for i in range(8)] == [0, 0, 0, 2, 2, 0, 0, 1] and rows[3].key == "kept"


def test_copied_lines_leave_in_any_order(documents):
    head, foot = "a header line of six words", "a footer line of six words"
    texts = [f"{foot}\nfirst\n{head}", f"{head}\nsecond\n{foot}", f"{head}\nthird\n{foot}\n{head}"]
    rows = line_dedup.remove_copied_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "second", "third"]


def test_copied_lines_may_be_short_or_without_spaces(documents):
    copied = ["roses are red\nviolets are blue", "今天的天气非常好我们去公园", "วันนี้อากาศดีมากไปเที่ยวกัน"]
    texts = [f"{start}\n{c}\n{end}" for start, end in (("x", "y"), ("own", "end")) for c in copied]
    rows = line_dedup.remove_copied_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*texts[:3], *["own\nend"] * 3]


def test_copied_lines_may_repeat(documents):
    twice = "\n".join(["the first line of the block"] * 2 + ["another line of the same block"] * 2)
    rows = line_dedup.remove_copied_lines(documents([f"h1\n{twice}\nt1", f"h2\n{twice}\nt2"])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"h1\n{twice}\nt1", "h2\nt2"]


def test_copied_lines_equal_brute_force(documents):
    draw = random.Random(2)
    kinds = ["", " ", "a", "b", "c c", "d d", "e e e", "f f f f f", "g g g g g g"]
    texts = ["\n".join(draw.choices(kinds, k=draw.randint(1, 12))) for _ in range(80)]
    filled = [[(i, x) for i, x in enumerate(t.split("\n")) if x.strip()] for t in texts]
    earlier, expected = set(), []
    for text, lines in zip(texts, filled):
        runs = [lines[i:j] for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]
        runs = {tuple(i for i, _ in r): tuple(x for _, x in r) for r in runs if sum(len(x.split()) for _, x in r) >= 5}
        gone = {i for at, run in runs.items() if run in earlier for i in at}
        earlier |= set(runs.values())
        kept, with_line = [], lines[0][0] if lines else None
        for i, x in enumerate(text.split("\n")):
            with_line = i if x.strip() else with_line
            kept += [x] if with_line not in gone else []
        expected.append("\n".join(kept))
    rows = line_dedup.remove_copied_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected != texts


def test_mix_reaches_its_targets(documents):
    draw = random.Random(5)
    texts = ["w " * draw.randint(0, 60) for _ in range(900)]
    docs = documents(texts, [draw.choice(["a", "b", "b", "b", "c", None]) for _ in texts]).withColumn("size", queries.word_count())
    targets = mixing.source_targets(docs, [5.0, 2.0, 1.0], 3.0)
    rows = mixing.mix_sources(docs, targets).collect()
    total = sum(r["size"] for r in rows)
    assert sum(r.target for r in targets.collect()) == pytest.approx(total)
    for t in targets.collect():
        taken = sum(r["size"] * r.copies for r in rows if r.source == t.source)
        assert t.target <= 3 * t.source_size and abs(taken - t.target) < 60
    assert len(rows) == 900 and max(r.copies for r in rows) <= 3
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, targets).collect()))


def test_personal_data_rules():
    text = "a.b@c-d.org +1 (555) 010-9999, 10.0.0.256; 1.2.3.4.5.6.7.8, 4111 1111 1111 1111 x@y @z.com 12345"
    found = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.rule_spans(text)]
    assert found == [("email", "a.b@c-d.org"), ("phone", "+1 (555) 010-9999"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111")]


def test_tagger_learns_spans_and_reads_long_texts():
    draw = np.random.default_rng(0)
    codes = draw.integers(2, 6, (400, 64))
    tags = (codes == 2).astype(np.int64)  # every digit is a span of its own
    tagger = SpanTagger(3).fit(codes, tags, steps=60)
    text = draw.integers(2, 6, 1000)
    assert np.mean(tagger.tag([text, text[:5], text[:0]])[0] == (text == 2)) > 0.98


def test_tagger_gradient():
    draw = np.random.default_rng(0)
    tagger, codes, tags = SpanTagger(5, 3), draw.integers(0, 20, (3, 7)), draw.integers(0, 5, (3, 7))
    gradient = tagger.gradient(codes, tags)[1]
    for name, weights in tagger.w.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weights.shape)
        kept, values = weights[at], []
        for step in (1e-5, -1e-5):
            weights[at] = kept + step
            values.append(tagger.gradient(codes, tags)[0])
        weights[at] = kept
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(gradient[name][at], rel=1e-3)


def test_grades_of_held_out_texts(documents):
    draw = random.Random(3)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts, grades = [], []
    for i in range(900):
        text = draw.choices(words, k=draw.randint(5, 60))
        grades.append(i % 3)
        if i % 3 == 0:
            text = [w + "###" for w in text]
        elif i % 3 == 1:
            text.insert(draw.randrange(len(text)), "nasty")
        texts.append(" ".join(text))
    docs = documents([*texts, *ODD])
    ratings = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    rows = {r.doc_id: r for r in quality.grade_texts(docs, quality.train_quality(docs, ratings, 3)).collect()}
    right = [(rows[i].top_chance >= 0.5) == (grades[i] == 2) for i in range(600, 900)]
    assert np.mean(right) > 0.95 and len(rows) == len(texts) + len(ODD) and rows[0].key == "kept"


def test_main_text_of_pages(spark):
    body = "<h1>Title &amp; more</h1><p>First   words<br>of the text</p><aside>Related links</aside><p>Last <b>words</b>"
    page = f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article>{body}</article><footer>Foot</footer>"
    plain = "<body><ul><li><a>Menu</a></li></ul><div>" + "".join(f"<p>{'long text ' * 12}</p>" for _ in range(3)) + "</div><div class='comments'><p>Me too</p></div>"
    rows = [(i, p, "kept", "old") for i, p in enumerate([page, plain, None, "", "<p", "<!-- open", page])]
    pages = spark.createDataFrame(rows, "page_id long, html string, id string, text string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found[0] == found[6] == "Title & more\nFirst words of the text\nLast words"
    assert found[1] == "\n".join([("long text " * 12).strip()] * 3)
    assert found[2] == found[3] == found[5] == ""


def test_names_of_wrapping_elements_do_not_empty_a_page():
    text = ["long text of the page " * 8, "more text of the page " * 8]
    inner = "<nav>Home News</nav><div>" + "".join(f"<p>{t}</p>" for t in text) + "</div>"
    talk = "<div class='comments'>" + "<p>what others say about it</p>" * 90 + "</div>"
    for page in (f"<body class='has-sidebar'>{inner}", f"<article class='post category-social'>{inner}</article>", f"<form>{inner}</form>",
                 f"<div class='social widget'><h1>T</h1>{inner}</div><p>A line of some words that stands below the page's text</p>", inner + talk):
        found = [b.text for b in page_text.main_blocks(page_text.read_blocks(page), {})]
        assert [t for t in found if t.startswith(("long", "more"))] == [t.strip() for t in text], page
        assert not {"Home News", "what others say about it"} & set(found)


def test_comments_notices_and_short_lines_of_pages():
    text = "long text of the page " * 8
    talk = f"<p>{text}a</p><h4>Ann</h4><p>{text}b</p>"
    cases = {
        f"<article><h1>T</h1><p>{text}</p></article><section><h2>Comments</h2>{talk}</section>": ["T", text],
        f"<article><h1>T</h1><p>{text}</p><h2>12 comments</h2>{talk}<h2>Sources</h2><p>A book</p></article>": ["T", text, "Sources", "A book"],
        f"<article><p>{text}</p><p class='notice'>Take care</p><section class='related work'><h2>Work</h2><p>By others</p></section>"
        "<div class='related'><a href='/1'>See this too</a></div></article>": [text, "Take care", "Work", "By others"],
        "<h1>Short page</h1><p>Few words only here.</p><p>Bye.</p>": ["Short page", "Few words only here.", "Bye."],
        f"<ul><li><a href='/'>Home</a></li></ul><h1>T</h1><p>{text}</p><p>Bye.</p><h3>Comments (2)</h3>{talk}": ["T", text, "Bye."],
    }
    for page, expected in cases.items():
        found = [b.text for b in page_text.main_blocks(page_text.read_blocks(f"<body>{page}</body>"), {})]
        assert found == [t.strip() for t in expected], page


def test_learned_weights_find_the_text_of_unmarked_pages(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]

    def part(name, element="div"):
        lines = [" ".join(draw.choices(words, k=draw.randint(8, 40))) for _ in range(draw.randint(1, 4))]
        return lines, f"<{element} class='{name}'>" + "".join(f"<p>{line}</p>" for line in lines) + f"</{element}>"

    rows, expected = [], {}
    for i in range(120):  # made-up pages of one site, half of which mark their text by an article element
        parts = [part("teaser"), part("rail")]
        text = part("story body", "article" if i % 2 else "div")
        parts.insert(draw.randint(0, 2), text)
        rows.append((i, "<body>" + "".join(p for _, p in parts) + "</body>"))
        expected[i] = "\n".join(text[0])
    pages = spark.createDataFrame(rows, "page_id long, html string")

    def right():
        return sum(r.text == expected[r.page_id] for r in page_text.extract_main_text(pages).collect() if r.page_id % 2 == 0)

    assert right() >= 57
    monkeypatch.setattr(page_text, "learn_weights", lambda counts: {})
    assert right() <= 10


def test_repeated_rows_stay_once(spark, documents):
    docs = documents(["one text", "another text", "one text", None])
    found = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs), "")
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 3]


def test_documents_without_id_pass_all_stages(spark, documents, tmp_path):
    leak = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(["text with an id", "text without an id", "text with an id", leak]).withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") == 0, 0).cast("long"))
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert {"text with an id", "text without an id"} <= {r.text for r in docs.collect()}, name
    assert sorted((r.text, r.doc_id) for r in docs.collect()) == [("text with an id", 0), ("text without an id", None)]


def test_empty_tables(spark, documents):
    docs = documents(["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sized = docs.withColumn("size", queries.word_count())
    grades = quality.train_quality(docs, docs.select("doc_id", F.lit(1).alias("grade")), 3)
    for result in (ngram_join.similar_documents(docs), substring_dedup.remove_repeated_passages(docs), line_dedup.remove_copied_lines(docs),
                   decontamination.find_passages(docs, items), token_counts.count_tokens(docs, file, 9),
                   personal_data.find_personal_data(docs, personal_data.train_tagger(docs)), quality.grade_texts(docs, grades),
                   mixing.mix_sources(sized, mixing.source_targets(sized, [1.0], 3.0)),
                   page_text.extract_main_text(docs.select("doc_id", "text"), "doc_id", "text")):
        assert result.count() == 0


def test_long_words_of_the_same_letters_stay_apart(documents):
    word = "ab"
    while len(word) < 1024:  # a sequence that polynomial hashes confuse with its complement
        word += word.translate(str.maketrans("ab", "ba"))
    found = ngram_join.similar_documents(documents([word, word.translate(str.maketrans("ab", "ba")), word])).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 1, 2: 0}


def test_large_ids_beside_null_ones_stay_exact(spark):
    rows = [(9007199254740993, "call +1 202 555 0143"), (None, "x"), (9007199254740995, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    counted = token_counts.count_tokens(docs, token_counts.default_model_file("piece_bpe_32k.model"), 4096)
    searched = personal_data.find_personal_data(docs, None)
    for found in (counted, searched):
        assert [r.doc_id for r in found.collect()] == [r[0] for r in rows]
