"""Grading texts with an ordinal regression on hashed text features.

One linear score orders all texts; ordered thresholds cut it into grades, so that the chance of
grade ``j`` or better is ``sigmoid(score - threshold[j])`` (a cumulative-link model). Every grade
shares the weights of the features: words, word beginnings, and binned shares of capitals, symbols
and repeats, each present in a text or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.text_arrays import ASCII_NON_WORD, hash_words, in_pieces, mix, range_hashes

STEM_BYTES = 5
SAMPLE_PER_GRADE = 4000  # labelled texts of each grade that the fit uses at most
MAX_FEATURES = 1 << 13  # features of the sample that get a weight, those that tell grades apart best
TEXT_BYTES = 1 << 20  # texts whose features are held at the same time; a longer text is taken by itself
MIN_CHI_SQUARE = 18.0  # below this, a feature's spread over the grades may well be chance

# Kinds of characters whose share of a text says something about its quality.
CHARACTER_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|<>{}[]=_", b"#$%&*@^~+", b".,;:")


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature) of a batch, repeats included; an empty or null text has its shares only."""
    words = hash_words(texts, ASCII_NON_WORD, lower=True)
    stems = range_hashes(words.data, words.start, np.minimum(words.end, words.start + STEM_BYTES))
    row, n = words.row, len(texts)
    raw = hash_words(texts)
    bounds = np.r_[0, np.cumsum(np.bincount(raw.row, weights=raw.end - raw.start, minlength=n))]
    size = np.maximum(np.diff(bounds), 1)
    shares = [np.log2(np.diff(raw.first) + 1) / 20]
    same = np.zeros(len(raw.hash), bool)
    same[1:] = (raw.hash[1:] == raw.hash[:-1]) & (raw.row[1:] == raw.row[:-1])
    shares.append(np.bincount(raw.row, weights=same, minlength=n) / np.maximum(np.diff(raw.first), 1))
    for kind in CHARACTER_KINDS:
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        total = np.zeros(len(raw.data) + 1, np.int64)
        np.cumsum(table[raw.data], out=total[1:])
        shares.append(np.bincount(raw.row, weights=total[raw.end] - total[raw.start], minlength=n) / size)
    bins = np.stack([np.minimum(np.sqrt(s) * 12, 12).astype(np.uint64) + np.uint64(100 * i + 1) for i, s in enumerate(shares)])
    rows = np.concatenate([row, row, np.tile(np.arange(n), len(shares))])
    return rows, np.concatenate([words.hash, mix(stems ^ np.uint64(5)), mix(bins.ravel())])


@dataclass
class OrdinalModel:
    """Sorted feature hashes with their weights, and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, features = text_features(texts)
        if not len(self.features):
            return np.zeros(len(texts))
        # A small table of hash prefixes rules out most features before the search.
        table = np.zeros(1 << 20, bool)
        table[(self.features >> np.uint64(44)).astype(np.int64)] = True
        near = table[(features >> np.uint64(44)).astype(np.int64)]
        rows, features = rows[near], features[near]
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        known = self.features[at] == features
        once = np.unique(rows[known] * len(self.features) + at[known])
        return np.bincount(once // len(self.features), weights=self.weights[once % len(self.features)], minlength=len(texts))

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Chance of each grade from 1 up, or better: one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int, n_grades: int,
                share: np.ndarray, rounds: int = 150, penalty: float = 1e-5, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalized likelihood, by Adam on all rows at once.

    ``rows`` and ``columns`` list the features present in each text, sorted by text; ``share`` is
    the weight of each text, 1 on average.
    """
    w, cuts = np.zeros(n_features), np.linspace(-1, 1, n_grades - 1) if n_grades > 2 else np.zeros(n_grades - 1)
    n = len(grades)
    m, v = np.zeros(n_features + len(cuts)), np.zeros(n_features + len(cuts))
    for t in range(1, rounds + 1):
        s = np.bincount(rows, weights=w[columns], minlength=n)
        upper = 1 / (1 + np.exp(np.clip(cuts[None, :] - s[:, None], -50, 50)))
        tail = np.c_[np.ones(n), upper, np.zeros(n)]
        a, b = tail[np.arange(n), grades], tail[np.arange(n), grades + 1]
        p = np.maximum(a - b, 1e-12)
        by_score = share * (1 - a - b) / n
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, grades, -share * a * (1 - a) / p / n)
        np.add.at(by_cut, grades + 1, share * b * (1 - b) / p / n)
        up = np.r_[np.bincount(columns, weights=by_score[rows], minlength=n_features) - penalty * w, by_cut[1:-1]]
        m, v = 0.9 * m + 0.1 * up, 0.999 * v + 0.001 * up * up
        step = rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        w, cuts = w + step[:n_features], np.maximum.accumulate(cuts + step[n_features:] + 1e-6 * np.arange(len(cuts)))
    return w, cuts


def train_quality(docs: DataFrame, ratings: DataFrame, n_grades: int, id: str = "doc_id", text: str = "text",
                  grade: str = "grade", per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel:
    """Fit the model on texts of ``docs`` that ``ratings`` grades from 0 to ``n_grades`` - 1.

    At most ``per_grade`` texts of each grade are used, chosen by a hash of their id; this is the
    only bound, and applying the model has none. Null or out-of-range grades are ignored, a null
    text counts as empty, and without any rated text all scores are 0.
    """
    valid = (ratings.select(F.col(id).alias("id"), F.col(grade).cast("int").alias("grade"))
             .where(F.col("grade").between(0, n_grades - 1) & F.col("id").isNotNull()))
    rated_texts = {r["grade"]: r["count"] for r in valid.groupBy("grade").count().collect()}
    chosen = valid.limit(0)
    for g in sorted(rated_texts):
        chosen = chosen.union(valid.where(F.col("grade") == g).orderBy(F.xxhash64("id"), "id").limit(per_grade))
    rated = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text", TEXT_BYTES):
            rows, features = text_features(piece.column("text"))
            order = np.lexsort((features, rows))
            rows, features = rows[order], features[order]
            new = np.r_[True, (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])]
            rows, features = rows[new], features[new]
            offsets = np.searchsorted(rows, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([piece.column("grade"), pa.ListArray.from_arrays(offsets, features.view(np.int64))],
                                  names=["grade", "features"])

    found = rated.select("grade", "text").mapInArrow(extract, "grade int, features array<long>").persist()
    sizes = {r["grade"]: r["count"] for r in found.groupBy("grade").count().collect()}
    per_grade_counts = [F.count_if(F.col("grade") == g).alias(f"n{g}") for g in sizes]
    expected = {g: F.col("n") * (n / sum(sizes.values())) for g, n in sizes.items()}
    chi_square = sum(((F.col(f"n{g}") - e) ** 2 / e for g, e in expected.items()), F.lit(0.0))
    telling = (found.select("grade", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.count("*").alias("n"), *per_grade_counts).withColumn("chi_square", chi_square)
               .where(F.col("chi_square") >= MIN_CHI_SQUARE).orderBy(F.desc("chi_square"), "feature").limit(MAX_FEATURES))
    ids = np.sort(telling.select("feature").toPandas()["feature"].to_numpy(np.int64).view(np.uint64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for values in batch.column("features"):
                features = np.asarray(values.values).view(np.uint64)
                at = np.minimum(np.searchsorted(ids, features), max(len(ids) - 1, 0))
                kept.append(at[ids[at] == features].astype(np.int32).tobytes() if len(ids) else b"")
            yield pa.record_batch([batch.column("grade"), pa.array(kept, pa.binary())], names=["grade", "columns"])

    sample = found.mapInArrow(index, "grade int, columns binary").toPandas()
    found.unpersist()
    columns = [np.frombuffer(c, np.int32) for c in sample["columns"]]
    if not columns or not len(ids):
        return OrdinalModel(ids[:0], np.zeros(0), np.zeros(n_grades - 1))
    rows = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    grades = sample["grade"].to_numpy(np.int64)
    # Weights undo the even sampling of grades, so that the chances fit the ratings as a whole.
    share = np.array([rated_texts[g] / sizes[g] for g in grades])
    w, cuts = fit_ordinal(rows, np.concatenate(columns), grades, len(ids), n_grades, share / share.mean())
    return OrdinalModel(ids, w, cuts)


def grade_texts(docs: DataFrame, model: OrdinalModel, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_chance``, the chance of the highest grade.

    Every row keeps all its columns; a null text is graded as an empty one. Columns of these names
    that ``docs`` already has are replaced.
    """
    kept = [c for c in docs.columns if c not in ("expected_grade", "top_chance")]
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("struct<expected_grade double, top_chance double>")
    def grades(texts: pa.Array) -> pa.Array:
        pieces = in_pieces(iter([pa.record_batch([texts], names=["text"])]), "text", TEXT_BYTES)
        tails = np.concatenate([np.zeros((0, len(model.thresholds))), *[model.tails(model.score(piece.column(0))) for piece in pieces]])
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], names=["expected_grade", "top_chance"])

    return docs.select(*kept, grades(text).alias("_grades")).select(*kept, "_grades.*")
