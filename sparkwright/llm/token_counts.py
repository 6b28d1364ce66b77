"""Token counts of whole texts under a sentencepiece byte-pair model.

A text is cut into pre-tokens (spaces followed by a word) that no merge can cross. The pre-tokens
not met before are merged together, as one ragged numpy array: in every round each sequence applies
its own lowest-ranked pair, at all places at once, until no sequence has a known pair left. What
counts is the number of symbols that survive, so no token strings are ever built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the model writes a space
NO_RANK = np.iinfo(np.int32).max
CACHED_WORDS = 400_000  # distinct pre-tokens one worker remembers before it starts afresh
TOGETHER_BYTES = 2_000_000  # bytes of texts split at the same time
MERGED_CHARS = 60_000  # characters merged together, few enough for the processor's cache


class MergeTable:
    """The merges of a sentencepiece BPE model as sorted arrays."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        score = {model.id_to_piece(i): model.get_score(i) for i in range(len(model))
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.runs = {len(p) for p in score if p == SPACE * len(p)}
        words = {p: s for p, s in score.items() if len(p) == 1 or p.strip(SPACE)}
        # Characters that occur only inside longer pieces still need a symbol of their own.
        names = sorted(words, key=lambda p: -words[p])
        names += sorted({c for p in names for c in p} - set(names))
        self.symbol = {p: i for i, p in enumerate(names)}
        self.size = len(names) + 1
        self.unknown = len(names)
        partners: dict[int, list[tuple[int, int]]] = {}
        for p in words:
            for k in range(1, len(p)):
                if p[:k] in self.symbol and p[k:] in self.symbol:
                    partners.setdefault(self.symbol[p[:k]], []).append((self.symbol[p[k:]], self.symbol[p]))
        self._lay_out(partners)
        # A character without a piece of its own is spelled in bytes.
        self.width = {c: 1 if c in score else len(c.encode("utf-8", "surrogatepass")) for c in self.symbol if len(c) == 1}

    def _lay_out(self, partners: dict[int, list[tuple[int, int]]]) -> None:
        """Shift the sparse rows of the pair matrix so that they share one array without overlap."""
        room = 1 << 20
        self.shift = np.zeros(self.size, np.int32)
        self.left = np.full(room + self.size, -1, np.int32)
        self.merged = np.full(room + self.size, NO_RANK, np.int32)
        draw = np.random.default_rng(0)
        for left, row in sorted(partners.items(), key=lambda x: -len(x[1])):
            right, merged = np.array(row).T
            while True:
                tries = draw.integers(0, room, 16)
                free = (self.left[tries[:, None] + right] < 0).all(axis=1)
                if free.any():
                    break
            self.shift[left] = tries[free.argmax()]
            self.left[self.shift[left] + right] = left
            self.merged[self.shift[left] + right] = merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, which is also the symbol it becomes; NO_RANK where there is none."""
        at = self.shift[left] + right
        return np.where(self.left[at] == left, self.merged[at], NO_RANK)

    @lru_cache(maxsize=4096)
    def space_run(self, n: int) -> int:
        """Symbols left of ``n`` spaces in a row: all runs rank alike, so the leftmost pair goes first."""
        done: list[int] = []
        for _ in range(n):
            done.append(1)
            while len(done) > 1 and done[-2] + done[-1] in self.runs:
                done[-2:] = [done[-2] + done[-1]]
        return len(done)

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word with one space before it: symbols left, and whether the space stands alone."""
        n = len(words)
        total, alone = np.zeros(n, np.int64), np.zeros(n, bool)
        text = SPACE + SPACE.join(words)
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        chars, where = np.unique(code, return_inverse=True)
        names = [chr(c) for c in chars]
        sym = np.array([self.symbol.get(c, self.unknown) for c in names], dtype=np.int32)[where]
        extra = np.array([self.width.get(c, len(c.encode("utf-8", "surrogatepass"))) - 1 for c in names])[where]
        seq = np.cumsum(code == ord(SPACE), dtype=np.int32) - 1
        total += np.bincount(seq, weights=extra, minlength=n).astype(np.int64)
        rank = self._pair_ranks(sym, seq)
        while len(sym):
            first = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            size = np.diff(np.r_[first, len(seq)])
            best = np.minimum.reduceat(rank, first)
            over = best == NO_RANK
            if over.any():
                total[seq[first[over]]] += size[over]
                alone[seq[first[over]]] = sym[first[over]] == self.symbol[SPACE]
                keep = np.repeat(~over, size)
                sym, seq, rank = sym[keep], seq[keep], rank[keep]
                best, size = best[~over], size[~over]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, size))
            # Of pairs that overlap in a row, every second one is taken, from the left.
            start = np.r_[True, np.diff(hit) != 1]
            nth = np.arange(len(hit)) - np.maximum.accumulate(np.where(start, np.arange(len(hit)), 0))
            hit = hit[nth % 2 == 0]
            sym[hit] = rank[hit]
            stay = np.ones(len(sym), bool)
            stay[hit + 1] = False
            now = hit - np.arange(len(hit))  # each earlier merge moved what follows by one
            sym, seq, rank = sym[stay], seq[stay], rank[stay]
            touched = np.concatenate([now, np.maximum(now - 1, 0)])
            rank[touched] = self._pair_ranks(sym, seq, touched)
        return total, alone

    def _pair_ranks(self, sym: np.ndarray, seq: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(sym)) if at is None else at
        after = np.minimum(at + 1, len(sym) - 1)
        rank = self.ranks(sym[at], sym[after])
        rank[(after == at) | (seq[after] != seq[at])] = NO_RANK
        return rank


class TokenCounter:
    """Counts tokens of texts, remembering the pre-tokens it has merged."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}
        self.alone: set[str] = set()  # words that leave the space before them unmerged

    def learn(self, words: set[str]) -> None:
        """Merge those of ``words`` that are new; afterwards all of them are known."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.alone = {}, set()
        fresh, size = [], 0
        for word in words:
            if word not in self.known:
                fresh.append(word)
                size += len(word) + 1
                if size > MERGED_CHARS:
                    self._merge(fresh)
                    fresh, size = [], 0
        if fresh:
            self._merge(fresh)

    def _merge(self, words: list[str]) -> None:
        total, alone = self.table.count(words)
        self.known.update(zip(words, total.tolist()))
        self.alone.update(w for w, a in zip(words, alone.tolist()) if a)

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; the new words of all of them are merged together."""
        parts = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        self.learn(set().union(*parts))
        return [sum(map(self.known.__getitem__, p)) + (self._runs(p) if "" in p else 0) for p in parts]

    def _runs(self, parts: list[str]) -> int:
        """What the total changes where several spaces come together."""
        change = spaces = 0
        for i, part in enumerate(parts):
            spaces += 1
            if part or i == len(parts) - 1:
                if spaces > 1:
                    lone = not part or part in self.alone
                    change += self.table.space_run(spaces if lone else spaces - 1) - lone - (spaces - 1)
                spaces = 0
        return change


@lru_cache(maxsize=4)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(MergeTable(model_file))


def count_tokens(docs: DataFrame, model_file: str, limit: int, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Bytes and tokens of each whole text, and whether the tokens exceed ``limit``.

    ``model_file`` is the path of a sentencepiece BPE model with byte fallback, dummy prefix and
    identity normalization, readable on every executor. Tokens that open or close a text are not
    counted; strings that look like special tokens are ordinary text. A null or empty text has no
    byte and no token; repeated rows each give a row. Other columns of ``docs`` are left out.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(model_file)
        for frame in frames:
            step = np.cumsum(frame["n_bytes"].to_numpy()) // TOGETHER_BYTES
            for _, part in frame.groupby(step, sort=False):
                yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"], "n_tokens": counter.count(part["text"])})

    # Ids travel as strings: pandas would round large ones beside a null.
    rows = docs.select(F.col(id).cast("string").alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    return (rows.mapInPandas(run, "id string, n_bytes long, n_tokens long")
            .select(F.col("id").cast(kind).alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def default_model_file(name: str) -> str:
    """Path of tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
