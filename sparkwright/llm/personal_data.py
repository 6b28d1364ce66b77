"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Plain rules find what is well formed. A character tagger, trained on texts that the rules have
labelled, adds what the rules overlook, such as a card number that follows another number. All four
kinds hold a digit or an ``@``, so the tagger reads only the surroundings of those characters.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.span_tagger import WINDOW, SpanTagger, character_codes

KINDS = ("email", "ip", "card", "phone")
LABELLED_TEXTS = 3000  # texts the tagger is trained on, at most
CONTEXT = 24  # characters around a digit or @ that the tagger reads

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def is_ip(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def is_card(found: str) -> bool:
    """14 to 19 digits with a right check digit."""
    digits = [int(c) for c in found if c in "0123456789"] if len(found) < 64 else []
    return 14 <= len(digits) <= 19 and sum(digits[-1::-2] + [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]) % 10 == 0


def is_phone(found: str) -> bool:
    return 10 <= sum(c in "0123456789" for c in found) <= 15


def rule_spans(text: str) -> list[Span]:
    """Well-formed spans of each kind, leftmost first and without overlap within a kind."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            spans.append((start, 0, host.end()))
        done = host.end() if host else at
        at = text.find("@", max(done, at + 1))
    for kind, pattern, valid in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and @ signs, joined where they meet."""
    found: list[tuple[int, int]] = []
    for m in TELLING.finditer(text):
        if found and m.start() - CONTEXT <= found[-1][1]:
            found[-1] = (found[-1][0], min(m.end() + CONTEXT, len(text)))
        else:
            found.append((max(m.start() - CONTEXT, 0), min(m.end() + CONTEXT, len(text))))
    return found


def train_tagger(docs: DataFrame, id: str = "doc_id", text: str = "text") -> SpanTagger | None:
    """Train on at most ``LABELLED_TEXTS`` texts with a digit or @, taken by a hash of their id.

    Returns None if there is no such text. Every text of a sample row is cut to its labelled regions.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for content in frame["text"]:
                regions = _regions(content)
                chosen = random.Random(len(content)).sample(regions, min(len(regions), 8))  # a few of each text, so that none outweighs the rest
                codes, tags = character_codes(_points(content)), np.zeros(len(content), np.int8)
                for start, kind, end in rule_spans(content):
                    tags[start:end] = 2 * kind + 2
                    tags[start] = 2 * kind + 1
                for start, end in chosen:
                    at = max(min(start, len(content) - WINDOW), 0)
                    pad = max(WINDOW - len(content), 0)
                    rows.append([np.pad(x[at:at + WINDOW].astype(np.int8), (0, pad)).tobytes() for x in (codes, tags)])
            yield pd.DataFrame(rows, columns=["codes", "tags"])

    holding = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    ids = holding.select("id").orderBy(F.xxhash64("id"), "id").limit(LABELLED_TEXTS)
    rows = (holding.join(F.broadcast(ids), "id", "left_semi").select("text")
            .mapInPandas(cut, "codes binary, tags binary").orderBy("codes", "tags").limit(8 * LABELLED_TEXTS).toPandas())
    if rows.empty:
        return None
    codes, tags = (np.stack([np.frombuffer(x, np.int8) for x in rows[c]]).astype(np.int64) for c in ("codes", "tags"))
    return SpanTagger(2 * len(KINDS) + 1).fit(codes, tags)


def _valid(kind: int, found: str) -> bool:
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+@[^\s@.]+(?:\.[^\s@.]+)+", found))
    return (is_ip, is_card, is_phone)[kind - 1](found)


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text and that have the form of their kind."""
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in _regions(text)]
    tags = tagger.tag([character_codes(_points(texts[i][a:b])).astype(np.int64) for i, a, b in places])
    out: list[list[Span]] = [[] for _ in texts]
    for (i, a, _), found in zip(places, tags):
        kind = np.where(found > 0, (found - 1) // 2, -1)
        new = np.r_[True, (kind[1:] != kind[:-1]) | (found[1:] % 2 == 1)]
        bounds = [*np.flatnonzero(new), len(found)]
        for s, e in zip(bounds, bounds[1:]):
            if kind[s] >= 0:
                piece = texts[i][a + s:a + e]
                s, e = s + len(piece) - len(piece.lstrip()), e - (len(piece) - len(piece.rstrip()))
                if s < e and _valid(int(kind[s]), texts[i][a + s:a + e]):
                    out[i].append((a + int(s), int(kind[s]), a + int(e)))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in each whole text: ``id, n_email, n_ip, n_card, n_phone, rule_spans, spans``.

    Spans are written ``kind:start:end`` in code points, end exclusive, by start and then kind, and
    joined by commas. Counts and ``rule_spans`` hold what the rules find, ``spans`` also what the
    tagger adds where no rule matched. A null or empty text has none. Each row of ``docs`` gives a
    row; other columns are left out.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rules = [rule_spans(t) if t and TELLING.search(t) else [] for t in frame["text"]]
            every = [list(r) for r in rules]
            holding = [i for i, t in enumerate(frame["text"]) if t and TELLING.search(t)] if tagger else []
            for k in range(0, len(holding), 500):
                part = holding[k:k + 500]
                for i, added in zip(part, tagged_spans([frame["text"].iloc[j] for j in part], tagger)):
                    every[i] += [a for a in added if all(a[2] <= r[0] or r[2] <= a[0] for r in rules[i])]
            counts = {f"n_{name}": [sum(s[1] == kind for s in r) for r in rules] for kind, name in enumerate(KINDS)}
            yield pd.DataFrame({"id": frame["id"], **counts, "rule_spans": list(map(_written, rules)), "spans": list(map(_written, every))})

    counts = [f"n_{k}" for k in KINDS]
    # Ids travel as strings: pandas would round large ones beside a null.
    return (docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
            .mapInPandas(find, f"id string, {' long, '.join(counts)} long, rule_spans string, spans string")
            .select(F.col("id").cast(docs.schema[id].dataType).alias(id), *counts, "rule_spans", "spans"))
