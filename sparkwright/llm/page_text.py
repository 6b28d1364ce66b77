"""Main text of web pages as the run of blocks with the greatest score.

A page is read as a sequence of text blocks. Every word adds its block's weight and every tag takes
some away, so menus and adverts score below zero; one linear scan finds the contiguous run of blocks
with the greatest sum. Weights come from pages that mark their content themselves: how much more
often words inside the marked part stand below a tag or class than words outside. Where a page marks
its content itself, only that is searched; elsewhere the weights decide, with the share of links and a
few names that always mean menus, adverts or reader comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG_COST = 0.5  # what each tag takes from the score
LABELLED_PAGES = 2000  # marked pages the weights are learned from, at most
NAMES = 10_000  # tags and classes that get a weight, the most frequent ones
MIN_WORDS = 20  # words a tag or class needs among them to get a weight

# Elements whose content is no text of the page.
HIDDEN = "script style noscript template svg math iframe object canvas select textarea title head".split()
RAW = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                 r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"'<]|\"[^\"<]*\"|'[^'<]*')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
# Elements that never belong to the main text, wherever they stand.
OUTSIDE = set("nav aside footer button dialog menu".split())
# Class or id words of elements that do not either, nor do forms, unless they enclose the page's text as a whole.
OUTSIDE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
                    "promoted related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Of these, names that parts of an article have as well; within one they count only for elements made of links.
ALSO_CONTENT = set("banner notice notices related widget".split())
CONTENT = {"article", "main"}
# Elements that are paragraphs or parts of them, rather than hold some.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption table thead tbody tr td th caption".split())
# Headings of reader comments.
TALK = re.compile(r"(?i)(\d+ |reader |readers' |user )?(comments?|responses|kommentare?|commentaires?|comentarios?)( ?\(\d+\)| \d+)?:?"
                  r"|(leave|post|write|add) a (comment|reply|response)")
WHOLE_PAGE = {"html", "body", "main"}  # their names describe the page
ATTRIBUTE = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                       "pre section table ul".split())


class Element:
    """An open element; ``marked`` if its tag or names speak against main text, ``unsure`` if only within links."""

    __slots__ = ("tag", "names", "marked", "unsure", "words", "linked", "titled")

    def __init__(self, tag: str, attributes: str):
        values = [(m[1] or m[2] or m[3] or "").lower() for m in ATTRIBUTE.finditer(attributes)]
        names = {w for v in values for w in re.split(r"[^a-z0-9]+", v) if w}
        # A part of an article's class, as in "category-social", tells its topic.
        telling = {w for v in values for w in v.split()} if tag == "article" else names
        self.tag, self.names = tag, {tag, *("." + n for n in names)}
        against = telling & OUTSIDE_NAMES if tag not in WHOLE_PAGE else set()
        self.marked = tag in OUTSIDE or tag == "form" or bool(against)
        self.unsure = tag not in OUTSIDE and tag != "form" and against <= ALSO_CONTENT
        self.words, self.linked, self.titled = 0, 0, False  # of the blocks within, counted for marked elements only


class Block:
    """Text between two block-level tags, with the elements around it."""

    __slots__ = ("text", "words", "links", "names", "tags", "marks", "outside", "content", "heading", "holders", "talk")

    def __init__(self, text: str, around: list[Element], tags: int, linked: int):
        self.text, self.words, self.tags = text, text.count(" ") + 1, tags
        self.links = 2 * linked > self.words
        self.heading = next((int(a.tag[1]) for a in reversed(around) if re.fullmatch("h[1-6]", a.tag)), 0)
        self.holders = [a for a in around if a.tag not in PARAGRAPHS]
        self.talk = False  # a reader's comment
        self.names = {n for a in around for n in a.names}
        self.content = any(a.tag in CONTENT for a in around)
        self.marks = [a for a in around if a.marked or a.tag == "header" and not self.content]
        self.outside = bool(self.marks)
        for i, a in enumerate(around if self.marks else ()):
            a.words += self.words
            a.linked += linked
            a.titled = a.titled or any(b.tag in ("h1", "main") for b in around[i + 1:])


def judge_marks(blocks: list[Block], titled_only: bool = True) -> None:
    """Set which blocks are outside the main text.

    A form or name does not count against an element that holds most words of the page and its title,
    or with ``titled_only`` unset, most words alone. Where articles hold a third of the words that are left, all
    else is outside, but for a title right before them.
    """
    half = sum(b.words for b in blocks) / 2

    def against(a: Element, block: Block) -> bool:
        if a.unsure and block.content and a.marked and a.tag != "header":
            return 2 * a.linked > a.words
        return a.tag in OUTSIDE or a.words <= half or titled_only and not a.titled

    for block in blocks:
        block.outside = block.talk or any(against(a, block) for a in block.marks)
    left = [b for b in blocks if not b.outside]
    if 3 * sum(b.words for b in left if b.content) >= sum(b.words for b in left) > 0:
        for block, after in zip(left, [*left[1:], None]):
            block.outside = not block.content and not (block.heading == 1 and after is not None and after.content)


def mark_comments(blocks: list[Block]) -> None:
    """Mark reader comments: all that follows their heading within the same element, up to a heading of equal rank."""
    for i, block in enumerate(blocks):
        if block.heading and not block.talk and TALK.fullmatch(block.text):
            for other in blocks[i:]:
                if block.holders and block.holders[-1] not in other.holders or other is not block and 0 < other.heading <= block.heading:
                    break
                other.talk = True


def read_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; unclosed and misplaced tags are put up with."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[Element] = []
    parts: list[str] = []
    at = tags = linked = 0
    link = False

    def flush() -> None:
        nonlocal tags, linked, link
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not any(a.tag in HIDDEN for a in stack):
            blocks.append(Block(text, stack, tags, linked))
            tags = 0
        linked, link = 0, False

    for found in RAW.finditer(page):
        parts.append(page[at:found.start()])
        linked += len(parts[-1].split()) if link else 0
        at = found.end()
        tag = found[3] or found[6]
        if not tag:
            continue
        tag, closing, attributes = tag.lower(), found[2] or found[5], found[4] or found[7] or ""
        tags += 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                link = not closing
            continue
        flush()
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag in CLOSES_PARAGRAPH and stack and stack[-1].tag == "p" or tag == "li" and stack and stack[-1].tag == "li":
            stack.pop()
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(Element(tag, attributes))
    parts.append(page[at:])
    flush()
    mark_comments(blocks)
    judge_marks(blocks)
    return blocks


def learn_weights(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Weight of each tag and class from its words inside and outside the marked content."""
    inside = sum(a for a, _ in counts.values()) + 1
    outside = sum(b for _, b in counts.values()) + 1
    return {n: max(-3.0, min(3.0, math.log((a + 1) / inside) - math.log((b + 1) / outside)))
            for n, (a, b) in counts.items() if a + b >= MIN_WORDS}


def main_blocks(blocks: list[Block], weights: dict[str, float]) -> list[Block]:
    """The best run of blocks; if all text is in forms or elements named as outside it, that of the largest."""
    found = best_run(blocks, weights)
    if not found and any(b.marks for b in blocks):
        judge_marks(blocks, titled_only=False)
        found = best_run(blocks, weights)
    return found


def best_run(blocks: list[Block], weights: dict[str, float]) -> list[Block]:
    """The contiguous run of blocks of greatest score, without those outside the main text.

    Short blocks at its ends, such as a title or a last line, weigh less than their tags; they belong to the run if
    they stand in the same element as the block beside them.
    """
    best, best_at, total, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(blocks):
        if total <= 0:
            total, start = 0.0, i
        known = [weights[n] for n in block.names if n in weights]
        weight = -1.0 if block.outside or block.links and not block.content else max(-1.0, min(1.0, 0.5 + sum(known)))
        # An aside within the text must not cut it in two: it costs its tags only.
        total += (0.0 if block.outside and block.content else block.words * weight) - TAG_COST * block.tags * (not block.content)
        if total > best:
            best, best_at = total, (start, i + 1)
    first, end = best_at

    def belongs(block: Block, beside: Block) -> bool:
        return not block.outside and not block.links and (block.holders[-1:] == beside.holders[-1:] or block.heading == 1)

    while 0 < first < end and belongs(blocks[first - 1], blocks[first]):
        first -= 1
    while first < end < len(blocks) and belongs(blocks[end], blocks[end - 1]):
        end += 1
    return [b for b in blocks[first:end] if not b.outside]


def extract_main_text(pages: DataFrame, id: str = "page_id", page: str = "html") -> DataFrame:
    """``pages`` without its html column, with ``text``: one line per block of the main text.

    Character references are decoded and white space within a block becomes one space. A null or
    empty page, or one without text, gives an empty string. All rows and other columns stay; a
    column named ``text`` is replaced. Weights are learned from at most ``LABELLED_PAGES`` pages
    that hold an article or main element, taken by a hash of their id, for their ``NAMES`` most frequent tags and
    classes; every page is read whole.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inside, outside = Counter(), Counter()
            for text in frame["page"]:
                for block in read_blocks(text):
                    side = inside if block.content and not block.outside else outside
                    for name in block.names:
                        side[name] += block.words
            names = sorted({*inside, *outside})
            yield pd.DataFrame({"name": names, "inside": [inside[n] for n in names], "outside": [outside[n] for n in names]})

    marked = (pages.select(F.col(id).alias("id"), F.col(page).alias("page")).where(F.col("page").rlike("(?i)<(article|main)[ >]")))
    chosen = marked.select("id").orderBy(F.xxhash64("id"), "id").limit(LABELLED_PAGES)
    sample = marked.join(F.broadcast(chosen), "id", "left_semi")
    totals = (sample.select("page").mapInPandas(count, "name string, inside long, outside long").groupBy("name")
              .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).where(F.col("inside") + F.col("outside") >= MIN_WORDS))
    weights = learn_weights({r["name"]: (r["inside"], r["outside"]) for r in totals.orderBy(F.desc("inside"), "name").limit(NAMES).collect()})

    @F.pandas_udf("string")
    def text_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: "\n".join(b.text for b in main_blocks(read_blocks(t), weights)))

    return pages.select(*[c for c in pages.columns if c not in (page, "text")], text_of(F.coalesce(F.col(page), F.lit(""))).alias("text"))
