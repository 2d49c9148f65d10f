"""Main text of web pages, found by what the pages of a host have in common.

Pages of one host share a template.  Every page scores its containers by the text
they hold and votes for one; the host's pages then agree on the path of tags and
classes under which their articles stand.  Each page's text is taken from the
whole article around that path, with its headline, lead and captions.  Numbers in classes are left out of paths, as they vary from page to page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "nav footer aside script style noscript template iframe object svg canvas button select textarea input head "
    "dialog menu audio video map".split())

#: Classes, ids and roles that mark an element as something else than the article, alone, joined with
#: each other or with PLACE_WORDS: "sidebar" and "site-footer" do, "has-sidebar" and "entry-header" do not.
DROPPED_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login paywall comment "
    "comments disqus reply replies respond discussion sidebar related recommended recommendations share sharing social "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer header masthead toolbar widget widgets "
    "complementary contentinfo search skip copyright".split())

PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container form global icons inner left link links list main outer posts primary "
    "right secondary section site slot thread top unit wrap wrapper".split())

#: Those of DROPPED_NAMES that often have more text than the article, so that much text does not make them its wrapper.
WORDY_NAMES = frozenset(
    "cookie cookies consent gdpr comment comments disqus reply replies respond discussion related recommended recommendations "
    "copyright".split())

#: Those of DROPPED_NAMES, and tags, that stand beside the article in a page's layout rather than in the article.
LAYOUT_NAMES = frozenset("sidebar nav navbar navigation menu breadcrumb breadcrumbs footer header masthead toolbar complementary contentinfo".split())
LAYOUT_TAGS = frozenset("nav aside header footer".split())

#: Text from so many characters on counts as a paragraph in any element.
PARAGRAPH = 80

#: Containers nested deeper than this have the path of the one around them.
MOST_NESTED = 512

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())

CONTAINER_TAGS = frozenset("html body main article section div td header".split())
INLINE_TAGS = frozenset("a abbr b cite code em font i label mark q s small span strong sub sup time u".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())

# A quote begins a value only behind "=".  A tag whose quotes do not end before the page does matches without them.
_tag = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)(?:((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)|([^>]*))>""", re.DOTALL)
_tag_without_quotes = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)()>", re.DOTALL)
_names = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_class = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_marking_words = DROPPED_NAMES | PLACE_WORDS
_name_words = re.compile(r"[a-z]+").findall

#: Pages of one host are dealt into this many groups when they meet the host's path, so that a large host is no single task.
HOST_PARTS = 64

Block = tuple[str, str]


class Dropped:
    """An element that is left out unless it turns out to hold the article."""

    def __init__(self, wordy: bool, layout: bool):
        self.wordy, self.layout = wordy, layout
        self.has_main, self.articles, self.paragraphs = False, 0, 0

    def holds_article(self, articles: int, paragraphs: int) -> bool:
        """Whether the article is in it, given the page's articles and characters in paragraphs.

        All ``article`` elements may also be teasers beside the text, so they need a quarter of it.
        """
        if self.has_main or self.wordy:
            return self.has_main
        return self.paragraphs * (4 if articles and self.articles == articles else 2) > paragraphs


def page_blocks(html: str) -> tuple[list[Block], set[str]]:
    """The page's text blocks outside dropped elements, each with the path of its container.

    Also the paths of the containers that such parts of the page's layout as menus and sidebars stand in.
    """
    blocks: list[tuple[str, str, tuple[Dropped, ...]]] = []
    parts: list[str] = []
    stack: list[tuple[str, str, bool, tuple[Dropped, ...]]] = []  # tag, path, dropped for certain, dropped elements around
    layout: list[tuple[str, Dropped | None]] = []  # container, element unless dropped for certain
    opened: Counter[str] = Counter()  # tags in the stack
    outside = ("", False, ())
    path, dropped, around = outside
    at, articles, paragraphs, block_tag = 0, 0, 0, ""

    def push(*element) -> None:
        stack.append(element)
        opened[element[0]] += 1

    def end_block() -> None:
        nonlocal paragraphs
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if not text:
            return
        blocks.append((path, text, around))
        if (block_tag == "p" or len(text) >= PARAGRAPH) and not any(element.wordy for element in around):
            paragraphs += len(text)
            for element in around:
                element.paragraphs += len(text)

    next_tag, last = _tag, html.rfind(">") + 1
    while at < len(html):
        found = next_tag.search(html, at, last)
        if not dropped:
            parts.append(html[at:found.start()] if found else html[at:].partition("<!--")[0])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag and attributes is None:  # no closing quote is left
            next_tag, attributes = _tag_without_quotes, found[4]
        if not tag:
            continue
        if tag in BLOCK_TAGS and not dropped:
            end_block()
            block_tag = "" if closing else tag
        elif tag in ("br", "td", "th") and not dropped:
            parts.append(" ")
        if tag in VOID_TAGS:
            continue
        if tag in BLOCK_TAGS and stack and stack[-1][0] == "p" and (tag != "p" or not closing):
            opened[stack.pop()[0]] -= 1  # a paragraph ends where the next block begins
            path, dropped, around = stack[-1][1:] if stack else outside
        if closing:
            if opened[tag]:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag)
                if not dropped and around != (stack[depth - 1][3] if depth else ()):
                    end_block()
                opened.subtract(element[0] for element in stack[depth:])
                del stack[depth:]
                path, dropped, around = stack[-1][1:] if stack else outside
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        is_container = tag in CONTAINER_TAGS
        if dropped or tag in DROPPED_TAGS:
            if tag in LAYOUT_TAGS and not dropped:
                layout.append((path, None))
            if is_container or tag in DROPPED_TAGS:
                push(tag, path, True, around)
                dropped = True
            continue
        if tag == "main":
            for element in around:
                element.has_main = True
        elif tag == "article" and not any(element.wordy for element in around):
            articles += 1
            for element in around:
                element.articles += 1
        element = _dropped_element(tag, attributes, path)
        if element and tag in INLINE_TAGS:  # part of a sentence, which goes on behind it
            push(tag, path, True, around)
            dropped = True
            continue
        if is_container or element:
            if element:
                end_block()
                if element.layout:
                    layout.append((path, element))
                around = (*around, element)
            path = f"{path}/{_step(tag, attributes)}" if is_container and len(stack) < MOST_NESTED else path
            push(tag, path, False, around)
    end_block()
    return ([(path, text) for path, text, around in blocks if all(e.holds_article(articles, paragraphs) for e in around)],
            {path for path, element in layout if not element or not element.holds_article(articles, paragraphs)})


def _dropped_element(tag: str, attributes: str, path: str) -> Dropped | None:
    """The element if its tag or names say that it is no article text."""
    if tag == "form":
        return Dropped(False, False)
    if tag == "header":  # the page's; an article's own holds its headline
        return Dropped(False, True) if "/article" not in path and "/main" not in path else None
    if not attributes or tag in ("html", "body", "main", "article"):
        return None
    names = " ".join(a or b or c for a, b, c in _names.findall(attributes)).lower()
    marks: set[str] = set()
    for name in names.split():
        words = set(_name_words(name))
        if words <= _marking_words:
            marks |= words & DROPPED_NAMES
    return Dropped(not marks.isdisjoint(WORDY_NAMES), not marks.isdisjoint(LAYOUT_NAMES)) if marks else None


def _step(tag: str, attributes: str) -> str:
    """Tag and classes without their numbers."""
    found = _class.search(attributes) if attributes else None
    if not found:
        return tag
    classes = sorted({re.sub(r"\d+", "", c) for c in (found[1] or found[2] or found[3] or "").lower().split()})
    return ".".join([tag, *classes])


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """How much each container looks like the article: its text, most of all in long blocks.

    A container has the text of those inside it too, but each level further out
    costs a tenth, so the innermost container of nearly all text scores best.
    """
    scores: dict[str, float] = {}
    for path, text in blocks:
        score = len(text) * min(1.0, 0.2 + len(text) / 100)
        while path:
            scores[path] = scores.get(path, 0.0) + score
            path, score = path.rpartition("/")[0], score * 0.9
    return scores


def whole_article(container: str, layout: set[str]) -> str:
    """The path of the article that ``container`` is in.

    That is the enclosing ``article``, else ``main``, else the outermost container
    below the page's body that has no parts of the page's layout beside the text.
    """
    steps = container.split("/")
    for tag in ("article", "main"):
        for depth, step in enumerate(steps):
            if step.partition(".")[0] == tag:
                return "/".join(steps[:depth + 1])
    while (outer := container.rpartition("/")[0]) and outer.rpartition("/")[2].partition(".")[0] not in ("html", "body"):
        if any(_is_in(path, outer) and not _is_in(path, container) for path in layout):
            break
        container = outer
    return container


def _is_in(path: str, container: str) -> bool:
    return f"{path}/".startswith(f"{container}/")


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id, url, html``; other columns are ignored.  Returns one row per
    input row: ``page_id, url, text`` and ``n_chars``.  Blocks stand in page order,
    joined by ``\\n``, with character references decoded and each run of white space
    as one space.  A page without the host's path is read by its own best
    container.  A page without text, or null html, gives an empty text; pages
    without a url count as one host.  An empty table gives no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    located = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (located.select("host", "html").mapInArrow(_votes, "host string, path string, score double")
             .groupBy("host", "path").agg(F.sum("score").alias("score")))
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("winner")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    parted = located.withColumn("part", F.pmod(F.hash("page_id", "url"), F.lit(HOST_PARTS)))
    texts = parted.join(winners, ["host", "part"], "left").select("page_id", "url", "html", "winner").mapInArrow(
        _extract, pages.select("page_id", "url").schema.add("text", "string"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's containers with their share of its best score."""
    for batch in batches:
        votes: dict[tuple[str, str], float] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            scores = container_scores(page_blocks(html or "")[0])
            best = max(scores.values(), default=1.0)
            for path, score in scores.items():
                votes[host, path] = votes.get((host, path), 0.0) + score / best
        hosts, paths = zip(*votes) if votes else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())],
            ["host", "path", "score"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html or "", winner)
                 for html, winner in zip(batch.column("html").to_pylist(), batch.column("winner").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(html: str, container: str | None) -> str:
    """The text of the article around ``container``, or around the page's own best one when it has no text there."""
    blocks, layout = page_blocks(html)
    if not container or not any(_is_in(path, container) for path, _ in blocks):
        scores = container_scores(blocks)
        container = max(scores, key=lambda path: (scores[path], path), default="")
    article = whole_article(container, layout)
    return "\n".join(text for path, text in blocks if not article or _is_in(path, article))
