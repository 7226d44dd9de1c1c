"""Main text of web pages as the subsequence of words and tags with the highest score.

A page is read as one sequence of words and tags.  Words score above zero,
tags below, each kind by how much more often it stands inside than outside the
content of labelled pages: pages whose author marked the content with an
`article` or `main` element.  The stretch with the highest sum is found in one
pass.  What is marked as something else (notices, adverts, forms, comments, ...)
has no part in the sum and is left out of the text, so it never parts an article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled pages that the weights are learned from, at most.
SAMPLE_PAGES = 2000

# Elements whose content is no text, is no part of an article, and is void.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas",
       "annotation-xml", "annotation")
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "img", "svg"}
CONTENT = ("article", "main")
# Outside marked content, a block of so many links and no other words is likely a menu.
BLOCKS, LISTS, LEAST_LINKS = ("div", "section", "table"), ("ul", "ol"), 3
# Something marked as no article is one nevertheless if it has so many times the words that stand outside all marks.
WRAPPED = 10
# The most that a tag costs, as a part of a word.
TAG_COST = 0.05
# Words in class, id or role attributes that mark something other than the article; `has-sidebar` is none.
MARKED_ASIDE = re.compile(
    r"(?<!\bwith)(?<!\bhas)(?<!\bno)(?:^|[\s_-])(?:"
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|overlay|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|site-header|"
    r"skip-link|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
MARKED_COMMENT = re.compile(r"(?:^|\s)(?:comment|repl(?:y|ies)\b)", re.I)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|"""
                    r"""style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
MARKUP = re.compile(
    # A drawing may close itself and then has no end tag.
    r"<!--.*?(?:-->|$)|<(?!svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>)"
    r"(?P<raw>" + "|".join(RAW) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)

# How a token counts: as text, as part of a block of links (neither for nor against), or as no part of the article.
TEXT, LINKS, APART = range(3)
Token = tuple[str, str, int]


@dataclass
class Element:
    """An element, with its first token and the one after its last."""

    name: str
    begin: int
    marked: bool
    comment: bool
    in_content: bool
    parent: str
    end: int = 0
    closed: bool = False


def _parse(page: str) -> tuple[list[tuple[str, str]], list[Element], list[int], list[int], list[int]]:
    """(kind, text) of each token, all elements, and running counts of words, words in links and links."""
    found: list[tuple[str, str]] = []
    elements: list[Element] = []
    stack: list[Element] = []
    words, linked, links = [0], [0], [0]
    at, in_link = 0, False

    def add(kind: str, text: str = "") -> None:
        count = len(text.split())
        found.append((kind, text))
        words.append(words[-1] + count)
        linked.append(linked[-1] + count * in_link)
        links.append(links[-1] + (kind == "<a>"))

    for markup in MARKUP.finditer(page):
        if markup.start() > at:
            add("text", page[at: markup.start()])
        at = markup.end()
        name = (markup["name"] or "").lower()
        if not name:
            continue
        if name == "a" or name not in INLINE:
            in_link = name == "a" and not markup["end"]
        if markup["end"]:
            if any(element.name == name for element in stack):
                # Elements that were left open end with the one around them.
                while True:
                    element = stack.pop()
                    element.end = len(found)
                    if element.name == name:
                        element.closed = True
                        break
            add(f"</{name}>")
            continue
        if name not in VOID and not markup["rest"].endswith("/"):
            marks = " ".join(v.strip("\"'") for v in ATTRIBUTE.findall(markup["rest"]))
            inside_content = any(element.name in CONTENT for element in stack)
            marked = (name in ASIDE or name == "header" and not inside_content or bool(MARKED_ASIDE.search(marks))
                      or bool(HIDDEN.search(markup["rest"]))) and name not in ("html", "body", *CONTENT)
            stack.append(Element(name, len(found), marked, bool(MARKED_COMMENT.search(marks)), inside_content,
                                 stack[-1].name if stack else "body"))
            elements.append(stack[-1])
        add(f"<{name}>")
    if at < len(page):
        add("text", page[at:])
    for element in stack:
        element.end = len(found)
    return found, elements, words, linked, links


def _unmark_wrappers(found: list[tuple[str, str]], elements: list[Element], words: list[int]) -> None:
    """Take the mark from elements that hold the page's text, and end those that were left open at the next block."""
    def size(e: Element) -> int:
        return words[e.end] - words[e.begin]

    for e in elements:
        if e.marked and not e.closed:
            e.end = next((i for i in range(e.begin + 1, e.end) if found[i][0].startswith("<")
                          and found[i][0][1] != "/" and found[i][0][1:-1] not in INLINE | VOID), e.end)
    headline = max((e for e in elements if e.name == "h1" and size(e)), key=lambda e: (e.in_content, size(e)), default=None)
    for e in elements:
        if not e.marked or e.name in ASIDE and e.name != "form":
            continue
        if headline and e.begin < headline.begin < e.end:
            e.marked = False
        elif 2 * size(e) > words[-1] and not e.comment:
            # A long notice also holds most words of a page with a short article; a wrapper leaves hardly any outside.
            unmarked, at = 0, 0
            for other in elements:
                if other.marked and other.end > at:
                    unmarked += words[max(at, other.begin)] - words[at]
                    at = other.end
            unmarked += words[-1] - words[at]
            e.marked = e.name != "form" and size(e) < WRAPPED * unmarked


def tokens(page: str) -> list[Token]:
    """(kind, text, how it counts) of each stretch of text, kind `text`, and of each tag, kind `<name>` or `</name>`."""
    found, elements, words, linked, links = _parse(page)
    counts = [TEXT] * len(found)
    for e in elements:
        # A list among paragraphs belongs to them, even if it holds links only.
        alone = e.name in BLOCKS or e.name in LISTS and e.parent == "body"
        if (alone and not e.in_content and links[e.end] - links[e.begin] >= LEAST_LINKS
                and linked[e.end] - linked[e.begin] == words[e.end] - words[e.begin]):
            counts[e.begin: e.end] = [LINKS] * (e.end - e.begin)
    if any(e.marked for e in elements):
        _unmark_wrappers(found, elements, words)
    # Marked content is no part of what it stands in, unless it is a comment or a teaser beside a longer article.
    contents = [e for e in elements if e.name in CONTENT and not e.in_content and not e.comment]
    longest = max((words[e.end] - words[e.begin] for e in contents), default=0)
    opens = {e.begin for e in contents if 2 * (words[e.end] - words[e.begin]) >= longest}
    inside_apart = 0
    for e in elements:
        if e.marked:
            counts[e.begin: e.end] = [APART] * (e.end - e.begin)
            inside_apart = max(inside_apart, e.end)
        elif e.begin in opens and e.begin < inside_apart:
            counts[e.begin: e.end] = [TEXT] * (e.end - e.begin)
    return [(kind, text, count) for (kind, text), count in zip(found, counts, strict=True)]


def _kinds(page: str) -> Iterator[tuple[str, int, bool]]:
    """(kind, how many, inside the marked content) of the tokens of a labelled page that count."""
    depth = 0
    for kind, text, counted in tokens(page):
        if kind in ("</article>", "</main>"):
            depth -= 1
        if counted == TEXT:
            yield "word" if kind == "text" else kind, len(text.split()) if text else 1, depth > 0
        if kind in ("<article>", "<main>"):
            depth += 1


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Score of a word and of each kind of tag.

    The scores are logarithms of odds; words stay above zero, tags below, but no tag costs more than a
    small part of a word: what labelled pages lack inside their content may still stand in other articles.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        for kind, count, within in _kinds(page):
            (inside if within else outside)[kind] += count
    kinds = set(inside) | set(outside) | {"word", "other"}
    total_in, total_out = sum(inside.values()) + len(kinds), sum(outside.values()) + len(kinds)
    odds = {k: math.log((inside[k] + 1) / total_in) - math.log((outside[k] + 1) / total_out) for k in kinds}
    word = max(odds.pop("word"), 0.25)
    return {"word": word} | {k: max(min(v, -0.05), -word * TAG_COST) for k, v in odds.items()}


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The main text: white space inside a block becomes one space, and blocks are joined by one space."""
    sequence = tokens(page or "")
    best, begin, end = 0.0, 0, 0
    total, start = 0.0, 0
    other = weights["other"]
    for at, (kind, text, counted) in enumerate(sequence):
        if counted == TEXT:
            total += weights["word"] * len(text.split()) if kind == "text" else weights.get(kind, other)
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, begin, end = total, start, at + 1
    parts = []
    for kind, text, counted in sequence[begin:end]:
        if kind == "text":
            parts.append("" if counted == APART else text)
        elif kind.strip("</>") not in INLINE:
            parts.append(" ")
    return " ".join(html.unescape("".join(parts)).split())


def fit(pages: DataFrame, html_column: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Learn weights from at most `sample_pages` pages that mark their content, chosen by a hash of the page."""
    marked = F.col(html_column).rlike(r"(?i)<(article|main)\b")
    hashed = pages.filter(marked).select(F.xxhash64(html_column).alias("_order"), html_column)
    # The hashes alone decide first, so that only the sample's pages travel.
    last = hashed.select("_order").orderBy("_order").limit(sample_pages).agg(F.max("_order")).first()[0]
    rows = hashed.filter(F.col("_order") <= F.lit(last)).select(html_column).limit(sample_pages).collect()
    return learn_weights([r[0] for r in rows])


def extract_pages(pages: DataFrame, weights: dict[str, float], html_column: str = "html",
                  text: str = "text") -> DataFrame:
    """Replace the page by its main `text` (empty if there is none); other columns stay.  Whole pages are read."""
    others = [c for c in pages.columns if c not in (html_column, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py(), weights) for page in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, text])

    rows = pages.select(*[F.col(f"`{c}`") for c in others], html_column)
    return rows.mapInArrow(run, rows.select(*[F.col(f"`{c}`") for c in others], F.lit("").alias(text)).schema)
