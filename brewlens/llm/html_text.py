"""Main text of web pages, found by the distribution of text over their lines.

Markup is stripped so that every block element becomes a line. Where text
begins, the sum of text lengths over a window of lines surges; where it ends,
the sum dives to nothing. The text between the first surge and the last dive is kept.
Elements that say what they are (menus, footers, adverts, forms and the like)
leave a gap in the text, so that it doesn't run on across them.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines in a window.
WINDOW = 3
#: A window surges when it holds this share of the fullest window's text.
SURGE = 0.2

#: Elements whose text is never part of an article.
DROPPED = frozenset("nav aside footer menu dialog button select datalist iframe object svg math canvas audio video".split())
#: Elements whose content isn't markup; all but textarea and title are invisible.
RAW = "script|style|noscript|template|textarea|title"
#: Words in the class, id or role of an element that isn't part of the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices "
    "alert popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination footer masthead comment comments "
    "disqus respond reply replies share sharing social related recommended newsletter subscribe signup login search toolbar "
    "complementary contentinfo".split()
)
#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("div section main td center fieldset form".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?:{RAW})\s*>|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?:(?P<attributes>{_ATTRIBUTES})>|[^>]*+(?:>|\Z))",
    re.S | re.I,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile("[a-z]+")


def _is_apart(name: str, attributes: str, inside: bool, forms: bool) -> bool:
    """Whether an element with all its text is something other than the article."""
    if name in DROPPED or name == "form" and not forms or name == "header" and not inside:
        return True
    if name in ("html", "body", "article", "main") and not inside or "=" not in attributes:
        return False
    words = {w for label in _LABELS.findall(attributes) for w in _WORD.findall(label.lower())}
    return not MARKS.isdisjoint(words) or "header" in words and not inside and words.isdisjoint({"article", "post", "entry", "content"})


def text_lines(html: str, forms: bool = False) -> list[tuple[str, int, bool, bool, int]]:
    """Lines of a page: text, characters outside links, whether in an article, whether a main heading, number of the container.

    Elements apart from the article leave ``WINDOW`` empty lines, unless they stand within it.
    """
    lines: list[tuple[str, int, bool, bool, int]] = []
    containers, numbered = [0], 0  # open containers by number; the page itself is 0
    parts: list[str] = []
    linked = articles = 0  # characters of links in this line; articles open here
    in_link = heading = False
    apart, depth, within = "", 0, False  # element being left out, how deep in others of its name, if inside an article
    at = 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, max(len(text) - linked, 0), articles > 0, heading, containers[-1]))
        parts.clear()
        linked = 0

    for tag in _MARKUP.finditer(html):
        if not apart and tag.start() > at:
            parts.append(html[at : tag.start()])
            if in_link:
                linked += len(parts[-1])
        at = tag.end()
        name = tag["name"]
        if name is None:
            continue
        name, closing = name.lower(), bool(tag["end"])
        if apart:
            # an element that was never closed ends where an article, or after a paragraph any block, begins
            lost = not closing and (name in ("article", "main") and not within or apart == "p" and name in BLOCKS)
            if name == apart:
                depth += -1 if closing else 1
            if not lost and depth > 0 and not (closing and name in ("body", "html") or closing and within and name == "article"):
                continue
            apart = ""
            if not lost and name not in ("article", "body", "html"):
                continue
        if name in BLOCKS:
            end_line()
            heading = name == "h1" and not closing
            in_link = False
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        if name == "article":
            articles = max(articles - 1, 0) if closing else articles + 1
        if closing and name in CONTAINERS and len(containers) > 1:
            containers.pop()
        if not closing and name not in VOID and _is_apart(name, tag["attributes"] or "", articles > (name == "article"), forms):
            end_line()
            apart, depth, within = name, 1, articles > (name == "article")
            if name == "article":
                articles -= 1
            if not within:
                lines += [("", 0, False, False, -1)] * WINDOW
        elif not closing and name in CONTAINERS:
            numbered += 1
            containers.append(numbered)
    if not apart:
        parts.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space within a block as one space.

    A null or empty page has no text. Where a page marks articles, only these
    count; elsewhere the text of links doesn't. An article begins with its main heading if it has one.
    """
    lines = text_lines(html or "")
    if not any(size for _, size, *_ in lines):
        lines = text_lines(html or "", forms=True)  # a page that lies in a form as a whole
    marked = any(inside for _, _, inside, *_ in lines)
    sizes = [(len(text) if inside else 0) if marked else size for text, size, inside, *_ in lines]
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]
    surge = SURGE * max(sums, default=0)
    surges = [i for i, s in enumerate(sums) if s and s >= surge]
    if not surges:
        return ""
    first, last = surges[0], surges[-1]
    while first and sums[first - 1] and sizes[first - 1]:  # back to where the text began to rise
        first -= 1
    within = 0
    for i in range(last, len(sums)):  # on to the dive, and past it where the text's own container goes on
        if i <= last + 1 and sums[i]:
            last, within = i, lines[i][4] if lines[i][0] else within
        elif within and lines[i][4] == within and sizes[i]:
            last = i
    headed = next((i for i in range(first, last + 1) if lines[i][3] and not marked), first)
    kept = [lines[i][0] for i in range(headed, last + 1) if lines[i][0] and (sizes[i] or not marked)]
    return "\n".join(kept)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame, html: str | Column = "html", name: str = "text") -> DataFrame:
    """The rows as they are with a column ``name`` of their main text.

    Each row is worked on alone: repeated rows, null ids and empty tables need
    no care. A column that has that name already is replaced.
    """
    page = F.col(html) if isinstance(html, str) else html
    return pages.withColumn(name, _main_texts(F.coalesce(page.cast("string"), F.lit(""))))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
