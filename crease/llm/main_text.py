"""Extract a page's main text by its line-block distribution.

A page becomes lines of text, one for each block element. Sums of text
lengths over windows of neighbouring lines rise steeply where the article begins and
dive where it ends; the text between the surge and the dive is kept. Elements
that are never article text (menus, footers, forms, comments, ...) are left out
first, and where a page marks its article, only the marked lines count.
"""

from __future__ import annotations

import html
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from crease.llm.texts import with_text_result
from crease.sources.tables import raw_path

# Elements without any page text, up to their end tags.
UNSEEN = "script style noscript template svg math iframe object canvas head select textarea button".split()
# Elements that surround the article.
APART = "nav header footer aside form dialog menu".split()
# Words in class, id or role that mark such surroundings.
MARKS = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|"
    r"nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|related|recommended|comments?|replies|disqus|widget|login|search|complementary|contentinfo)(?:$|[\s_-])"
)
INLINE = "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
# Comments, unseen elements and tags; a tag's quoted values may hold ">". One cut off by the page's end still counts.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(UNSEEN) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
WINDOW = 3
LEAST = 90


def text_lines(page: str) -> list[tuple[str, bool, bool]]:
    """The page's blocks in order: text, whether it stands apart from articles, whether it is in a marked article."""
    lines, pieces, at = [], [], 0
    open_tags: list[tuple[str, bool, bool]] = []
    # Open surroundings, each with its place in the page and whether only its labels say so.
    apart: list[tuple[int, bool]] = []
    # All articles with the surroundings they are in, and the numbers of the open ones.
    articles: list[tuple[str, tuple]] = []
    inside: list[int] = []

    def close_line() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            lines.append((text, tuple(apart), tuple(inside)))
        pieces.clear()

    for token in TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        ends, name = token.group(2), (token.group(3) or "").lower()
        if not name or name in INLINE and name not in ("br",):
            continue
        close_line()
        if name in VOID:
            continue
        if not ends:
            labels = " ".join(v.strip("\"'") for v in LABELS.findall(token.group(4) or ""))
            is_article = name in ("article", "main")
            # The header of an article holds its title.
            is_title = name == "header" and bool(inside)
            by_name = name in APART and not is_title
            by_label = not is_title and name not in ("html", "body") and bool(MARKS.search(labels.lower().replace("header", "") if inside else labels))
            is_apart = not is_article and (by_name or by_label)
            if not (token.group(4) or "").endswith("/") and name != "p":
                open_tags.append((name, is_apart, is_article))
                if is_apart:
                    apart.append((at, not by_name))
                if is_article:
                    inside.append(len(articles))
                    articles.append((name, tuple(apart)))
        elif any(tag[0] == name for tag in open_tags):
            while True:
                tag, was_apart, was_article = open_tags.pop()
                if was_apart:
                    apart.pop()
                if was_article:
                    inside.pop()
                if tag == name:
                    break
    pieces.append(page[at:])
    close_line()
    wrappers = article_wrappers(lines, articles)
    return [(text, not wrappers.issuperset(around), bool(within)) for text, around, within in lines]


def article_wrappers(lines: list[tuple[str, tuple, tuple]], articles: list[tuple[str, tuple]]) -> set:
    """Elements that look like surroundings by their labels only, but hold the page's article.

    Teasers and comments are often articles too, within surroundings of their own. So the
    page's article is the one in the fewest surroundings, then the longest; or the main element, where that holds more text.
    """
    sizes = [0] * len(articles)
    for text, around, within in lines:
        for k in within:
            sizes[k] += len(text) * (len(around) == len(articles[k][1]))
    best = []
    for kind in ("article", "main"):
        found = [(len(around), -size, around) for (name, around), size in zip(articles, sizes) if name == kind and size and all(only for _, only in around)]
        best += [min(found)] if found else []
    return set(min(best, key=lambda b: b[1])[2]) if best else set()


def surge_and_dive(lengths: np.ndarray, least: int = 0, window: int = WINDOW) -> tuple[int, int]:
    """First and end line of the text between the steepest rise of the windowed sums and their fall.

    The region holds the line with the largest windowed sum and reaches, both
    ways, as far as the sums stay over ``least``; short lines at its ends, which only
    a neighbour's length brought in, are cut off again.
    """
    if not len(lengths) or not lengths.any():
        return 0, 0
    sums = np.convolve(lengths, np.ones(window, np.int64))[window - 1 :]
    peak = int(sums.argmax())
    low = np.flatnonzero(sums <= min(least, sums[peak] - 1))
    surge, dive = int(low[low < peak].max(initial=-1)) + 1, int(low[low > peak].min(initial=len(lengths)))
    own = np.flatnonzero(lengths[surge:dive] > min(least // window, lengths[surge:dive].max() - 1))
    return surge + int(own[0]), surge + int(own[-1]) + 1


def main_text(page: str | None) -> str:
    """The article of a page as one line: its blocks in page order, joined by single spaces; empty if there is none.

    Where the page marks its article, the other lines have length 0 and any sum
    over 0 belongs to it; else a window must hold ``LEAST`` characters.
    """
    lines = [(text, marked) for text, apart, marked in text_lines(page or "") if not apart]
    in_article = any(marked for _, marked in lines)
    lengths = np.array([len(text) * (marked or not in_article) for text, marked in lines], np.int64)
    first, end = surge_and_dive(lengths, 0 if in_article else LEAST)
    return " ".join(lines[k][0] for k in range(first, end) if lengths[k])


def with_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` plus the main text of each whole page; empty for a null page or one without an article."""
    return with_text_result(pages, html_col, name, "string", lambda: lambda texts: [main_text(t) for t in texts])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(raw_path(root, "pages")).select("page_id", "url", "html")
    return with_main_text(pages).selectExpr("page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars")
