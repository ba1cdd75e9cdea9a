"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

# A comment, a declaration, or a tag with its name and attributes. A quoted value
# ends at its quote or, where that is missing, at the next tag.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+|[^>]*)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
HREF = re.compile(r"(?<![^\s\"'/])href\s*=", re.I)

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot
thead tr ul""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end by themselves when the next block starts.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr"}
SPACES = {"br", "td", "th", "img", "option"}
# Elements and names of elements that hold no article text.
ASIDE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "object"}
PAGE_PARTS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation
newsletter notice pager pagination popup promo promotion recommended related reply respond search share sharing sidebar
signup social sponsor sponsored subscribe toolbar widget""".split())
PLAIN_WORDS = {"no", "has", "with", "without", "is"}

WINDOW = 3
SURGE = 80


@dataclass
class Line:
    """One block of a page: its text, how much of it is not link text, and where it stands."""
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    heading: bool = False
    article: bool = False
    aside: bool = False


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") and "comment" not in attributes.lower() or not attributes:
        return False
    for key, *values in NAMED.findall(attributes):
        value = "".join(values).lower()
        if key.lower() in ("hidden", "aria-hidden"):
            if value != "false":
                return True
            continue
        for label in value.split():
            words = re.split(r"[-_]+", label)
            if words[0] not in PLAIN_WORDS and (PAGE_PARTS.intersection(words) or label == "header" and not in_article):
                return True
    return False


def page_lines(html: str) -> list[Line]:
    """Strip the markup; every block element gives a line."""
    lines, line, position = [], Line(), 0
    skipped, depth = "", 0  # the element that is being left out, and how deep it nests
    articles = links = 0

    def text(upto: int) -> None:
        if upto > position:
            part = unescape(html[position:upto])
            line.parts.append(part)
            line.linked += len(" ".join(part.split())) if links else 0
            line.aside = line.aside or bool(skipped)

    def cut(heading: bool = False) -> Line:
        nonlocal links
        if line.linked:
            links = 0  # a link ends with the block that holds its text, also where it is never closed
        if any(map(str.strip, line.parts)):
            lines.append(line)
        return Line(heading=heading, article=articles > 0, aside=bool(skipped))

    while match := MARKUP.search(html, position):
        text(match.start())
        position = match.end()
        closing, name, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3) or ""
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>|\Z", re.I).search(html, position)
            position = end.end()
            continue
        if skipped in OPEN_ENDED and name in BLOCKS:
            skipped = ""
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
                    line = cut()
            elif name in BLOCKS:
                line = cut()
            continue
        if not closing and not attributes.endswith("/") and _is_aside(name, attributes, articles > 0):
            line = cut()
            skipped, depth, line.aside = name, 1, True
            continue
        if name in ("article", "main"):
            line = cut()
            articles = max(0, articles + (-1 if closing else 1))
            line.article = articles > 0
        elif name in BLOCKS:
            line = cut(not closing and name in HEADINGS)
        elif name == "a":
            links = int(not closing and bool(HREF.search(attributes)))
        elif name in SPACES:
            line.parts.append(" ")
    text(len(html))
    cut()
    return lines


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, each with single spaces, joined by empty lines.

    Lines in menus, adverts and the like are left out first. Every other line
    weighs as much as its text outside links, or nothing if most of it is links.
    The text surges where a window of lines starts to hold enough of it and dives
    where the window runs empty; all that lies between is kept, links too. Where a
    page marks its article, the surge and dive are its edges, so all its lines stay.
    """
    lines = [line for line in page_lines(html or "") if not line.aside]
    marked = any(line.article for line in lines)
    lines = [line for line in lines if line.article or not marked]
    if not lines:
        return ""
    texts = [" ".join("".join(line.parts).split()) for line in lines]
    if marked:
        return "\n\n".join(filter(None, texts))
    weights = np.zeros(len(lines))
    for k, line in enumerate(lines):
        own = len(texts[k]) - min(len(texts[k]), line.linked)
        if line.heading and own:
            own = max(own, SURGE)
        weights[k] = own if own * 2 >= len(texts[k]) else 0
    sums = np.convolve(weights, np.ones(WINDOW))
    kept, inside = [], False
    for k, weight in enumerate(weights):
        ahead = sums[k + WINDOW - 1]  # this line and the next ones
        inside = ahead > 0 if inside else weight > 0 and ahead >= SURGE
        if inside and texts[k]:
            kept.append(texts[k])
    return "\n\n".join(kept)


def main_text_column(html: Column) -> Column:
    """``main_text`` of a column; NULL and pages without an article give an empty text."""
    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in batch], dtype=object)

    return extract(html)
