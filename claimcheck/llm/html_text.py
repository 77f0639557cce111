"""Main text of web pages by two passes of rules over their blocks.

The first pass labels what is clear: long blocks rich in stop words are text,
blocks made of links and blocks in menus, adverts and the like are not.  Short
blocks stay open; the second pass gives them the label of the nearest decided
neighbour.  Pages in languages without listed stop words are judged by length
and links alone.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.arrays import limit_batches

LONG = 70
MAX_LINKS = 0.4
MIN_STOP_WORDS = 0.15
#: An element with this share of the page's text wraps the page, whatever its name.
WRAPPER = 0.8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = set("""
a about all an and are as at be been but by for from had has have he her his i in is it its not of on or she that the
their they this to was we were which will with you
au aux avec ce dans de des du elle en est et il la le les leur mais ne ou par pas plus pour qu que qui sa se ses son sur
un une
als auch auf aus bei das dass dem den der die ein eine einen er es für hat ich im ist mit nach nicht sich sie sind und
von war wie zu
al como con del el era esta fue ha las lo los más muy no o para pero por sin su sus una y
""".split())

SKIPPED = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "button", "select", "textarea"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Tags without content or a meaning of their own.
PASSED = {"hr", "meta", "link", "html", "body", "col", "source", "base"}
#: Elements that may stay unclosed, and the tags at which the next one or its parent begins.
OPEN_ENDED = {"p": set(), "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
              "th": {"tr", "table"}}
LIKE = {"dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Skipped elements whose content is markup, so the end of an outer element ends them too.
SKIPPED_MARKUP = {"noscript", "template", "svg", "object", "button", "select"}
ASIDE = {"nav", "aside", "footer", "menu", "dialog"}
MAIN = {"article", "main"}
ASIDE_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|sidebar|side|menu|nav\w*|"
    r"breadcrumbs?|header|footer|comments?|replies|related|share|sharing|social|subscribe|newsletter|widget|popup|modal|"
    r"login|search)($|[\s_-])", re.IGNORECASE)
#: Headers that hold the title of a text, not of the site.
TITLE_NAMES = re.compile(r"(entry|post|article|content|story)[_-]+header", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(^|[\s_-])header(?=$|[\s_-])", re.IGNORECASE)


class Blocks(HTMLParser):
    """Splits a page into blocks: (text, characters in links, place).

    The place is -1 in menus, adverts and other side matter, 1 in an article,
    and 0 elsewhere.  A header counts as side matter outside an article only.
    Forms and class names mark side matter unless the element wraps the page.
    If that leaves no article, articles within such marks count as well.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int]] = []
        #: (parent, tag, class names and the like); the first stands for the page.
        self.elements: list[tuple[int, str, str]] = [(0, "", "")]
        self.open: list[tuple[str, int]] = []
        self.skip, self.link = "", False
        self.skipped: list[str] = []
        self.text: list[str] = []
        self.linked = 0
        self.feed(page)
        self.close()
        self.end_block()
        places = self.places()
        self.blocks = [(text, linked, places[at]) for text, linked, at in self.found]

    def places(self) -> list[int]:
        """Place of each element; -2 is side matter by its tag."""
        size, mains = [0] * len(self.elements), [0] * len(self.elements)
        for text, linked, at in self.found:
            size[at] += max(0, len(text) - linked)
        for at in range(len(self.elements) - 1, 0, -1):
            parent, tag, _ = self.elements[at]
            if tag not in ASIDE:
                size[parent] += size[at]
                mains[parent] += mains[at] + (tag in MAIN)
        for within_marks in (False, True):
            places = [0]
            for at, (parent, tag, names) in enumerate(self.elements[1:], 1):
                place = places[parent]
                if place == 1:
                    names = HEADER_NAMES.sub(" ", names)
                named = ASIDE_NAMES.search(TITLE_NAMES.sub(" ", names))
                if tag in ASIDE:
                    place = -2
                elif tag in MAIN:
                    place = 1 if place == 0 or place == -1 and within_marks and not named else place
                elif place >= 0 and (named or tag == "form" or tag == "header" and place == 0):
                    wraps = size[at] >= WRAPPER * size[0] and mains[at] == mains[0]
                    place = place if wraps else -1
                places.append(place)
            if any(place == 1 and size[at] for at, place in enumerate(places)):
                break
        return places

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, self.linked, self.open[-1][1] if self.open else 0))
        self.text, self.linked = [], 0

    def end_unclosed(self, tag: str) -> None:
        """Close an open paragraph, and an open item or cell if ``tag`` begins the next one."""
        if self.open and self.open[-1][0] == "p":
            self.open.pop()
        if tag in OPEN_ENDED and tag != "p":
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in OPEN_ENDED[tag]:
                    break
                if self.open[at][0] in LIKE.get(tag, {tag}):
                    del self.open[at:]
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skip:
            self.skipped.append(tag)
            return
        if tag in SKIPPED:
            self.skip, self.skipped = tag, []
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag in SKIPPED:
            return
        self.end_block()
        if tag in PASSED:
            return
        self.end_unclosed(tag)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        self.elements.append((self.open[-1][1] if self.open else 0, tag, names))
        self.open.append((tag, len(self.elements) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SKIPPED and not self.skip:
            self.handle_starttag(tag, attrs)
            if tag not in INLINE and tag not in PASSED:
                self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skip:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            outer = self.skip in SKIPPED_MARKUP and tag not in INLINE and any(name == tag for name, _ in self.open)
            if tag == self.skip or outer:
                self.skip = ""
            if not outer:
                return
        if tag == "a":
            self.link = False
        if tag in INLINE or tag in SKIPPED:
            return
        self.end_block()
        if any(name == tag for name, _ in self.open):
            while self.open.pop()[0] != tag:
                pass
            self.link = False

    def handle_data(self, data: str) -> None:
        if not self.skip:
            self.text.append(data)
            self.linked += len("".join(data.split())) if self.link else 0


def is_long(text: str) -> bool:
    """Whether a block is long enough to judge; Chinese and Japanese characters count threefold."""
    return len(text) + 2 * sum(c >= "\u2e80" for c in text[:LONG]) >= LONG


def has_stop_words(text: str) -> bool:
    words = re.findall(r"\w+", text.lower())
    return sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words)


def first_label(text: str, linked: int, place: int, known: bool = True) -> bool | None:
    """Whether a block is text; None if it is too short to tell.

    In an article all is text but for its side matter.  ``known`` tells
    whether the page's language has listed stop words.
    """
    if place != 0:
        return place > 0
    if linked > MAX_LINKS * len(text):
        return False
    if not is_long(text):
        return None
    return has_stop_words(text) if known else True


def main_text(page: str | None) -> str:
    """The page's text blocks, each on a line of its own; empty if it has none.

    White space within a block becomes one space.  An open block between two
    equally near neighbours follows the next one, as headings do.
    """
    blocks = Blocks(page or "").blocks
    known = any(place >= 0 and is_long(text) and has_stop_words(text) for text, _, place in blocks)
    labels = [first_label(*b, known) for b in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None]
    before = after = -1
    out = []
    for i, (text, _, _) in enumerate(blocks):
        if labels[i] is not None:
            before, after = i, after + 1
            keep = labels[i]
        else:
            following = decided[after + 1] if after + 1 < len(decided) else None
            if following is None or before >= 0 and i - before < following - i:
                keep = before >= 0 and labels[before]
            else:
                keep = labels[following]
        if keep:
            out.append(text)
    return "\n".join(out)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of the column ``html`` in ``text``.

    A null or empty page has an empty text.  A column ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return limit_batches(pages).withColumn("text", extract("html"))


def page_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
