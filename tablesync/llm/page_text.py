"""Main text of web pages by text-to-tag ratio.

The parser's events are cut into lines, one per block element. A line's ratio is its text divided
by the tags in it; the ratios are smoothed along the page, so that a short paragraph among long
ones counts as text. Lines above a threshold mark content, and the smallest part of the page around the
regions (article, main part or innermost container) in which they lie is taken in full. So are all
articles if one is. On pages without any, the container around that part goes with it, unless it is the page's body, and so
does text that stands directly in the body. Menus, forms, adverts and the like are known by their element, role, whole class
names or id, and never taken unless the article itself is in them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.workers import ship_package

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time "
    "tt u var wbr".split()
)
CONTAINERS = set("body div section".split())
MAIN = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is no part of the page as it is read.
UNREAD_TAGS = set("button canvas datalist head iframe noscript object script select style svg template textarea".split())
#: Elements that hold no article text. A header inside an article is its heading.
ASIDE_TAGS = set("aside dialog footer form menu nav".split())
ASIDE_ROLES = set("alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Whole class names and ids that tell the same, without hyphens and underscores.
ASIDE_NAMES = set(
    "ad adbanner adbox adcontainer ads adslot advert advertisement advertisements adverts adwrapper banner breadcrumb breadcrumbs "
    "comment commentlist comments commentsarea commentsection complementary contentinfo cookie cookiebanner cookiebar cookieconsent "
    "cookiemessage cookienotice copyright disqus disqusthread dialog footer footermenu gdpr leftsidebar mainmenu mainnav mainnavigation modal nav navbar navmenu "
    "newslettersignup pagefooter pagination popup postnavigation primarymenu promo relatedarticles relatedlinks relatedposts "
    "relatedstories replies rightsidebar searchbox searchform sharebar sharebuttons sharelinks sidebar sidebarleft sidebarright "
    "sidenav sitefooter sitenav sitenavigation socialbuttons socialicons sociallinks socialmedia socialshare sponsored subscribe "
    "toolbar topbar topnav widget widgetarea widgets".split()
)
#: Names that as an id may also come from a heading's words.
TOPIC_NAMES = set(
    "advertising consent cookies menu navigation newsletter notices promotion related search share sharing social sponsor subscription".split()
)
#: Last parts of names, such as reader-comments, that tell the same.
COMMENT_NAMES = {"comments", "replies"}
HEADER_NAMES = set("header masthead siteheader".split())
NO_SEPARATORS = str.maketrans("", "", "-_")
SPREAD = 1.0


def has_aside_name(tag: str, attrs: list[tuple[str, str | None]], in_main: bool) -> bool:
    """Whether role, class or id say that the element holds no article text."""
    if tag in HEADINGS:
        return False
    for name, value in attrs:
        if name == "hidden":
            return True
        if name == "role" and not ASIDE_ROLES.isdisjoint((value or "").lower().split()):
            return True
        if name in ("class", "id"):
            names = (value or "").lower().translate(NO_SEPARATORS).split()
            if not COMMENT_NAMES.isdisjoint(re.split("[-_]", part)[-1] for part in (value or "").lower().split()):
                return True
            if not ASIDE_NAMES.isdisjoint(names) or (not in_main and not HEADER_NAMES.isdisjoint(names)):
                return True
            if not TOPIC_NAMES.isdisjoint(names) and (name == "class" or not (in_main or tag == "section")):
                return True
    return False


@dataclass
class Aside:
    """An element that looks like a menu, an advert or the like, and what lies in it."""

    parent: int
    #: Articles and main parts around it.
    depth: int = 0
    #: Articles and main parts in it, and whether a main part is among them.
    articles: int = 0
    has_main: bool = False
    #: Characters in paragraphs.
    chars: int = 0


@dataclass
class Element:
    tag: str
    #: The innermost aside around the text, 0 for none; -1 where text is not read.
    aside: int = 0
    region: tuple[bool, int] = (False, 0)
    #: Articles and main parts around the text.
    depth: int = 0
    in_paragraph: bool = False
    in_link: bool = False


class PageLines(HTMLParser):
    """Lines of a page outside its menus and the like: text, tags, region and whether all of it is links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[bool, int], bool]] = []
        #: The region around each region; the first is the whole page.
        self.around = [0]
        #: Regions that are the whole page or its body.
        self.outermost = {0}
        self._cut: list[tuple[list[tuple[int, bool, str]], int, tuple[bool, int]]] = []
        self._open = [Element("")]
        self._asides = [Aside(-1)]
        self._text: list[tuple[int, bool, str]] = []
        self._tags = self._chars = 0

    def _end_line(self) -> None:
        if self._text:
            self._cut.append((self._text, self._tags, self._open[-1].region))
        self._text, self._tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append((0, True, " "))
        elif tag not in INLINE:
            self._end_line()
        self._tags += 1
        if tag in VOID:
            return
        if tag == "body" and any(element.tag == "head" for element in self._open):
            del self._open[1:]  # the head was never closed
        around = self._open[-1]
        here = replace(around, tag=tag)
        in_main = around.region[0]
        if not in_main and (tag in MAIN or tag in CONTAINERS):
            self.around.append(around.region[1])
            here.region = (tag in MAIN, len(self.around) - 1)
            if tag == "body":
                self.outermost.add(here.region[1])
        here.in_paragraph |= tag == "p"
        here.in_link |= tag == "a"
        if tag in UNREAD_TAGS:
            here.aside = -1
        elif here.aside >= 0:
            if tag in MAIN:
                here.depth += 1
                self._asides[here.aside].articles += 1
                self._asides[here.aside].has_main |= tag == "main"
            elif tag not in ("html", "body") and (
                tag in ASIDE_TAGS or (tag == "header" and not in_main) or has_aside_name(tag, attrs, in_main)
            ):
                self._asides.append(Aside(here.aside, here.depth))
                here.aside = len(self._asides) - 1
        self._open.append(here)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self._tags += 1
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                break

    def handle_data(self, data: str) -> None:
        here = self._open[-1]
        if here.aside < 0:
            return
        self._text.append((here.aside, here.in_link, data))
        n = len(data.strip())
        if here.in_paragraph:
            self._asides[here.aside].chars += n
        # Text outside paragraphs counts as much where nothing speaks against it.
        if here.in_paragraph or not (here.aside or here.in_link):
            self._chars += n

    def _dropped(self) -> list[bool]:
        """Whether each aside is one: not if the page's article or most of its text is in it.

        Comments and teasers are often articles too, or longer than the text they stand by, so an
        aside with an article or main part beside it stays one, unless it holds the main part.
        """
        beside, dropped = [0], [False]
        for aside in self._asides[1:]:
            beside.append(beside[aside.parent] + self._asides[aside.parent].articles)
        for aside in reversed(self._asides[1:]):
            around = self._asides[aside.parent]
            around.chars += aside.chars
            around.has_main |= aside.has_main
        holds_article = [aside.articles > 0 for aside in self._asides]
        for i in range(len(self._asides) - 1, 0, -1):
            holds_article[self._asides[i].parent] |= holds_article[i]
        for i, aside in enumerate(self._asides[1:], 1):
            alone = beside[i] == aside.depth
            holds_text = holds_article[i] or 2 * aside.chars > self._chars
            dropped.append(dropped[aside.parent] or not (aside.has_main or (alone and holds_text)))
        return dropped

    def close(self) -> None:
        super().close()
        self._end_line()
        dropped = self._dropped()
        for parts, tags, region in self._cut:
            kept = [(in_link, part) for aside, in_link, part in parts if not dropped[aside]]
            text = " ".join("".join(part for _, part in kept).split())
            if text:
                links = any(in_link and part.strip() for in_link, part in kept)
                only_links = links and not any(c.isalnum() for in_link, part in kept if not in_link for c in part)
                self.lines.append((text, tags, region, only_links))


def smooth(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian average over neighbouring lines."""
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    padded = np.pad(ratios, reach)
    return np.convolve(padded, weights, "valid") / np.convolve(np.pad(np.ones(len(ratios)), reach), weights, "valid")


def common_region(around: list[int], regions: set[int]) -> int:
    """The smallest region around all of ``regions``; ``around`` names the region around each, outer ones first."""
    common, *others = regions
    for other in others:
        while common != other:
            common, other = min(common, other), around[max(common, other)]
    return common


def within_region(around: list[int], common: int) -> list[bool]:
    """For each region, whether it lies in ``common``."""
    within = [common == 0]
    for i in range(1, len(around)):
        within.append(i == common or within[around[i]])
    return within


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    if not page.lines:
        return ""
    ratios = smooth(np.array([len(text) / max(1, tags) for text, tags, *_ in page.lines]))
    # Two clusters: from half the highest ratio upwards, or what is above the average if that is less.
    content = ratios >= min(ratios.max() / 2, ratios.mean())
    regions = {line[2] for line, chosen in zip(page.lines, content, strict=True) if chosen}
    has_article = any(in_main for in_main, _ in regions)
    common = common_region(page.around, {region for in_main, region in regions if in_main or not has_article})
    if not has_article and page.around[common] not in page.outermost:
        common = page.around[common]
    within = within_region(page.around, common)
    return "\n".join(
        text
        for text, _, (in_main, region), only_links in page.lines
        if within[region] or in_main or (region in page.outermost and not (has_article or only_links))
    )


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col``, which is replaced if it is there.

    White space within a block is one space, blocks are joined by a line feed. NULL, empty and
    text-free pages give an empty text; unclosed and misplaced tags are taken as browsers do in
    plain cases. Every row is read on its own.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in pages], pa.string())

    return pages.withColumn(text_col, extracted(html_col))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
