"""Main text of web pages by scoring the tree of elements.

Every paragraph earns points for its length and commas, less the share of its letters
that lie in links, and passes them on to the elements around it: in full to the closest,
half to the next, a third to the one after, and so on. The element with most points holds
the article. It is kept with those siblings that earned enough themselves, and with
headings and paragraphs beside it.

Elements marked as menus, adverts and the like are left out, but not those around the
article: names such as ``content-sidebar-wrap`` also mark the frame of a whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import byte_lengths, slices

#: Elements whose content is never part of an article.
DROPPED = {"head", "script", "style", "noscript", "template", "iframe", "svg", "nav", "header", "footer", "aside", "menu",
           "form", "button", "select", "textarea", "dialog"}
#: Words in a class, id or role that mark menus, notices, adverts and readers' comments.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsored|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Words that, beside a marked one, still make an id that of a page's furniture, such as ``comment-list``.
FURNITURE = re.compile(
    r"(?:area|bar|block|bottom|box|button|container|content|form|full|icon|inner|item|left|link|list|main|nd|outer|page|panel|placeholder|"
    r"post|primary|right|rd|secondary|section|site|slot|st|th|thread|title|top|unit|wrap|wrapper|zone|\d+)s?$", re.IGNORECASE)
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element of these kinds ends an open one of its own group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Comments, declarations and elements without readable text go as one piece; else a tag: its slash, name and attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(script|style|noscript|template|iframe|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)|"
    r"""<(/?)([a-z][^\s/<>]*+)((?>[^"'<>]+|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/<>]*+)([^<>]*+)>""", re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LEVELS = 6  # elements above a paragraph that get points
SIBLING_SHARE = 0.2  # of the best element's points, from which a sibling is kept
OUTSIDE_SHARE = 0.1  # of the page's text; if less lies outside marked elements, they frame the article
PROSE = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}
FORM_SHARE = 0.5  # of the page's text; a form that holds more is a frame around the page
SLICE_BYTES = 4 << 20


def is_marked(attributes: str) -> bool:
    """Whether an element's class, role or id tells that it is no part of an article.

    An id is often made from a heading ("related-work", "share-prices"), so all its words
    have to be such words.
    """
    for kind, *value in MARKS.findall(attributes):
        value = unescape("".join(value))
        if MARKED.search(value) and (kind.lower() != "id" or all(
                MARKED.search(word) or FURNITURE.match(word) for word in re.split(r"[\s_-]+", value) if word)):
            return True
    return False


class Element:
    __slots__ = ("tag", "parent", "dropped", "marks", "points", "block")

    def __init__(self, tag: str, parent: Element | None, dropped: str, marks: int = 0):
        self.tag, self.parent, self.dropped, self.marks, self.points = tag, parent, dropped, marks, 0.0
        self.block = self if tag in BLOCKS or parent is None else parent.block


class Page:
    """The blocks of text of one page, each with its innermost block element and the share of it in links.

    Text inside more than ``most_marks`` marked elements is left out, and that of forms
    unless ``forms`` is set.
    """

    def __init__(self, html: str, most_marks: int = 0, forms: bool = False):
        self.most_marks, self.forms = most_marks, forms
        self.in_forms = 0  # characters inside forms
        self.open_tags: Counter[str] = Counter()
        self.articles_open = 0
        self.articles: set[int] = set()  # numbers of marked elements around each <article> or <main>
        self.chars: Counter[int] = Counter()  # characters outside links, by the number of marked elements around them
        self.at = Element("", None, "")
        self.blocks: list[tuple[Element, str, float]] = []
        self.parts: list[str] = []
        self.linked = self.links = 0
        end = 0
        for markup in MARKUP.finditer(html):
            self.add(html[end:markup.start()])
            end = markup.end()
            _, slash, tag, attributes, *other = markup.groups()
            if tag is None:
                slash, tag, attributes = other
            if tag is not None:
                (self.close if slash else self.open)(tag.lower(), attributes)
        self.add(html[end:])
        self.end_block()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self.leave(CLOSES[tag], {"ul", "ol", "dl", "table"})
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.links += tag == "a"
        # An article's own header holds its title, and some pages are one large form.
        kept = (tag == "header" and self.articles_open) or (tag == "form" and self.forms)
        dropped = self.at.dropped or (tag if tag in DROPPED and not kept else "")
        marks = self.at.marks
        if not dropped and tag in ("main", "article"):
            self.articles.add(marks)
        elif not dropped and attributes and tag not in ("html", "body", "a"):
            marks += is_marked(attributes)
        self.at = Element(tag, self.at, dropped, marks)
        self.open_tags[tag] += 1
        self.articles_open += tag in ("main", "article")

    def close(self, tag: str, _: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave({tag}, set() if tag in BLOCKS or tag in DROPPED else BLOCKS)

    def leave(self, tags: set[str], limits: set[str]) -> None:
        """Leave the innermost open element of ``tags`` unless one of ``limits`` is open inside it."""
        if self.open_tags.keys().isdisjoint(tags):
            return
        element = self.at
        while element.parent is not None and element.tag not in tags:
            if element.tag in limits:
                return
            element = element.parent
        if element.parent is None:
            return
        while self.at is not element.parent:
            self.links -= self.at.tag == "a"
            if self.open_tags[self.at.tag] == 1:
                del self.open_tags[self.at.tag]
            else:
                self.open_tags[self.at.tag] -= 1
            self.articles_open -= self.at.tag in ("main", "article")
            self.at = self.at.parent

    def add(self, data: str) -> None:
        if not data or self.at.dropped:
            self.in_forms += len(data.strip()) if self.at.dropped == "form" else 0
            return
        if not self.links:
            self.chars[self.at.marks] += len(data.strip())
        if self.at.marks <= self.most_marks:
            data = unescape(data)
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.at.block, text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def frames(self) -> int:
        """The number of marked elements that frame the article, rather than being beside or inside it."""
        if self.articles:
            return min(self.articles)
        outside, least = 0, OUTSIDE_SHARE * self.chars.total()
        for marks in sorted(self.chars):
            outside += self.chars[marks]
            if outside > least:
                return marks
        return 0


def main_text(html: str | None) -> str:
    """The article's blocks in page order, two line breaks apart; empty where there is none.

    White space inside a block becomes one space and character references are
    decoded. Unclosed and crossed elements are closed as browsers do for paragraphs
    and list items.
    """
    if not html:
        return ""
    page = Page(html)
    if forms := page.in_forms > FORM_SHARE * (page.in_forms + page.chars.total()):
        page = Page(html, forms=True)
    if frames := page.frames():
        page = Page(html, frames, forms)
    scored = []
    for element, text, linked in page.blocks:
        points = (1 + min(len(text) / 100, 10) + text.count(",")) * (1 - linked)
        element.points += points
        above, level = element.parent and element.parent.block, 1
        while above is not None and above.tag and level <= LEVELS:
            above.points += points / level
            if above.points == points / level:
                scored.append(above)
            above, level = above.parent.block, level + 1
    if not scored:
        return "\n\n".join(text for _, text, linked in page.blocks if linked < 0.5)
    best = max(scored, key=lambda e: e.points)
    inside, above = best.tag in ("article", "main"), best.parent
    while above is not None:
        inside, above = inside or above.tag in ("article", "main"), above.parent
    if inside:
        while best.tag not in ("article", "main"):
            best = best.parent
    kept, tops = [], {best: best}
    for element, text, linked in page.blocks:
        # The best element, the one beside it, or the root above the text; each element is passed once.
        top, passed = element, []
        while top not in tops and top.parent is not None and top.parent is not best.parent:
            passed.append(top)
            top = top.parent
        top = tops.get(top, top)
        tops.update(dict.fromkeys(passed, top))
        beside = top.parent is best.parent and not inside
        if top is best or (beside and (top.points >= SIBLING_SHARE * best.points or (top.tag in PROSE and linked < 0.5))):
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every page; a null or empty page gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, lambda b: byte_lengths(b.column(2)), SLICE_BYTES):
            text = pa.array([main_text(html.as_py()) for html in part.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), text], ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    found = pages.select("page_id", "url", F.col(html_col).alias("html")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def extract_text_job(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
