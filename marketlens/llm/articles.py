"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element gives a line. The text lengths of a few lines in
a row are summed at every position; the article begins where these sums surge and ends where
they dive to nothing. Elements that never hold an article's text (menus, forms, adverts and the
like) leave a gap of empty lines, link texts outside an article have no length, and lines inside
an ``article`` or ``main`` element weigh enough to surge alone.

Forms, and elements with a name like "sidebar", may also wrap the whole page. Their lines are set
aside first, and taken back where they hold most of the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.llm.texts import map_texts
from marketlens.sources.tables import read_table

WINDOW = 3   # lines summed at a position
SURGE = 80   # characters in a window that begin a text
READINGS = 3 # of a page with elements that are never closed

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset({"article", "main"})
NEVER_TEXT = frozenset("""aside audio button canvas datalist dialog footer head iframe menu nav noscript object script
    select style svg template textarea title video""".split())
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|
    gdpr|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|
    sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""", re.I | re.X)
AFTER_TEXT = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|footer|related|replies|respond)(?:$|[\s_-])", re.I)
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog menu menubar navigation search".split())


@dataclass
class Aside:
    """An element that is left out, or set aside until the page is read."""

    parent: int = 0           # its place in ``PageLines.asides``; the first stands for the page
    after_text: bool = False  # named for what follows an article, such as comments
    unlinked: int = 0         # characters outside links


@dataclass
class Open:
    """An open element that is left out or set aside."""

    tag: str
    aside: int | None  # None if its text is left out for good
    link: int          # whether it began inside a link
    article: int       # how many articles it began inside
    at: tuple          # where in the page it began
    depth: int = 1     # how many of its name are open


class PageLines(HTMLParser):
    """Collects ``lines``: text, weight and aside of each block of a page, empty ones as gaps.

    A line with the text None stands where an aside begins. ``unclosed`` tells which asides are
    never closed: the next article ends them, while one inside a closed aside is part of it.
    """

    def __init__(self, unclosed: frozenset[tuple] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.unclosed = unclosed
        self.lines: list[tuple[str | None, int, int]] = []
        self.asides = [Aside()]
        self.words: list[str] = []
        self.linked = 0             # characters of link text in the open line
        self.article = self.link = 0
        self.open: list[Open] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # in ``open``, by tag
        self.aside: int | None = 0  # of the next text

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            unlinked = max(len(text) - self.linked, 0)
            weight = len(text) + SURGE if self.article else unlinked
            self.lines.append((text, weight, self.aside))
            self.asides[self.aside].unlinked += unlinked if self.aside else weight
        self.words, self.linked = [], 0

    def gap(self) -> None:
        self.end_line()
        self.lines += [("", 0, self.aside)] * WINDOW

    def is_left_out(self, tag: str, attrs: list) -> bool:
        return (tag in NEVER_TEXT or tag == "header" and not self.article
                or tag not in VOID and tag not in ARTICLE and tag not in ("html", "body")
                and any(k == "role" and (v or "").lower() in ASIDE_ROLES for k, v in attrs))

    def aside_names(self, tag: str, attrs: list) -> str | None:
        """Class and id of an element that is set aside, None for others."""
        if tag in VOID or tag in ARTICLE or tag in ("html", "body"):
            return None
        names = " ".join([v for k, v in attrs if v and k in ("class", "id")])
        role = tag == "form" or any(k == "role" and (v or "").lower() == "form" for k, v in attrs)
        return names if role or names and ASIDE_NAMES.search(names) else None

    def enter(self, tag: str, aside: int | None) -> None:
        self.places[tag].append(len(self.open))
        self.open.append(Open(tag, aside, self.link, self.article, self.getpos()))
        self.aside = aside

    def leave(self, place: int) -> None:
        """End the open element at a place, and those inside it that were never closed."""
        if self.aside is not None:
            self.end_line()
        while len(self.open) > place:
            ended = self.open.pop()
            self.places[ended.tag].pop()
            self.link, self.article = ended.link, ended.article
        self.aside = self.open[-1].aside if self.open else 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unclosed and (tag in ARTICLE or tag == "body"):
            if (place := next((i for i, x in enumerate(self.open) if x.at in self.unclosed), None)) is not None:
                self.leave(place)
        if self.aside is not None:
            if self.is_left_out(tag, attrs):
                self.gap()
                return self.enter(tag, None)
            if (names := self.aside_names(tag, attrs)) is not None:
                self.end_line()
                self.asides.append(Aside(self.aside, bool(AFTER_TEXT.search(names))))
                self.enter(tag, len(self.asides) - 1)
                self.lines.append((None, 0, self.aside))
                return
        if places := self.places.get(tag):
            self.open[places[-1]].depth += 1
        if self.aside is None:
            return
        if tag in ARTICLE:
            self.gap()
            self.article += 1
        elif tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.words.append(" ")
        elif tag == "a":
            self.link = 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        if places := self.places.get(tag):
            self.open[places[-1]].depth -= 1
            if not self.open[places[-1]].depth:
                return self.leave(places[-1])
        if self.aside is None:
            return
        if tag in ARTICLE:
            self.gap()
            self.article = max(self.article - 1, self.open[-1].article if self.open else 0)
        elif tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self.link = 0

    def handle_data(self, data: str) -> None:
        if self.aside is not None:
            self.words.append(data)
            self.linked += len(data) * self.link


def without_asides(page: PageLines) -> list[tuple[str, int]]:
    """Text and weight of the lines of a page, with a gap for each aside.

    An aside with most of the page's unlinked text is a wrapper and stays, except one named for
    what follows an article where a text surges before it.
    """
    held = [x.unlinked for x in page.asides]
    for i in range(len(held) - 1, 0, -1):
        held[page.asides[i].parent] += held[i]
    stays, surged = [True] * len(held), False
    lines: list[tuple[str, int]] = []
    for text, weight, i in page.lines:
        if text is None:
            aside = page.asides[i]
            stays[i] = stays[aside.parent] and 2 * held[i] > held[0] and not (aside.after_text and surged)
            if not stays[i]:
                lines += [("", 0)] * WINDOW
        elif stays[i]:
            lines.append((text, weight))
            surged = surged or sum(w for _, w in lines[-WINDOW:]) >= SURGE
    return lines


def between_surge_and_dive(lines: list[tuple[str, int]]) -> list[str]:
    """Lines from each surge of the windowed sums to the dive after it.

    If no window surges, the stretch between gaps with the greatest weight is kept.
    """
    stretches: list[tuple[int, int, list[str]]] = []  # greatest window, total, lines
    at = 0
    while at < len(lines):
        if not any(weight for _, weight in lines[at:at + WINDOW]):
            at += 1
            continue
        while not lines[at][1]:
            at += 1
        top, start = 0, at
        while block := sum(weight for _, weight in lines[at:at + WINDOW]):
            top, at = max(top, block), at + 1
        stretches.append((top, sum(w for _, w in lines[start:at]), [text for text, _ in lines[start:at] if text]))
    surged = [x for x in stretches if x[0] >= SURGE] or sorted(stretches, key=lambda x: x[1])[-1:]
    return [text for _, _, texts in surged for text in texts]


def read_page(html: str) -> PageLines:
    """The lines of a page, read again where an element that was never closed hid an article."""
    end = html.rfind(">") + 1  # no tag is complete after it, so what looks like one there is dropped
    tail = re.split(r"<[A-Za-z/!?]", html[end:], maxsplit=1)[0]
    unclosed: frozenset[tuple] = frozenset()
    for _ in range(READINGS):
        page = PageLines(unclosed)
        page.feed(html[:end])
        page.feed(tail)
        page.close()
        if unclosed.issuperset(x.at for x in page.open):
            break
        unclosed |= {x.at for x in page.open}
    page.gap()
    return page


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order with an empty line between them."""
    return "\n\n".join(between_surge_and_dive(without_asides(read_page(html or ""))))


def extract_articles(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``pages`` with ``text`` (main text of ``html``) and ``n_chars``.

    Null and empty pages, and pages of menus alone, give an empty text. Broken markup is read as
    far as it goes: an element that is never closed ends where the article or the page does.
    """
    def start():
        def texts(pages: list) -> list:
            found = [main_text(html) for html in pages]
            return [found, [len(x) for x in found]]
        return texts

    return map_texts(pages, keep, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], start, ("html",))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of a data folder."""
    return extract_articles(read_table(spark, data_dir, "pages"), ["page_id", "url"])
