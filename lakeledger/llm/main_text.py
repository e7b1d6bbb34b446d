"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of the page becomes one line. Over these
lines the text length is summed in sliding windows: text begins where the sums rise
from nothing to a surge, and ends where they dive to nothing. Menus, adverts, forms and
the like leave a gap instead of lines. Article elements are kept whole, links and short
ones included, unless a run of text elsewhere outweighs them all: then they are mere
teasers, and the surges alone decide.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines in a window.
WINDOW = 3
#: A window with this share of the page's fullest window, or this many characters, is a surge.
SURGE_SHARE, SURGE_CHARS = 0.2, 80

#: Elements that end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold the article.
ASIDES = frozenset("aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
#: Open elements that end where these begin, when no list, table or article has begun between them.
ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
    "thead": ("tr", "thead", "tbody"), "tbody": ("tr", "thead", "tbody"), "tfoot": ("tr", "thead", "tbody"),
}
SHIELDS = frozenset("article dl main menu ol table ul".split())
#: All that a page's head can hold; anything else ends it.
HEAD = frozenset("base head link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that name such parts in an element's class or id.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related "
    "recommended share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())


def is_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in ASIDES:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name, value in attributes:
        if name == "hidden" or name == "role" and (value or "").lower() in ASIDE_ROLES:
            return True
        if name in ("class", "id"):
            for word in (value or "").lower().split():
                parts = word.replace("_", "-").split("-")
                if parts[-1] in ASIDE_NAMES and parts[0] not in ("has", "no", "with"):
                    return True
    return False


class PageLines(HTMLParser):
    """The lines of a page: text, characters that count as text, and where they lie.

    That is "article", "hidden" (in an article element inside an aside) or "" (elsewhere).
    End tags may be missing, as browsers allow.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, str]] = []
        self.parts: list[str] = []
        self.plain = 0
        self.in_link = False
        self.open: list[list[str]] = []  # kinds of each open element: its tag, "*article", "*aside", "*shield"
        self.places: dict[str, list[int]] = defaultdict(list)  # where each kind is in that list
        self.feed(html)
        self.close()
        self.end_line()

    def last(self, *kinds: str) -> int:
        return max(self.places[kind][-1] if self.places[kind] else -1 for kind in kinds)

    def where(self) -> str | None:
        """Where text lies now; None if it is to be left out."""
        article, aside = self.last("*article"), self.last("*aside")
        if aside > article:
            return None
        return "hidden" if aside >= 0 else "article" if article >= 0 else ""

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.plain, self.where() or ""))
        self.parts, self.plain, self.in_link = [], 0, False

    def gap(self) -> None:
        if self.last("*article") < 0:
            self.lines += [("", 0, "")] * WINDOW

    def end_from(self, place: int) -> None:
        """End the open elements from this place on."""
        article = self.last("*article") >= place
        while len(self.open) > place:
            for kind in self.open.pop():
                self.places[kind].pop()
        if article:
            self.gap()

    def end_implied(self, tag: str) -> None:
        """End what a start tag ends without saying so."""
        if self.places["head"] and tag not in HEAD:
            self.end_from(self.places["head"][0])
        if tag == "main" and self.places["*aside"]:  # which no aside can hold
            self.end_from(self.places["*aside"][0])
        if tag in BLOCKS and self.places["p"]:
            self.end_from(self.places["p"][-1])
        shield = self.last("*shield")
        ended = [self.places[kind][-1] for kind in ENDED_BY.get(tag, ()) if self.last(kind) > shield]
        if ended:
            self.end_from(min(ended))

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        self.end_implied(tag)
        kinds = [tag]
        if is_aside(tag, attributes) or tag == "header" and self.last("*article") < 0:
            kinds.append("*aside")
            if tag in BLOCKS:
                self.gap()
        elif tag in ("article", "main"):
            kinds.append("*article")
        if tag in SHIELDS:
            kinds.append("*shield")
        if tag == "a":
            self.in_link = True
        if tag in BLOCKS or tag in ENDED_BY or len(kinds) > 1:
            for kind in kinds:
                self.places[kind].append(len(self.open))
            self.open.append(kinds)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self.in_link = False
        place = self.last(tag)
        shield = self.last("*shield") if tag in ENDED_BY else self.last("*article")
        if place >= 0 and (place > shield or tag in SHIELDS) and tag not in ("html", "body"):
            self.end_from(place)

    def handle_data(self, text: str) -> None:
        where = self.where()
        if where is not None:
            self.parts.append(text)
            self.plain += 0 if self.in_link and not where else len(text.strip())


def text_runs(lines: list[tuple[str, int, str]]) -> list[tuple[int, list[tuple[str, int, str]]]]:
    """The runs of lines between dives, windows without any text, each with its fullest window."""
    lengths = [plain for _, plain, _ in lines] + [0] * WINDOW
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lines))]
    runs, start = [], 0
    for end in [i for i, total in enumerate(sums) if not total] + [len(lines)]:
        held = [i for i in range(start, end) if lengths[i]]
        if held:  # from its first line with text to its last one, links between them included
            runs.append((max(sums[start:end]), lines[held[0] : held[-1] + 1]))
        start = end + 1
    return runs


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by an empty line; empty if there is none."""
    lines = PageLines(html or "").lines
    amounts = Counter()
    for _, plain, where in lines:
        amounts[where] += plain
    if amounts["hidden"] > amounts["article"] + amounts[""]:  # the aside around it was never closed
        return "\n\n".join(text for text, _, where in lines if where == "hidden")
    lines = [("", 0, "") if where == "hidden" else (text, plain, where) for text, plain, where in lines]
    if amounts["article"]:
        elsewhere = text_runs([("", 0, "") if where else (text, plain, where) for text, plain, where in lines])
        if max((sum(plain for _, plain, _ in run) for _, run in elsewhere), default=0) <= amounts["article"]:
            return "\n\n".join(text for text, _, where in lines if where)
    runs = text_runs(lines)
    surge = min(SURGE_CHARS, max(1, SURGE_SHARE * max((fullest for fullest, _ in runs), default=0)))
    surging = [i for i, (fullest, _) in enumerate(runs) if fullest >= surge]
    kept = runs[surging[0] : surging[-1] + 1] if surging else []
    return "\n\n".join(text for _, run in kept for text, _, _ in run if text)


def main_texts(html: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in html], dtype=object)


def extract_main_text(pages: DataFrame, html: str | Column = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    A null or empty page has an empty text. Other columns stay, but for earlier
    ones of these two names. Each page is handled alone: no shuffle.
    """
    source = F.col(html) if isinstance(html, str) else html
    return pages.withColumn("text", F.pandas_udf(main_texts, "string")(source)).withColumn("n_chars", F.length("text").cast("long"))
