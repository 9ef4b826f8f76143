"""Reading stored HTML pages inside a page pass.

Spark has no HTML reader of its own, and ``xpath`` fails on the unclosed tags
real pages carry, so each page is parsed once, on an executor, with the
standard library's ``html.parser``. The functions here only pick raw strings
out of the page; typing, defaults and cleaning happen afterwards in Spark
expressions, where they stay inside whole-stage code generation.

Selectors follow CSS meaning: ``div.a.b`` is a ``div`` whose class list holds
both ``a`` and ``b``; "first" is first in document order. Closing tags that
close nothing are ignored, void elements never take children, and script
bodies are plain text, so a ``</p>`` inside a script changes nothing.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Characters stripped from the ends of extracted text: spaces, tabs and newlines.
EDGE_SPACE = " \t\n\r\f\v"


class Node:
    """One element: tag, attributes and ordered children (nodes or text).

    It does not refer to its parent, so a tree is freed as soon as its page is read.
    """

    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict, classes: frozenset | None = None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = frozenset((attrs.get("class") or "").split()) if classes is None else classes

    def elements(self):
        """Descendant elements in document order."""
        stack = self.children[::-1]
        while stack:
            child = stack.pop()
            if child.__class__ is Node:
                yield child
                stack += child.children[::-1]

    def matches(self, tag: str | None, classes: tuple, attrs: dict | None) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if classes and not self.classes.issuperset(classes):
            return False
        if attrs:
            for key, value in attrs.items():
                if self.attrs.get(key) != value:
                    return False
        return True

    def find_all(self, tag: str | None = None, classes: tuple = (), attrs: dict | None = None) -> list:
        return list(self._found(tag, classes, attrs))

    def find(self, tag: str | None = None, classes: tuple = (), attrs: dict | None = None):
        return next(self._found(tag, classes, attrs), None)

    def _found(self, tag: str | None, classes: tuple, attrs: dict | None):
        stack = self.children[::-1]
        while stack:
            child = stack.pop()
            if child.__class__ is Node:
                if (tag is None or child.tag == tag) and child.matches(tag, classes, attrs):
                    yield child
                if child.children:
                    stack += child.children[::-1]

    def text(self) -> str:
        """All text under the element, in document order."""
        out: list[str] = []
        stack = self.children[::-1]
        while stack:
            child = stack.pop()
            if child.__class__ is Node:
                stack += child.children[::-1]
            else:
                out.append(child)
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.open = [self.root]

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    def _element(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.open[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


_MARKUP = re.compile(r"(<[^<>]*>)")
_PLAIN_TAG = re.compile(r"""<(?:/[a-zA-Z][a-zA-Z0-9]*|[a-zA-Z][a-zA-Z0-9]*(?:\s+[a-zA-Z][\w:.-]*(?:="[^"]*")?)*\s*/?)>""", re.ASCII)
_DOCTYPE = re.compile(r"<!doctype [^<>\[\]]*>", re.IGNORECASE)
_RAW_TEXT = frozenset(("script", "style"))
# Elements whose content the parser may take as text, depending on its version; titles are plain if they hold no tags.
_TEXT_ONLY = frozenset("textarea iframe noembed noframes noscript plaintext xmp".split())


@lru_cache(maxsize=4096)
def _plain_tag(markup: str) -> tuple | None:
    """Name, attributes, classes and whether it stays open, for a start tag; name and None for an end tag.

    None for markup whose reading depends on what surrounds it.
    """
    if not _PLAIN_TAG.fullmatch(markup):
        return None
    if markup[1] == "/":
        return markup[2:-1].lower(), None, None, False
    builder = _TreeBuilder()
    builder.feed(markup)
    (node,) = builder.root.children
    return node.tag, node.attrs, node.classes, len(builder.open) > 1


def _plain_tree(html: str) -> Node | None:
    """The tree of a page of plain tags and text, equal to the parser's; None for any other page.

    Tags come again and again, so each is read once and remembered.
    """
    root = Node("#document", {})
    open_ = [root]
    parts = iter(_MARKUP.split(html))
    for text in parts:
        if text:
            if "<" in text:
                return None
            open_[-1].children.append(unescape(text) if "&" in text else text)
        markup = next(parts, None)
        if markup is None:
            break
        # long tags, such as those that hold an image, are not worth remembering
        found = _plain_tag(markup) if len(markup) < 500 else _plain_tag.__wrapped__(markup)
        if found is None:
            if _DOCTYPE.fullmatch(markup):
                continue
            return None
        tag, attrs, classes, stays_open = found
        if attrs is None:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    del open_[i:]
                    break
            continue
        if tag in _TEXT_ONLY:
            return None
        node = Node(tag, attrs, classes)
        open_[-1].children.append(node)
        if tag == "title" and stays_open:
            title, end = next(parts), next(parts, "")
            if "<" in title or end.lower() != "</title>":
                return None
            if title:
                node.children.append(unescape(title))
        elif tag in _RAW_TEXT:
            if not stays_open:
                return None
            end, raw = f"</{tag}", []
            for part in parts:
                if part.lower().startswith(end):
                    break
                raw.append(part)
            else:
                return None
            body = "".join(raw)
            if part.lower() != f"{end}>" or end in body.lower() or "<!--" in body:
                return None
            if body:
                node.children.append(body)
        elif stays_open:
            open_.append(node)
    return root


def parse(html: str | None) -> Node:
    """Parse a page into a tree; a missing or broken page gives an empty or partial tree."""
    if html and (plain := _plain_tree(html)) is not None:
        return plain
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:
            pass
    return builder.root


def _strip(value: str | None) -> str | None:
    return None if value is None else value.strip(EDGE_SPACE)


def _first_text(scope: Node | None, tag: str | None, classes: tuple = ()) -> str | None:
    if scope is None:
        return None
    node = scope.find(tag, classes)
    return None if node is None else node.text()


# ---------------------------------------------------------------- identity


def identity(doc: Node) -> dict:
    """Heading and platform texts, each None when absent (``div.product_title h1``, ``span.platform``)."""
    heading = None
    for title in doc.find_all("div", ("product_title",)):
        h1 = title.find("h1")
        if h1 is not None:
            heading = h1.text()
            break
    platform = _first_text(doc, "span", ("platform",))
    return {"heading": _strip(heading), "platform_text": _strip(platform)}


# ---------------------------------------------------------------- pager


def pager_last(doc: Node) -> dict:
    """Text of the last ``a.page_num`` inside the first ``li.page.last_page``."""
    last = doc.find("li", ("page", "last_page"))
    if last is None:
        return {"pager_text": None}
    nums = last.find_all("a", ("page_num",))
    return {"pager_text": nums[-1].text() if nums else None}


# ---------------------------------------------------------------- listing pages


def listing_links(doc: Node) -> dict:
    """``href`` of every ``a.title`` in document order; links without ``href`` are skipped."""
    links = []
    for a in doc.find_all("a", ("title",)):
        href = a.attrs.get("href")
        if href is not None:
            links.append(href)
    return {"links": links}


# ---------------------------------------------------------------- game pages


def game_markup(doc: Node) -> dict:
    """Raw developer, critic count, user score and user count strings of a game page."""
    developer = None
    dev = doc.find(None, ("developer",))
    if dev is not None:
        link = dev.find("a")
        developer = "" if link is None else link.text()
    count_text = None
    count = doc.find("span", ("count",))
    if count is not None:
        link = count.find("a")
        if link is not None:
            count_text = link.text()
    user_text = _first_text(doc, "div", ("user",))
    summary_text = None
    summaries = doc.find_all("div", ("summary",))
    if len(summaries) >= 2:
        link = summaries[1].find("a")
        if link is not None:
            summary_text = link.text()
    return {
        "developer_text": developer,
        "critic_count_text": count_text,
        "user_score_text": user_text,
        "user_count_text": summary_text,
    }


# ---------------------------------------------------------------- review pages


def critic_blocks(doc: Node) -> dict:
    """Critic review blocks in order, stopping at the first block without ``div.source``."""
    rows = []
    for position, block in enumerate(doc.find_all("div", ("review_content",))):
        source = block.find("div", ("source",))
        if source is None:
            break
        link = source.find("a")
        rows.append(
            {
                "position": position,
                "critic": _strip(source.text()),
                "review_source": None if link is None else link.attrs.get("href"),
                "score_text": _strip(_first_text(block, "div", ("metascore_w",))),
                "review": _strip(_first_text(block, "div", ("review_body",))),
                "date_text": _strip(_first_text(block, "div", ("date",))),
            }
        )
    return {"blocks": rows}


def _user_review_text(block: Node) -> str:
    expanded = block.find("span", ("blurb", "blurb_expanded"))
    if expanded is not None:
        return _strip(expanded.text())
    body = block.find("div", ("review_body",))
    if body is not None:
        span = body.find("span")
        if span is not None:
            return _strip(span.text())
    return ""


def user_blocks(doc: Node) -> dict:
    """User review blocks in order, stopping at the first block without ``div.name``."""
    rows = []
    for position, block in enumerate(doc.find_all("div", ("review_content",))):
        name = block.find("div", ("name",))
        if name is None:
            break
        who = name.find("span")
        if who is None:
            who = name.find("a")
        rows.append(
            {
                "position": position,
                "user": None if who is None else _strip(who.text()),
                "date_text": _strip(_first_text(block, "div", ("date",))),
                "score_text": _strip(_first_text(block, "div", ("review_grade",))),
                "review": _user_review_text(block),
            }
        )
    return {"blocks": rows}


# ---------------------------------------------------------------- sales site


def genre_options(doc: Node) -> dict:
    """Non-empty ``value`` of each option inside ``select[name=genre]``, in order."""
    values = []
    for select in doc.find_all("select", attrs={"name": "genre"}):
        for option in select.find_all("option"):
            value = option.attrs.get("value")
            if value:
                values.append(value)
    return {"genres": values}


# Text removed from sales-table titles, where the site appends a review link.
REVIEW_LINK_SUFFIX = " Read the review"
SALES_FIRST_DATA_ROW = 3  # two empty rows and a header come first
SALES_CELLS = 14


def sales_rows(doc: Node) -> dict:
    """Cells of the first table in ``div#generalBody``, from the fourth row on.

    Each row gives 14 raw strings (cell texts, the console taken from the
    image ``alt`` in the fourth cell); missing cells are None.
    """
    body = doc.find("div", attrs={"id": "generalBody"})
    if body is None:
        return {"has_table": False, "rows": []}
    table = body.find("table")
    if table is None:
        return {"has_table": False, "rows": []}
    out = []
    for tr in table.find_all("tr")[SALES_FIRST_DATA_ROW:]:
        cells = tr.find_all("td")
        values: list[str | None] = []
        for i in range(SALES_CELLS):
            if i >= len(cells):
                values.append(None)
            elif i == 3:
                img = cells[i].find("img")
                values.append(None if img is None else img.attrs.get("alt"))
            else:
                values.append(cells[i].text())
        out.append(values)
    return {"has_table": True, "rows": out}


EXTRACTORS = {
    "identity": identity,
    "pager": pager_last,
    "listing": listing_links,
    "game": game_markup,
    "critic": critic_blocks,
    "user": user_blocks,
    "genres": genre_options,
    "sales": sales_rows,
}


def read_page(html: str | None, parts: tuple) -> dict:
    """Parse one page once and run the named extractors over it."""
    doc = parse(html)
    out: dict = {}
    for part in parts:
        out.update(EXTRACTORS[part](doc))
    return out
