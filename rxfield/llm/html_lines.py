"""Convert HTML to lines of text, with blank lines at layout boundaries."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

# HTML tags, grouped by their role in a page.
_LAYOUT_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = frozenset("dd dt li td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS.union("blockquote figcaption p pre".split())
_PROSE_TAGS = _PARAGRAPH_TAGS.union("dd dt li".split())
_BLOCK_TAGS = _LAYOUT_TAGS.union(
    _BOILERPLATE_TAGS,
    _IMPLIED_END_TAGS,
    """address blockquote br caption details dl fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr
    ol p pre summary table ul""".split(),
)
# Keywords in a class, id or role that identify boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# A class with one of these prefixes describes the element's context, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Line:
    """The text of one block. ``weight`` is its length, or 0 if it does not suggest main content."""

    text: str = ""
    weight: int = 0
    is_marked: bool = False
    is_headline: bool = False


@dataclass
class _Element:
    tag: str
    is_furniture: bool
    is_unseen: bool
    start: int
    stop: int = 0


@dataclass
class _Block:
    text: str
    tag: str
    is_links: bool
    is_headline: bool


def extract_lines(page: str, gap: int) -> list[Line]:
    """Extract a page's text blocks, decoding character references and collapsing whitespace.

    ``gap`` blank lines surround each multi-block container, unless text continues across its
    boundary. Boilerplate and link lists become blank lines, and link-heavy paragraphs get zero
    weight. Inside content marked by ``article`` or ``main``, links count as text, and containers
    and boilerplate add no blank lines. Text outside that content keeps its weight.
    """
    blocks, elements = _BlockParser().strip(page)
    is_boilerplate = _coverage_mask(len(blocks), _find_boilerplate(blocks, elements))
    in_article, in_main = (
        _inside_tag_mask(tag, elements, is_boilerplate) for tag in ("article", "main")
    )
    is_marked = in_article if any(in_article) else in_main
    articles = [
        e for e in elements if e.tag == "article" and not is_boilerplate[e.start]
    ]
    article_starts = {article.start for article in articles}

    block_lines = []
    for i, block in enumerate(blocks):
        is_title = block.is_headline and (in_article[i] or in_main[i])
        if is_boilerplate[i] and not is_title:
            block_lines.append(Line())
        elif block.is_links and not is_marked[i]:
            block_lines.append(Line(block.text if block.tag in _PARAGRAPH_TAGS else ""))
        else:
            block_lines.append(Line(block.text, len(block.text), is_marked[i]))
    if (headline_index := _find_headline(blocks, block_lines)) >= 0:
        block_lines[headline_index].is_headline = True

    lines = []
    breaks = _find_section_breaks(blocks, elements, block_lines, headline_index)
    for i, line in enumerate(block_lines):
        is_content_boundary = i > 0 and is_marked[i - 1] != is_marked[i]
        if is_content_boundary or i in (article_starts if is_marked[i] else breaks):
            lines += [Line()] * gap
        if line.text or not is_marked[i]:
            lines.append(line)
    return lines


def _find_headline(blocks: list[_Block], lines: list[Line]) -> int:
    """Return the index of an ``h1``, else of the top heading up to the longest line, else -1."""
    longest_index = max(range(len(lines)), key=lambda i: lines[i].weight, default=0)
    headings = []
    for i, (block, line) in enumerate(zip(blocks, lines)):
        precedes_body = (
            i <= longest_index and line.is_marked == lines[longest_index].is_marked
        )
        if line.weight and (
            block.is_headline or (precedes_body and block.tag in _HEADING_TAGS)
        ):
            rank = "h1" if block.is_headline else block.tag
            headings.append((rank, not precedes_body, abs(longest_index - i), i))
    return min(headings)[-1] if headings else -1


def _find_section_breaks(
    blocks: list[_Block],
    elements: list[_Element],
    lines: list[Line],
    headline_index: int,
) -> set[int]:
    """Return container boundaries, except those after a heading or between two prose blocks.

    A container with the headline and most of the text is the main content and keeps both.
    """
    cumulative = [0, *accumulate(line.weight for line in lines)]

    def is_continuation(i: int) -> bool:
        if not (0 < i < len(lines) and lines[i - 1].weight and lines[i].weight):
            return False
        prev_tag = blocks[i - 1].tag
        next_tag = blocks[i].tag
        return prev_tag in _HEADING_TAGS or {prev_tag, next_tag} <= _PROSE_TAGS

    def is_main_content(element: _Element) -> bool:
        has_most_text = (
            cumulative[element.stop] - cumulative[element.start] > cumulative[-1] / 2
        )
        return has_most_text and element.start <= headline_index < element.stop

    containers = [e for e in elements if e.tag in _LAYOUT_TAGS and e.stop - e.start > 1]
    boundaries = ((e, i) for e in containers for i in (e.start, e.stop))
    return {i for e, i in boundaries if is_main_content(e) or not is_continuation(i)}


def _find_boilerplate(blocks: list[_Block], elements: list[_Element]) -> list[_Element]:
    """Return boilerplate elements, except page wrappers with the headline and most of the text."""
    headline_index = next(
        (i for i, block in enumerate(blocks) if block.is_headline), -1
    )
    cumulative = [0]
    for block in blocks:
        cumulative.append(
            cumulative[-1]
            + len(block.text) * (not block.is_links and not block.is_headline)
        )

    def wraps_page(element: _Element) -> bool:
        has_most_text = (
            cumulative[element.stop] - cumulative[element.start] > cumulative[-1] / 2
        )
        return has_most_text and element.start <= headline_index < element.stop

    return [
        element
        for element in elements
        if element.is_furniture and not wraps_page(element)
    ]


def _inside_tag_mask(
    tag: str, elements: list[_Element], is_boilerplate: list[bool]
) -> list[bool]:
    """Return a mask of the blocks inside any ``tag`` element that has non-boilerplate text."""
    matching = [
        e
        for e in elements
        if e.tag == tag and not all(is_boilerplate[e.start : e.stop])
    ]
    return _coverage_mask(len(is_boilerplate), matching)


def _coverage_mask(n_blocks: int, elements: list[_Element]) -> list[bool]:
    mask, max_stop = [False] * n_blocks, 0
    for element in sorted(elements, key=lambda element: element.start):
        start = max(element.start, max_stop)
        max_stop = max(element.stop, max_stop)
        mask[start:max_stop] = [True] * (max_stop - start)
    return mask


class _BlockParser:
    """Single-pass HTML parser that records text blocks and the block range of each element."""

    def __init__(self) -> None:
        self._blocks: list[_Block] = []
        self._closed: list[_Element] = []
        self._open: list[_Element] = []
        self._block_tags = [""]
        self._depths: Counter[str] = Counter()
        self._unseen = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def strip(self, page: str) -> tuple[list[_Block], list[_Element]]:
        offset = 0
        for match in _MARKUP.finditer(page):
            self._add_text(page[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(page[offset:])
        self._end_block()
        while self._open:
            self._close_innermost()
        return self._blocks, self._closed

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._unseen:
            self._parts.append(html.unescape(raw_text))
            if self._depths["a"]:
                self._link_chars += len(self._parts[-1].strip())

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._end("p")
            if tag in _IMPLIED_END_TAGS and self._open and self._open[-1].tag == tag:
                self._close_innermost()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_flagged = tag not in ("html", "body", "main") and _has_boilerplate_name(
            attrs
        )
        skip_text = (
            tag in _NON_TEXT_TAGS
            or _is_hidden(attrs)
            or (is_flagged and tag not in _BLOCK_TAGS)
        )
        is_boilerplate = is_flagged or tag in _BOILERPLATE_TAGS
        self._open.append(_Element(tag, is_boilerplate, skip_text, len(self._blocks)))
        self._depths[tag] += 1
        self._unseen += skip_text
        self._block_tags.append(tag if tag in _BLOCK_TAGS else self._block_tags[-1])

    def _end(self, tag: str) -> None:
        """Close an element and its unclosed descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            if (
                tag not in _BLOCK_TAGS
                and tag not in _NON_TEXT_TAGS
                and self._open[-1].tag in _BLOCK_TAGS
            ):
                return
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._block_tags.pop()
        self._depths[element.tag] -= 1
        self._unseen -= element.is_unseen
        element.stop = len(self._blocks)
        if element.stop > element.start:
            self._closed.append(element)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_link_heavy = self._link_chars > len(text) / 2
            is_headline = self._depths["h1"] > 0
            self._blocks.append(
                _Block(text, self._block_tags[-1], is_link_heavy, is_headline)
            )
        self._parts, self._link_chars = [], 0


def _has_boilerplate_name(attrs: dict[str, str]) -> bool:
    for key in attrs.keys() & {"class", "id", "role"}:
        for name in attrs[key].split():
            parts = [part.lower() for part in _NAME_PART.findall(name)]
            if _BOILERPLATE_NAMES.intersection(parts) and parts[0] not in _QUALIFIERS:
                return True
    return False


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_NOT_DISPLAYED.search(attrs.get("style", "")))
    )
