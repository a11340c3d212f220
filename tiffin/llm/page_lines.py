"""Strip HTML markup, producing one line per text block and blank lines where the layout changes."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import count, takewhile
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object script select style "
    "svg template textarea title video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_LABELS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share side sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_STATE_LABEL = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HEADER_LABELS = frozenset(("banner", "header", "masthead"))


class Line(NamedTuple):
    """A text block with its content ``length`` and the id of its enclosing layout element (``box``)."""

    text: str = ""
    length: int = 0
    box: int = -1
    is_title: bool = False
    is_declared: bool = False


def strip_markup(html: str) -> list[Line]:
    """Extract a page's text lines, removing markup and elements labelled as boilerplate.

    Link text counts towards ``length`` only in titles and article prose. If the page has content inside an
    ``article`` or ``main`` element, all lines outside those elements are blanked.
    """
    stripper = _MarkupStripper()
    # Append a tag to flush buffered text. Closing the parser instead would emit truncated markup as text.
    stripper.feed(_OVERLONG_REFERENCE.sub("&#xFFFD;", html) + "<br>")
    stripper.end_line()
    if any(line.is_declared and line.length for line in stripper.lines):
        return [line if line.is_declared else Line() for line in stripper.lines]
    return stripper.lines


@dataclass
class _Element:
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    box: int = 0
    layout: tuple = ()
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    is_furniture: bool = False
    is_suspect: bool = False


class _MarkupStripper(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element()]
        self._open = Counter()
        self._boxes = count(1)
        self._parts: list[str] = []
        self._length = self._crossed = 0
        self._place = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("br" if tag == "br" else "p")
        if tag == "a" or tag in ("li", "td", "option") and self._stack[-1].tag == tag:
            self.handle_endtag(tag)
        # A form or a class like "sidebar-layout" may wrap the whole page. A nested h1 shows it is not boilerplate.
        for element in (
            takewhile(lambda element: element.is_suspect, reversed(self._stack))
            if tag == "h1"
            else ()
        ):
            element.is_suspect = False
        if tag not in _VOID_TAGS:
            self._crossed += tag in _LAYOUT_TAGS
            self._open[tag] += 1
            self._stack.append(self._child(self._stack[-1], tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open[tag]:
            top_tag = self._stack[-1].tag
            if top_tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                if tag != "a" and tag not in _BOILERPLATE_TAGS:
                    break
                self.end_line()
            self._stack.pop()
            self._open[top_tag] -= 1
            self._crossed += top_tag in _LAYOUT_TAGS
            if top_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not (element.is_furniture or element.is_suspect):
            self._parts.append(data)
            is_prose = (
                element.block == "h1"
                or element.article
                and element.block not in (*_LAYOUT_TAGS, "li")
            )
            self._length += len(data.strip()) if is_prose or not element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; some versions of the standard parser raise an error."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        """Flush buffered text as a line. No blank lines separate blocks that share a layout or an article."""
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            layout_key = element.article or (
                *element.layout,
                element.block in _LAYOUT_TAGS,
            )
            self.lines += [Line()] * (
                2 * self._crossed if layout_key != self._place else 0
            )
            in_main_content = bool(element.article) or element.in_main
            self.lines.append(
                Line(
                    text,
                    self._length,
                    element.box,
                    element.block == "h1",
                    in_main_content,
                )
            )
            self._place, self._crossed = layout_key, 0
        self._parts, self._length = [], 0

    def _child(self, parent: _Element, tag: str, attributes: dict) -> _Element:
        child = replace(
            parent, tag=tag, block=tag if tag in _BLOCK_TAGS else parent.block
        )
        child.in_link |= tag == "a" and "href" in attributes
        if tag in _LAYOUT_TAGS:
            child.box, child.layout = next(self._boxes), (
                len(self._stack),
                attributes.get("class"),
            )
        if tag == "main" or attributes.get("role") == "main":
            return replace(child, in_main=True, is_furniture=False, is_suspect=False)

        label_text = " ".join(
            attributes.get(name) or ""
            for name in ("class", "id", "role")
            if tag not in ("html", "body")
        )
        matched_labels = _BOILERPLATE_LABELS.intersection(
            map(str.lower, _LABEL_WORD.findall(_STATE_LABEL.sub("", label_text)))
        )
        if parent.article:
            # Keep an article's header, which holds its title. Treat nested articles as reader comments.
            child.is_furniture |= (
                tag == "article" or tag in _BOILERPLATE_TAGS and tag != "header"
            )
            matched_labels -= {"header"}
        else:
            child.is_furniture |= (
                bool(matched_labels & _HEADER_LABELS)
                or tag in _BOILERPLATE_TAGS
                and tag != "form"
            )
            child.article = child.box if tag == "article" else 0
        child.is_furniture |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        child.is_suspect |= bool(matched_labels) or tag == "form"
        return child
