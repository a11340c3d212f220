"""Text extraction from HTML and XML, the two formats that Spark's built-ins cannot parse leniently.

These helpers only select elements. Interpreting the extracted text is left to DataFrame expressions.
"""

import re
import sys
from collections.abc import Mapping
from html.parser import HTMLParser
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tiffin.functions.columns import ColumnOrName

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def select_html(html: ColumnOrName, selectors: Mapping[str, str]) -> Column:
    """Parse each page once and return a struct with one array of matches per selector, in document order.

    Selectors are CSS descendant selectors with steps of the form ``tag#id.class``. Each match has its ``text``
    (including nested text), its ``src`` attribute, and ``headers``, the text of its ``th`` descendants.
    """
    match_type = pa.struct(
        {"text": pa.string(), "src": pa.string(), "headers": pa.list_(pa.string())}
    )
    page_type = pa.struct({name: pa.list_(match_type) for name in selectors})
    parsed_selectors = {
        name: [re.split(r"(?=[#.])", step) for step in css.split()]
        for name, css in selectors.items()
    }

    def find_matches(page: str | None) -> dict:
        root = _HtmlTreeBuilder(page or "").root
        return {
            name: [
                _element_to_dict(element)
                for element in _select_descendants(root, steps)
            ]
            for name, steps in parsed_selectors.items()
        }

    @arrow_udf(from_arrow_type(page_type))
    def select_udf(pages: pa.Array) -> pa.Array:
        return pa.array([find_matches(page.as_py()) for page in pages], page_type)

    return select_udf(html)


def select_xml(xml: ColumnOrName, outer_tag: str, inner_tag: str) -> Column:
    """Extract the text of ``inner_tag`` elements nested in ``outer_tag`` elements, in any namespace.

    Returns ``struct<texts, error>``. For a malformed document, ``texts`` is null and ``error`` is the parser's message.
    """
    result_type = pa.struct({"texts": pa.list_(pa.string()), "error": pa.string()})

    def find_matches(document: str | None) -> dict:
        root = ElementTree.Element("document")
        try:
            root.append(ElementTree.fromstring(document or ""))
        except ElementTree.ParseError as error:
            return {"error": str(error)}
        return {
            "texts": [
                _get_text(element)
                for element in dict.fromkeys(
                    root.iterfind(f".//{{*}}{outer_tag}//{{*}}{inner_tag}")
                )
            ]
        }

    @arrow_udf(from_arrow_type(result_type))
    def select_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [find_matches(document.as_py()) for document in documents], result_type
        )

    return select_udf(xml)


class _HtmlTreeBuilder(HTMLParser):
    """Lenient HTML tree builder: an end tag also closes any unclosed descendants, and unmatched end tags are ignored."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.root = ElementTree.Element("document")
        self._open = [self.root]
        # Browsers treat marked sections as comments, but they can make the standard library parser raise.
        self.feed(html.replace("<![", "<!_["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = ElementTree.SubElement(
            self._open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in _VOID_TAGS:
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in ("script", "style"):
            ElementTree.SubElement(self._open[-1], "#text").text = data


def _select_descendants(
    root: ElementTree.Element, steps: list[list[str]]
) -> list[ElementTree.Element]:
    matches = [root]
    for tag, *qualifiers in steps:
        descendants = dict.fromkeys(
            child
            for parent in matches
            for child in parent.iter(tag)
            if child is not parent
        )
        matches = [
            element
            for element in descendants
            if _matches_id_and_classes(element, qualifiers)
        ]
    return matches


def _matches_id_and_classes(
    element: ElementTree.Element, qualifiers: list[str]
) -> bool:
    return all(
        (
            element.get("id") == qualifier[1:]
            if qualifier[0] == "#"
            else qualifier[1:] in element.get("class", "").split()
        )
        for qualifier in qualifiers
    )


def _get_text(element: ElementTree.Element) -> str:
    return "".join(element.itertext())


def _element_to_dict(element: ElementTree.Element) -> dict:
    return {
        "text": _get_text(element),
        "src": element.get("src"),
        "headers": [_get_text(th) for th in element.iter("th")],
    }
