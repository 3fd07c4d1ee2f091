"""HTML link extraction. A full tokenizer is needed to handle comments, scripts, escapes and unclosed tags."""

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# HTML elements that have no end tag, and those whose content is not rendered as text.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_ELEMENTS = frozenset({"script", "style"})
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_UNTERMINATED_REFERENCE = re.compile(r"&(?=[A-Za-z][A-Za-z0-9]*+(?!;))")


class _AnchorCollector(HTMLParser):
    """Collects each link's href and text nodes. Unclosed elements are closed with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors = []
        self._open_elements = []
        self._open_counts = Counter()
        self._open_texts = []
        self._node_pieces = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.end_text_node()
        if tag in _VOID_ELEMENTS:
            return
        attributes = (
            _parse_attributes(self.get_starttag_text(), attrs) if tag == "a" else {}
        )
        is_link = "href" in attributes
        if is_link:
            self._open_texts.append([])
            self.anchors.append((attributes["href"] or "", self._open_texts[-1]))
        self._open_elements.append((tag, is_link))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.end_text_node()
        while self._open_counts[tag]:
            closed_tag, was_link = self._open_elements.pop()
            self._open_counts[closed_tag] -= 1
            if was_link:
                self._open_texts.pop()
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open_texts and self._open_elements[-1][0] not in _CODE_ELEMENTS:
            self._node_pieces.append(data)

    def end_text_node(self, _markup: str = "") -> None:
        """Flush the buffered text node to every open link. Any markup ends a text node."""
        if self._node_pieces:
            node = "".join(self._node_pieces).strip()
            self._node_pieces.clear()
            for nodes in self._open_texts:
                nodes.append(node)

    handle_comment = handle_decl = handle_pi = unknown_decl = end_text_node

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse an unknown `<![` as a comment up to the next `>`, as browsers do. The base parser fails on it."""
        try:
            end = super().parse_marked_section(i, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(i, report)


class _TagParser(HTMLParser):
    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.attrs = attrs


def _parse_attributes(tag_text: str, attrs: list) -> dict:
    """Parse a tag's attributes. Named references require a semicolon, so `&copy=2&region=3` is preserved."""
    if not _UNTERMINATED_REFERENCE.search(tag_text):
        return dict(attrs)
    parser = _TagParser()
    parser.attrs = attrs
    parser.feed(_UNTERMINATED_REFERENCE.sub("&amp;", tag_text))
    return dict(parser.attrs)


def find_anchors(html: str | None) -> list[dict[str, str]]:
    """Return the `href` and `text` of each link on a page, in document order."""
    collector = _AnchorCollector()
    collector.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html or ""))
    collector.close()
    collector.end_text_node()
    return [{"href": href, "text": "".join(nodes)} for href, nodes in collector.anchors]


def _find_anchors_in_batch(pages: pa.Array) -> pa.Array:
    link_type = pa.struct([("href", pa.string()), ("text", pa.string())])
    return pa.array([find_anchors(page.as_py()) for page in pages], pa.list_(link_type))


def anchors(html: Column | str) -> Column:
    """Extract each page's links as an array of `(href, text)` structs."""
    return F.arrow_udf(
        _find_anchors_in_batch, "array<struct<href:string,text:string>>"
    )(html)


def base_url(url: Column | str) -> Column:
    """Return a URL's scheme and authority, or an empty string if it is null or has no `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*", 0), F.lit(""))


def absolute_url(href: Column, base: Column) -> Column:
    """Prepend `base` unless `href` starts with `http`. This is plain concatenation, not URL resolution."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(base, href))
