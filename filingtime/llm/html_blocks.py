"""Parse an HTML page into a tree of hashed block elements and extract its main text."""

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_BREAK = re.compile(r"[-_]|(?<=[a-z])(?=[A-Z]|\d++$)")
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_HEADER_WORDS = {"header", "masthead", "topbar"}
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sidebar social sponsor sponsored subscribe""".split()
)
# Avoid false positives: "with-sidebar" only describes the layout, and "entry-header" is part of the content.
_LAYOUT_WORDS = {"has", "no", "with", "without"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Minimum length for a block to count as prose rather than a label or byline.
_PROSE_CHARACTERS = 200

_PLAIN, _ARTICLE, _MAIN, _FRAME, _LIKELY_FRAME = range(5)


class _Element:
    __slots__ = "tag role parent article in_main holds_headline holds_prose parts hash dropped".split()

    def __init__(self, tag: str, role: int, parent: "_Element | None"):
        self.tag = tag
        self.role = role
        self.parent = parent
        self.article = parent and parent.article or (self if role == _ARTICLE else None)
        self.in_main = role == _MAIN or bool(parent and parent.in_main)
        self.holds_headline = tag == "h1" or role == _MAIN
        self.holds_prose = False
        self.parts: list[str] = []
        self.hash: int | None = None
        self.dropped = False


class Page:
    """A parsed HTML page. Tolerates missing or unmatched end tags and any nesting depth.

    An element's hash covers its tag, text and child hashes, but not its attributes. The lowest
    bit is 1 within an element marked up as an article, and 0 elsewhere.
    """

    def __init__(self, html: str):
        self._root = self._open = _Element("", _PLAIN, None)
        self._open_tags: Counter[str] = Counter()
        self._elements: list[_Element] = []
        self._blocks: list[tuple[_Element, str, bool]] = []
        self._text: list[str] = []
        self._in_link, self._link_characters = False, 0
        self._muting_tag, self._muting_depth, self._muted_in = "", 0, self._open

        tokens = _MARKUP.split(html)
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag:
                self._pass_tag(tag.lower(), closing, attributes)
            if text and not self._muting_depth:
                self._add_text(text)
        self._end_text()
        while self._open.parent:
            self._close()

    def subtrees(self) -> list[int]:
        """Return the sorted, distinct hashes of all elements that contain text."""
        return sorted({element.hash for element in self._elements} - {None})

    def main_text(self, template_hashes: Collection[int] = ()) -> str:
        """Return the text blocks joined by blank lines, excluding boilerplate and ``template_hashes`` subtrees.

        If article elements remain, return the full text of those with a headline, or else of all non-teasers.
        Otherwise, drop link-heavy blocks and, if a main element has text, the blocks outside it. Then
        narrow to the smallest subtree, if any, that contains the headline and most of the text.
        """
        for element in self._elements:
            is_boilerplate = (
                element.role == _FRAME
                or element.role == _LIKELY_FRAME
                and not self._wraps_content(element)
            )
            element.dropped = (
                element.parent.dropped
                or element.hash in template_hashes
                or is_boilerplate
            )
        blocks = [block for block in self._blocks if not block[0].dropped]
        articles = {
            element
            for element in self._elements
            if element.article is element and not element.dropped
        }
        if main_articles := {
            article for article in articles if article.holds_headline
        } or articles - _find_teasers(blocks):
            return "\n\n".join(
                text for element, text, _ in blocks if element.article in main_articles
            )
        blocks = [block for block in blocks if not block[0].article]
        blocks = [block for block in blocks if block[0].in_main] or blocks
        prose = [
            (element, text)
            for element, text, is_link_heavy in blocks
            if element.tag == "h1" or not is_link_heavy
        ]
        subtree = self._around_headline(prose)
        return "\n\n".join(
            text for element, text in prose if not subtree or element in subtree
        )

    def _wraps_content(self, element: _Element) -> bool:
        """Return whether the element contains the headline or, if there is none, is a non-article form with prose."""
        if self._root.holds_headline:
            return element.holds_headline
        return element.tag == "form" and element.holds_prose and not element.article

    def _around_headline(self, blocks: list[tuple[_Element, str]]) -> set[_Element]:
        """Return the innermost subtree with a headline, multiple blocks and over half the text, or an empty set."""
        char_counts = Counter()
        block_counts = Counter(element for element, _ in blocks)
        for element, text in blocks:
            char_counts[element] += len(text)
        half_total = char_counts.total() / 2
        subtree = set()
        for element in reversed(self._elements):
            if (
                element.holds_headline
                and block_counts[element] > 1
                and char_counts[element] > half_total
            ):
                subtree.add(element)
                break
            char_counts[element.parent] += char_counts[element]
            block_counts[element.parent] += block_counts[element]
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._text.append(text)
        if self._in_link:
            self._link_characters += len(text.strip())

    def _end_text(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self._blocks.append(
                    (self._open, text, 2 * self._link_characters > len(text))
                )
                self._open.parts.append(text)
                self._open.holds_prose |= len(text) >= _PROSE_CHARACTERS
            self._text, self._link_characters = [], 0

    def _pass_tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._pass_inline(tag, closing, attributes)
        elif closing:
            self._end_block(tag)
        else:
            self._start_block(tag, attributes)

    def _pass_inline(self, tag: str, closing: str, attributes: str) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        if tag in _VOID_TAGS or attributes.endswith("/"):
            return
        if self._muting_depth:
            if tag == self._muting_tag:
                self._muting_depth += -1 if closing else 1
        elif (
            not closing and (role := _classify_element(tag, attributes, True)) >= _FRAME
        ):
            # Inside <pre>, a class like "comment" is syntax highlighting, not boilerplate.
            if role == _FRAME or not self._open_tags["pre"]:
                self._muting_tag, self._muting_depth, self._muted_in = (
                    tag,
                    1,
                    self._open,
                )

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        while (
            (open_tag := self._open.tag) == "p"
            or open_tag in _HEADINGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        if tag not in _VOID_TAGS:
            article = self._open.article
            role = _classify_element(
                tag, attributes, bool(article) or self._open.in_main
            )
            # A nested article after the outer article's prose is likely a user comment or a related story.
            if (
                tag == "article"
                and role == _ARTICLE
                and article
                and article.holds_prose
            ):
                role = _LIKELY_FRAME
            self._open = _Element(tag, role, self._open)
            self._open_tags[tag] += 1
            self._elements.append(self._open)

    def _end_block(self, tag: str) -> None:
        self._end_text()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element, self._open = self._open, self._open.parent
        self._open_tags[element.tag] -= 1
        self._open.holds_headline |= element.holds_headline and element.role != _FRAME
        self._open.holds_prose |= element.holds_prose and element.role < _FRAME
        if element is self._muted_in:
            self._muting_depth = 0
        if element.parts:
            digest = xxh3_64_intdigest(
                "\0".join([element.tag, *element.parts]).encode()
            )
            element.hash = digest >> 2 << 1 | bool(element.article)
            self._open.parts.append(str(digest))
        return element.tag


def _find_teasers(blocks: list[tuple[_Element, str, bool]]) -> set[_Element]:
    """Return the articles that start with a link-heavy block and contain less than half of the text."""
    char_counts, begins_with_link = Counter(), {}
    for element, text, is_link_heavy in blocks:
        char_counts[element.article] += len(text)
        begins_with_link.setdefault(element.article, is_link_heavy)
    half_total = char_counts.total() / 2
    return {
        article
        for article, size in char_counts.items()
        if article and begins_with_link[article] and size < half_total
    }


def _classify_element(tag: str, attributes: str, in_content: bool) -> int:
    """Classify an element by its tag and attributes. Headers inside the content do not count as boilerplate."""
    attr_values = (
        {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
        if attributes
        else {}
    )
    words = {tag}
    role = attr_values.get("role", "").lower()
    for name in f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split():
        if _LAYOUT_WORDS.isdisjoint(
            parts := _NAME_BREAK.sub(" ", name).lower().split()
        ):
            words.update(parts)
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).lower().replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return _FRAME
    if tag == "main" or role == "main":
        return _MAIN
    if (
        tag == "article"
        and "comment" not in words
        or attr_values.get("itemprop", "").lower() == "articlebody"
    ):
        return _ARTICLE
    if not in_content and words & _HEADER_WORDS and not words & _ARTICLE_WORDS:
        return _FRAME
    return _LIKELY_FRAME if tag == "form" or words & _BOILERPLATE_WORDS else _PLAIN
