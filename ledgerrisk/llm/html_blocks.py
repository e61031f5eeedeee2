"""Parse a web page into text blocks with shallow features for boilerplate classification.

The core features are the word count and link density of a block and of its two neighbours (Kohlschütter,
Fankhauser and Nejdl, WSDM 2010). These cannot distinguish a one-word paragraph from an advert, so structural
features of the enclosing tags are included too. This module does not classify blocks: all visible text is returned.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


class _ElementContext(NamedTuple):
    """An element's position in the DOM. A *box* is a container (non-prose) element, such as a ``div``.

    The path from the nearest headline ascends ``boxes_up`` containers (-1 if there is no headline), then descends
    ``boxes_down``. ``names`` holds the classes and ids on the downward path, and ``captions`` the short headings that
    open those containers. Containers enclosing a headline contribute neither, since page wrappers use arbitrary markup.
    """

    boxes_up: int = -1
    boxes_down: int = 0
    in_article: bool = False
    in_side_element: bool = False
    names: tuple[str, ...] = ()
    captions: tuple[str, ...] = ()


NEIGHBOR_FEATURES = (
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)
FEATURES = (
    "words",
    "link_density",
    *NEIGHBOR_FEATURES,
    "is_heading",
    "is_prose",
    "before_headline",
    "is_set_aside",
    "is_alone_in_box",
    "boxes_up",
    "boxes_down",
    "in_article",
)
CATEGORICAL_FEATURES = ("names", "captions")

# HTML tag categories. Any other element is a container, which starts and ends a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr "
    "picture q ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_CELL_TAGS = frozenset({"td", "th"})
_NON_CONTAINER_TAGS = _PROSE_TAGS | frozenset("table tbody tfoot thead tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}

_CAPTION_WORDS = 3
_MAX_CATEGORICAL_VALUES = 16
_LETTERS = re.compile(r"[^\W\d]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class _Element:
    """An HTML element spanning block indices ``first`` (inclusive) to ``last`` (exclusive)."""

    tag: str
    parent: "_Element | None"
    names: tuple[str, ...] = ()
    is_hidden: bool = False
    first: int = 0
    last: int = 0
    caption: tuple[str, ...] = ()
    boxes_above_headline: int | None = None
    setting: _ElementContext = _ElementContext()
    box: "_Element | None" = None


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


class _BlockParser(HTMLParser):
    """Collects blocks and elements in document order, in linear time regardless of nesting depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = _Element("", None)
        self.elements = [self.current]
        self.blocks = []
        self.title_words = []
        self._open = Counter()
        self._texts = []
        self._linked = []
        self._link_owner = None

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        if tag == "a" and "href" in attributes:
            self._link_owner = self.current
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self._end_block()
            while tag != "br" and (
                self.current.tag == "p"
                or self.current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in _INLINE_TAGS and not is_hidden)
        ):
            return
        names = tuple(
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            .lower()
            .split()
        )
        self.current = _Element(
            tag,
            self.current,
            names,
            is_hidden or self.current.is_hidden,
            len(self.blocks),
        )
        self.elements.append(self.current)
        self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._link_owner = None
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self._end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._leave()

    def handle_data(self, data):
        if self.current.tag == "title" and not self.current.parent.is_hidden:
            self.title_words += data.split()
        elif not self.current.is_hidden:
            self._texts.append(data)
            if self._link_owner:
                self._linked.append(data)

    def parse_marked_section(self, i, report=1):
        # Treat marked sections as comments, as browsers do; the standard parser may raise on them.
        return self.parse_bogus_comment(i)

    def close(self):
        super().close()
        while self.current.is_hidden:
            self._leave()
        self._end_block()
        while self.current:
            self._leave()

    def _leave(self):
        self._open[self.current.tag] -= 1
        if self._link_owner is self.current:
            self._link_owner = None
        self.current.last, self.current = len(self.blocks), self.current.parent

    def _end_block(self):
        if self.current.is_hidden:
            return
        if words := "".join(self._texts).split():
            text = " ".join(words)
            link_chars = len("".join("".join(self._linked).split()))
            is_caption = (
                self.current.tag in _HEADING_TAGS and len(words) <= _CAPTION_WORDS
            )
            if is_caption and self.current.parent.first == len(self.blocks):
                self.current.parent.caption = (
                    " ".join(_LETTERS.findall(text.lower())),
                )
            self.blocks.append(
                _Block(
                    text,
                    len(words),
                    link_chars / (len(text) - len(words) + 1),
                    self.current,
                )
            )
        self._texts, self._linked = [], []


def parse_page_blocks(html: str) -> list[tuple]:
    """Return the text, ``FEATURES`` and ``CATEGORICAL_FEATURES`` of each visible block, in document order.

    ``is_set_aside`` flags blocks inside a boilerplate element such as ``nav``, or outside the page's ``article``
    elements. Articles are ignored if the headline is outside them, since comments and teasers also use that tag.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    headline_indices = _find_headlines(parser.blocks, " ".join(parser.title_words))
    _assign_element_context(
        parser.elements, [blocks[index].element for index in headline_indices]
    )
    contexts = [block.element.setting for block in blocks]
    reference_contexts = [
        contexts[index]
        for index in headline_indices
        if not contexts[index].in_side_element
    ] or contexts
    has_article = any(
        context.in_article and not context.in_side_element
        for context in reference_contexts
    )
    shallow_features = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]

    def build_features(index: int, element: _Element) -> tuple:
        *context_features, in_side_element, names, captions = element.setting
        structural_features = (
            element.tag in _HEADING_TAGS,
            element.tag in _PROSE_TAGS,
            bool(headline_indices) and index < headline_indices[0],
            in_side_element or (has_article and not element.setting.in_article),
            element.box.last - element.box.first == 1,
            *context_features,
        )
        return (
            *shallow_features[index + 1],
            *shallow_features[index],
            *shallow_features[index + 2],
            *map(float, structural_features),
            names,
            captions,
        )

    return [
        (block.text, *build_features(index, block.element))
        for index, block in enumerate(blocks)
    ]


def _find_headlines(blocks: list[_Block], title: str) -> list[int]:
    """Return the block indices of the longest heading matching the page title, falling back to all ``h1`` blocks."""
    headings = {
        index: block
        for index, block in enumerate(blocks)
        if block.element.tag in _HEADING_TAGS
    }
    title_matches = (
        block.text
        for block in headings.values()
        if len(title) <= 2 * len(block.text) and block.text in title
    )
    if longest := max(title_matches, key=len, default=None):
        return [index for index, block in headings.items() if block.text == longest]
    return [index for index, block in headings.items() if block.element.tag == "h1"]


def _assign_element_context(
    elements: list[_Element], headlines: list[_Element]
) -> None:
    """Set each element's context and nearest container. ``elements`` must list parents before their children."""
    for element in headlines:
        distance = 0
        while element is not None and element.boxes_above_headline is None:
            element.boxes_above_headline = distance
            element, distance = element.parent, distance + (
                element.tag not in _NON_CONTAINER_TAGS
            )
    for element in elements:
        tag, parent_context = element.tag, (
            element.parent.setting if element.parent else _ElementContext()
        )
        element.box = element.parent.box if tag in _NON_CONTAINER_TAGS else element
        in_article = parent_context.in_article or tag == "article"
        if element.boxes_above_headline is not None:
            element.setting = _ElementContext(
                element.boxes_above_headline, 0, in_article
            )
        elif tag in _NON_CONTAINER_TAGS:
            element.setting = parent_context
        else:
            categorical_features = (
                values[-_MAX_CATEGORICAL_VALUES:]
                for values in (
                    parent_context.names + element.names,
                    parent_context.captions + element.caption,
                )
            )
            is_whole_page = element.last - element.first == elements[0].last
            is_boilerplate = (tag == "header" and not in_article) or (
                tag == "form" and not is_whole_page
            )
            element.setting = _ElementContext(
                parent_context.boxes_up,
                parent_context.boxes_down + 1,
                in_article,
                is_boilerplate,
                *categorical_features,
            )
        if parent_context.in_side_element or tag in _BOILERPLATE_TAGS:
            element.setting = element.setting._replace(in_side_element=True)
