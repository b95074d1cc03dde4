"""Parse HTML into a flat sequence of tag and text tokens, with the context needed to score them."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

# HTML element categories: elements never rendered as text, void elements (no end tag), block-level elements, and
# elements implicitly closed by the next start tag of the same name.
NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Boilerplate is identified by tag name, or by a keyword in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
# Class or id keywords that identify a header as part of the article.
ARTICLE_KEYWORDS = frozenset("article content entry post story".split())
# Tags that can contain a single reader comment, and the maximum word count of its byline.
ENTRY_TAGS = frozenset("article blockquote div li section".split())
MAX_BYLINE_WORDS = 8
# Common headings of reader comment sections.
COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ (comments?|reply|replies|responses?)|(reader )?comments( \(\d+\))?|leave a (comment|reply)):?",
    re.IGNORECASE,
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+(?:>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?>|\Z", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """An HTML element spanning `pieces[first:stop]`. `words` is its word count, excluding link text."""

    __slots__ = "name parent block in_link in_article is_marked is_furniture has_headline first stop words".split()

    def __init__(self, name: str, attributes: str, parent: Element | None, first: int):
        self.name = name
        self.parent = parent
        self.first = first
        self.stop = first
        self.words = 0
        self.block = self if name in BLOCK_TAGS else parent.block
        self.in_link = parent is not None and (name == "a" or parent.in_link)
        self.in_article = parent is not None and (parent.in_article or parent.is_marked)
        self.is_marked = name in ("article", "main")
        self.has_headline = name == "h1"
        self.is_furniture = name in BOILERPLATE_TAGS or (
            name == "header" and not self.in_article
        )
        if "=" in attributes or "hidden" in attributes:
            self._read(attributes)

    def _read(self, attributes: str) -> None:
        attrs = {
            name.lower(): "".join(value_groups)
            for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if self.name in ("html", "body") or attrs.keys() == {"href"}:
            return
        names = _STATE_CLASS_PATTERN.sub(
            "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
        keywords = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        is_header = (self.name == "header" or "header" in keywords) and not (
            self.in_article or keywords & ARTICLE_KEYWORDS
        )
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        )
        self.is_furniture = bool(
            self.name in BOILERPLATE_TAGS
            or keywords & BOILERPLATE_KEYWORDS
            or is_header
            or is_hidden
        )
        self.is_marked |= (
            attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody"
        )


class Piece(NamedTuple):
    """A tag of `element`, or a text node in it if `text` is set. Pieces with the same `block` form one text block."""

    element: Element
    block: int
    text: str | None = None
    words: int = 0


class ParsedPage(NamedTuple):
    """The `pieces` in document order, the element `marked` up as the article, and the main content element, `core`."""

    pieces: list[Piece]
    marked: Element | None
    core: Element


def parse_html(html: str) -> ParsedPage:
    """Parse any string in linear time. Like a browser, close unclosed elements and ignore unmatched end tags."""
    current = Element("html", "", None, 0)
    elements, pieces, open_tag_counts, block_id, position = (
        [current],
        [],
        Counter(),
        0,
        0,
    )

    def close_through(name: str | None) -> None:
        nonlocal current
        while current.parent is not None:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            pieces.append(Piece(closed, block_id))
            closed.stop = len(pieces)
            if closed.name == name:
                return

    while position < len(html):
        tag_match = _MARKUP_PATTERN.search(html, position)
        if text := html[position : tag_match.start() if tag_match else None]:
            pieces.append(Piece(current, block_id, text, len(text.split())))
        if not tag_match:
            break
        (is_end_tag, name, attributes), position = tag_match.groups(""), tag_match.end()
        name = name.lower()
        block_id += name in BLOCK_TAGS
        if name == "br":
            pieces.append(Piece(current, block_id, " "))
        elif is_end_tag:
            if open_tag_counts[name]:
                close_through(name)
        elif name in NON_RENDERED_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _NON_RENDERED_END_PATTERNS[name].search(html, position).end()
            )
        elif name and name not in VOID_TAGS:
            if name in BLOCK_TAGS and open_tag_counts["p"]:
                close_through("p")
            if name in IMPLICITLY_CLOSED_TAGS and current.block.name == name:
                close_through(name)
            current = Element(name, attributes, current, len(pieces))
            open_tag_counts[name] += 1
            elements.append(current)
            pieces.append(Piece(current, block_id))
    close_through(None)
    current.stop = len(pieces)
    _resolve_boilerplate(elements, pieces)
    if comment_threads := _find_comment_threads(elements, pieces):
        for element in elements[1:]:
            element.is_furniture |= (
                element in comment_threads or element.parent.is_furniture
            )
    main_content = _find_main_content(pieces) or current
    return ParsedPage(
        pieces, _find_marked_article(elements, main_content), main_content
    )


def _resolve_boilerplate(elements: list[Element], pieces: list[Piece]) -> None:
    """Clear the boilerplate flag on article wrappers (e.g. a page-wide form), then propagate flags to descendants."""
    for piece in pieces:
        piece.element.words += 0 if piece.element.in_link else piece.words
    total_words = sum(element.words for element in elements)
    wrappers = set()
    for element in reversed(elements[1:]):
        has_main_content = (
            element.has_headline
            and 2 * element.words > total_words
            and element.name != "header"
        )
        if element in wrappers or element.name == "main" or has_main_content:
            element.is_furniture = False
        if not element.is_furniture:
            element.parent.words += element.words
            element.parent.has_headline |= element.has_headline
            if (
                element in wrappers
                or element.name == "main"
                or (element.is_marked and element.has_headline)
            ):
                wrappers.add(element.parent)
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _find_comment_threads(elements: list[Element], pieces: list[Piece]) -> set[Element]:
    """Find reader comment sections that have no identifying tag name or attribute.

    A section either starts with a heading matching `COMMENT_HEADING_PATTERN` or consists of two or more entries with
    bylines. It must follow the container of the first paragraph after the headline, and the marked article, if any.
    """
    entries = [
        elem
        for elem in elements
        if elem.name in ENTRY_TAGS and elem.words and not elem.is_furniture
    ]
    headline = next(
        (
            elem
            for elem in reversed(elements)
            if elem.name == "h1" and not elem.is_furniture
        ),
        None,
    )
    if len(entries) < 2 or headline is None:
        return set()
    text_indices = [index for index, piece in enumerate(pieces) if piece.words]
    block_word_counts = Counter()
    for piece in pieces:
        block_word_counts[piece.block] += piece.words

    def in_short_block(piece: Piece) -> bool:
        return block_word_counts[piece.block] <= MAX_BYLINE_WORDS

    paragraphs = (
        piece
        for piece in pieces[headline.stop :]
        if piece.words and not in_short_block(piece)
    )
    if not (
        first_paragraph := next(
            (piece for piece in paragraphs if not piece.element.is_furniture), None
        )
    ):
        return set()
    articles = (
        elem for elem in elements if elem.name == "article" and elem.has_headline
    )
    article_end = max(
        elem.stop for elem in (_get_container(first_paragraph.element), *articles)
    )
    entry_sizes = defaultdict(list)
    short_lines = (
        piece
        for piece in pieces[article_end:]
        if 0 < piece.words == block_word_counts[piece.block] and in_short_block(piece)
    )
    headings = {
        piece.element
        for piece in short_lines
        if COMMENT_HEADING_PATTERN.fullmatch(piece.text.strip())
        and not piece.element.in_link
    }
    threads_with_heading = set()
    for entry in entries:
        first_text = pieces[text_indices[bisect(text_indices, entry.first)]]
        last_text = pieces[text_indices[bisect(text_indices, entry.stop - 1) - 1]]
        if entry.first >= article_end and first_text.element in headings:
            threads_with_heading.add(entry)
        is_byline = (
            in_short_block(first_text)
            and first_text.element.block.name not in _HEADING_TAGS
        )
        if (
            is_byline
            and first_text.block != last_text.block
            and entry.parent.first >= article_end
        ):
            entry_sizes[entry.parent].append(entry.words)
    return threads_with_heading | {
        parent
        for parent, sizes in entry_sizes.items()
        if len(sizes) > 1 and parent.words - sum(sizes) <= MAX_BYLINE_WORDS
    }


def _get_container(element: Element) -> Element:
    is_container = element.block.name in (
        "article",
        "body",
        "div",
        "html",
        "main",
        "section",
        "td",
    )
    return element.block if is_container else element.block.parent


def _find_main_content(pieces: list[Piece]) -> Element | None:
    scores = Counter()
    for element, _, _, word_count in pieces:
        if word_count and not (element.is_furniture or element.in_link):
            container = _get_container(element)
            scores[container] += word_count
            scores[container.parent or container] += word_count / 2
    return max(scores, key=scores.get, default=None)


def _find_marked_article(
    elements: list[Element], main_content: Element
) -> Element | None:
    """Find the marked article. It must contain the headline or main content, since teasers use the same markup."""
    candidates = [
        element
        for element in elements
        if element.is_marked and not element.is_furniture
        if element.has_headline or element.first <= main_content.first < element.stop
    ]
    return max(
        candidates,
        key=lambda elem: (elem.has_headline, elem.name == "article", elem.words),
        default=None,
    )
