"""Parse a web page into a tree of layout nodes, each with the text blocks it directly contains.

Paragraphs, headings and similar elements are node content rather than nodes, unless a class or id
distinguishes them. A node's key is a hash of its site and path, so nodes at the same position merge
across a site's pages. A path step includes the sibling count, e.g. "the second of three plain divs",
because adding a fourth may change the role of all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_LAYOUT_TAGS = set(
    "article aside center details dialog div footer form header main menu nav section".split()
)
_LIST_AND_TABLE_TAGS = set("dl ol table td th tr ul".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    """address blockquote caption dd dt fieldset figcaption figure hgroup hr legend li p pre
    summary""".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _LIST_AND_TABLE_TAGS | _PARAGRAPH_TAGS

# Open elements, besides `p`, that each start tag implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply search share sharing sidebar social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

# Keywords in a class or id that identify an article's header, which contains its title.
_ARTICLE_KEYWORDS = set("article entry post story".split())

# Maximum number of similar siblings, with and without a class, that count as layout. Above this, or
# inside an article, siblings are treated as list items, which share one key regardless of count.
_MOST_NAMED, _MOST_PLAIN = 3, 8

_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches modifier classes, which describe an element's topic or features rather than its role.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with)[-_]\S*", re.IGNORECASE
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_TAG_RE = re.compile(r"<(?:[/!?a-zA-Z][^>]*)?")
# Python rejects integers with thousands of digits, and eight digits already exceed any code point.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A layout node in a page tree.

    `style` is a hash of the node's element sequence, and `parent` is the parent's index or -1.
    `is_aside` is true if the markup identifies the node as boilerplate. `article` is the index of
    the innermost enclosing `article` or `main` element, or -1, and `prominence` scores how likely
    that element is to be the page's main content.
    """

    key: int
    parent: int
    style: int
    is_aside: bool
    article: int
    prominence: int


class Block(NamedTuple):
    """A text block. Blocks that differ only in digits, like dates and counters, share a `feature`."""

    node: int
    feature: int
    chars: int
    linked_chars: int
    text: str


def parse_page(html: str, site: str) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes, parents first, and its blocks in order. Tolerates malformed HTML."""
    last_tag_start = html.rfind("<")
    if last_tag_start >= 0 and _TRUNCATED_TAG_RE.fullmatch(html, last_tag_start):
        html = html[:last_tag_start]
    html, parser = _LONG_CHAR_REF_RE.sub(r"&#\1", html), _PageParser()
    # HTML treats marked sections as comments, but some parser versions reject unknown ones.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return _build_nodes(parser.branches, site), parser.blocks


def fingerprint(text: str | bytes, seed: int = 0) -> int:
    """Return a hash that fits in a signed 64-bit integer."""
    return (
        xxhash.xxh3_64_intdigest(text.encode() if isinstance(text, str) else text, seed)
        >> 1
    )


@dataclass
class _NodeBuilder:
    parent: int
    look: str = ""
    number: int = 1
    article: int = -1
    by_element: bool = False
    by_name: bool = False
    has_title: bool = False
    chars: int = 0
    style: list[str] = field(default_factory=list)
    children: Counter = field(default_factory=Counter)


class _OpenElement(NamedTuple):
    """An unclosed element. `block` is the stack index of the nearest block ancestor, or of itself."""

    tag: str
    block: int
    node: int
    hidden: bool
    linked: bool


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.branches = [_NodeBuilder(-1)]
        self.blocks = []
        self._open = [_OpenElement("", 0, 0, False, False)]
        self._open_tags = Counter()
        self._pieces, self._linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_optional_elements(tag)
        parent, attributes = self._open[-1], dict(attrs)
        hidden = parent.hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        node_idx = parent.node
        if tag in _BLOCK_TAGS and not hidden:
            self.end_block()
            node_idx = self._node_for(tag, attributes, node_idx)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            block_idx = (
                len(self._open)
                if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS
                else parent.block
            )
            in_link = parent.linked or tag == "a" and "href" in attributes
            self._open.append(_OpenElement(tag, block_idx, node_idx, hidden, in_link))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].hidden:
            self.end_block()
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._open[-1].linked else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node_idx = self._open[-1].node
            normalized_text = text.encode().translate(None, b"0123456789")
            linked_chars = min(self._linked_chars, len(text))
            self.blocks.append(
                Block(
                    node_idx,
                    fingerprint(normalized_text),
                    len(text),
                    linked_chars,
                    text,
                )
            )
            self.branches[node_idx].chars += len(text) - linked_chars
        self._pieces, self._linked_chars = [], 0

    def _pop(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS and not element.hidden:
            self.end_block()
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _end_optional_elements(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            block_tag := self._open[self._open[-1].block].tag
        ) == "p" or block_tag in tags_to_close:
            self.handle_endtag(block_tag)

    def _node_for(self, tag: str, attributes: dict, node_idx: int) -> int:
        """Return the index of the node for a block element's text: a new node or the enclosing one."""
        parent = self.branches[node_idx]
        keywords = _extract_element_keywords(tag, attributes)
        signature = " ".join([tag, *keywords])
        parent.style.append(signature)
        in_article = parent.article >= 0
        exempt = (
            {"header"}
            if in_article or _ARTICLE_KEYWORDS.intersection(keywords)
            else set()
        )
        has_boilerplate_name = tag == "form" or bool(
            _BOILERPLATE_KEYWORDS.intersection(keywords) - exempt
        )
        if (
            has_boilerplate_name
            or tag in _LAYOUT_TAGS
            or not in_article
            and (keywords or tag in _LIST_AND_TABLE_TAGS)
        ):
            parent.children[signature] += 1
            article_idx = (
                len(self.branches) if tag in ("article", "main") else parent.article
            )
            markup_hints = (
                article_idx,
                tag in _BOILERPLATE_TAGS - exempt,
                has_boilerplate_name,
            )
            self.branches.append(
                _NodeBuilder(
                    node_idx, signature, parent.children[signature], *markup_hints
                )
            )
            node_idx = len(self.branches) - 1
        self.branches[node_idx].has_title |= tag in ("h1", "main")
        return node_idx


def _extract_element_keywords(tag: str, attributes: dict) -> list[str]:
    """Return the keywords in an element's class, id and role.

    A heading's id is skipped because it only repeats the heading text.
    """
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    attr_text = _MODIFIER_CLASS_RE.sub(
        "", " ".join(attributes.get(name) or "" for name in attr_names)
    )
    return sorted({word.lower() for word in _WORD_RE.findall(attr_text)})


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
    )


def _build_nodes(builders: list[_NodeBuilder], site: str) -> list[Node]:
    for builder in reversed(builders[1:]):
        builders[builder.parent].chars += builder.chars
        builders[builder.parent].has_title |= builder.has_title
    styles = [fingerprint(",".join(builder.style)) for builder in builders]
    nodes = [Node(fingerprint(site), -1, styles[0], False, -1, 0)]
    for builder, style in zip(builders[1:], styles[1:]):
        parent = nodes[builder.parent]
        num_similar = builders[builder.parent].children[builder.look]
        is_list_item = parent.article >= 0 or num_similar > (
            _MOST_NAMED if " " in builder.look else _MOST_PLAIN
        )
        path_step = (
            builder.look
            if is_list_item
            else f"{builder.look} {builder.number} of {num_similar}"
        )
        key = fingerprint(path_step, parent.key)
        # Ignore a boilerplate name like `left-sidebar` if the node wraps a title and most of the text.
        wraps_content = builder.has_title and 2 * builder.chars > builders[0].chars
        is_aside = (
            parent.is_aside
            or builder.by_element
            or builder.by_name
            and not wraps_content
        )
        prominence = (
            _article_priority(builders[builder.article]) if builder.article >= 0 else 0
        )
        nodes.append(
            Node(key, builder.parent, style, is_aside, builder.article, prominence)
        )
    return nodes


def _article_priority(article: _NodeBuilder) -> int:
    """Score how likely an `article` or `main` element is to be the page's main content.

    A `main` often contains more than the article, and an untitled `article` may be a teaser.
    """
    if article.look.startswith("main"):
        return 2
    return 24 if article.has_title else 6
