"""Parse an HTML page into a flat list of block elements and text blocks in document order."""

import html
import re
from collections import Counter

import xxhash

# HTML tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption th summary".split()
)
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_LIST_TAGS = frozenset(
    "address details dl fieldset figure hgroup ol tfoot thead ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | _LIST_TAGS | _BOILERPLATE_TAGS
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I)
    for name in "iframe noscript script style template textarea title".split()
}
# Open elements that each start tag implicitly closes. Any block element closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)
_MENU_LINK_DENSITY = 0.8

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# int() rejects strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Node:
    """An HTML element, or a text block if ``tag`` is empty.

    ``token`` is a hash of the path from the root, so identical tags or text under different paths
    get different tokens. Descendants directly follow the node in the list, up to index ``end``
    (exclusive). ``furniture`` flags boilerplate.
    """

    text = ""
    end = chars = link_chars = links = 0
    labelled = in_article = in_main = has_headline = furniture = False

    def __init__(self, tag: str, token: int, parent: int):
        self.tag = tag
        self.token = token
        self.parent = parent


def parse(page: str) -> list[Node]:
    """Parse a page into nodes, root first. Accepts any input, including unclosed tags."""
    page = _LONG_CHAR_REFERENCE.sub(r"&#\1", page)
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            builder.text(page[position : match.start()])
        position = match.end()
        if match[2]:
            tag, attributes = match[2].lower(), match[3]
            if match[1]:
                builder.close(tag)
            elif tag not in _RAW_TEXT_END:
                builder.open(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(page, position).start()
    builder.text(page[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node("body", 0, 0)]
        self._path = [0]
        self._open = Counter()
        self._words, self._muted = [], []
        self._in_link = False
        self._links = 0
        self._link_chars = 0

    def text(self, text: str) -> None:
        if not self._muted:
            self._words.append(html.unescape(text))
            self._link_chars += len(self._words[-1].strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._nodes[self._path[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave()
            self._enter(tag, *_parse_attributes(attributes))
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            keywords, hidden = _parse_attributes(attributes)
            is_boilerplate = not self._open[
                "pre"
            ] and not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            if (
                hidden
                or is_boilerplate
                or tag in _CONTROL_TAGS
                or tag in self._muted[-1:]
            ):
                self._muted.append(tag)
            elif tag == "a" and "href" in attributes.lower():
                self._in_link, self._links = True, self._links + 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            open_count = self._open[tag]
            while open_count and self._open[tag] == open_count:
                self._leave()
        elif tag in self._muted[-1:]:
            self._muted.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> list[Node]:
        self._end_block()
        nodes = self._nodes
        for node in nodes[:0:-1]:
            parent = nodes[node.parent]
            parent.end = max(parent.end, node.end)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.links += node.links
            parent.has_headline |= node.has_headline
        for node in nodes[1:]:
            parent = nodes[node.parent]
            is_link_dense = node.link_chars >= _MENU_LINK_DENSITY * node.chars
            is_link_list = is_link_dense and node.links >= (2 if node.in_article else 1)
            is_menu = (
                is_link_list
                and not node.has_headline
                and (node.tag or parent.tag) not in PROSE_TAGS
            )
            # A class such as "with-sidebar" on a page-level wrapper doesn't indicate boilerplate.
            is_wrapper = node.has_headline and 2 * node.chars > nodes[0].chars
            node.furniture = (
                parent.furniture or is_menu or node.furniture and not is_wrapper
            )
        return nodes

    def _add(self, tag: str, hash_key: str) -> Node:
        parent = self._nodes[self._path[-1]]
        token = xxhash.xxh64_intdigest(hash_key.encode(), parent.token) >> 1
        self._nodes.append(node := Node(tag, token, self._path[-1]))
        node.end = len(self._nodes)
        node.in_article, node.in_main = parent.in_article, parent.in_main
        return node

    def _enter(self, tag: str, keywords: list[str], hidden: bool) -> None:
        node = self._add(tag, "\n".join(["", tag, *keywords]))
        markers = _BOILERPLATE_TAGS.intersection(
            [tag]
        ) | _BOILERPLATE_KEYWORDS.intersection(keywords)
        if node.in_main:
            markers -= {"header"}
        # A nested <article> is a user comment or a teaser, so treat it as boilerplate.
        node.furniture = hidden or bool(markers) or tag == "article" and node.in_article
        node.labelled, node.has_headline = bool(keywords), tag == "h1"
        node.in_article |= tag == "article"
        node.in_main |= tag in ("article", "main")
        self._path.append(node.end - 1)
        self._open[tag] += 1

    def _leave(self) -> None:
        self._open[self._nodes[self._path.pop()].tag] -= 1
        self._muted, self._in_link = [], False

    def _end_block(self) -> None:
        if self._words and (text := " ".join("".join(self._words).split())):
            node = self._add("", text)
            node.text, node.chars = text, len(text)
            node.links, node.link_chars = self._links, min(self._link_chars, len(text))
        self._words, self._links, self._link_chars = [], 0, 0


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role keywords (without digits) and whether it is hidden."""
    if not attributes:
        return [], False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return [word.lower() for word in _WORD.findall(labels)], hidden
