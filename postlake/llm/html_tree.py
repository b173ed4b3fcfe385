"""Parse HTML into a tree of block elements, each with a hash of its subtree's text and structure.

The parser accepts any string, runs in linear time and does not recurse. Inline markup is stripped,
and comments, scripts, styles and the title are dropped.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th".split()
)
_BLOCKS = PROSE | frozenset(
    """address article aside center details dialog div fieldset figcaption figure footer form header
    hgroup legend main menu nav section summary""".split()
)
# Void elements, plus the document wrappers (html, head and body).
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to (tags it implicitly closes, scope tags). An open element is not closed if a
# scope tag was opened after it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie
    cookies copyright disclaimer foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist disqus replies reply respond".split()
)

_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:readers?\W*|user |leave a )?"
    r"(?:comments?|reply|replies|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


class ElementKind(Enum):
    """Classification of an element based on its own markup."""

    PLAIN = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    COMMENTS = auto()
    SURROUNDING = auto()
    # Named like boilerplate, but may wrap the article instead, e.g. 'with-sidebar'.
    SUSPECT = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A block element or a non-content inline element. Counts include all descendants."""

    tag: str
    kind: ElementKind = ElementKind.PLAIN
    classes: str = ""
    content: list["str | Element"] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    holds_headline: bool = False
    holds_article: bool = False
    # Whether the subtree contains the main content: a main element or an article with a headline.
    holds_main: bool = False
    digest: int = 0


def parse(html: str) -> list[Element]:
    """Return the page's elements in document order, starting with the root."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    for element in reversed(builder.elements):
        _summarise(element)
    return builder.elements


def text_hash(text: str) -> int:
    """Return a 63-bit hash of the text, which fits in a Spark long."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body")]
        # Stack of open tags: (tag name, innermost enclosing element, depth of that element).
        self._open = [("body", self.elements[0], 0)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric character references, since Python rejects integers with thousands
            # of digits. Eight digits are already outside the Unicode range.
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        element = self._open[-1][1]
        chars = len(text.strip())
        element.content.append(text)
        element.chars += chars
        if self._depth_of("a"):
            element.link_chars += chars

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCKS
        if (
            tag in _VOID_TAGS
            or not is_block
            and tag != "a"
            and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        if is_block:
            self._close(self._depth_of("p"))
            if tag in _IMPLIED_END_TAGS:
                sibling, scope = (
                    max(map(self._depth_of, tags)) for tags in _IMPLIED_END_TAGS[tag]
                )
                self._close(sibling if sibling > scope else 0)
        _, element, depth = self._open[-1]
        kind, classes = _classify(tag, attributes)
        if is_block or kind is not ElementKind.PLAIN:
            parent = element
            element = Element(tag, kind, classes)
            depth = len(self._open)
            parent.content.append(element)
            parent.children.append(element)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, depth))

    def end(self, tag: str) -> None:
        """Handle an end tag. Closing an inline element never closes a block opened inside it."""
        depth = self._depth_of(tag)
        _, element, element_depth = self._open[-1]
        if not depth:
            if tag in ("p", "br"):
                self.add_text(" ")
        elif tag in _BLOCKS or depth >= element_depth or element.tag not in _BLOCKS:
            self._close(depth)
        elif self._open[depth][2] == depth:
            self._close(depth)
        else:
            self._depths[tag].pop()

    def _depth_of(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        return self._depths[tag][-1]

    def _close(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            depths = self._depths[self._open.pop()[0]]
            if depths[-1] == len(self._open):
                depths.pop()


@lru_cache(maxsize=4096)
def _classify(tag: str, attributes: str) -> tuple[ElementKind, str]:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    # Ignore heading ids, which are generated from the heading text.
    names = classes if tag in HEADINGS else f"{classes} {attrs.get('id', '')}"
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    ):
        return ElementKind.SURROUNDING, classes
    if tag == "main" or role == "main":
        return ElementKind.MAIN, classes
    if tag in _BLOCKS and words & _COMMENT_WORDS:
        return ElementKind.COMMENTS, classes
    if tag == "article" or role == "article":
        return ElementKind.ARTICLE, classes
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return ElementKind.SUSPECT, classes
    is_header = tag == "header" or "header" in words and tag not in PROSE
    return ElementKind.HEADER if is_header else ElementKind.PLAIN, classes


def _summarise(element: Element) -> None:
    """Compute an element's counts, flags and hash from its already summarised children.

    HTML attributes are excluded from the hash.
    """
    element.holds_headline = element.tag == "h1"
    element.holds_article = element.kind is ElementKind.ARTICLE
    for child in element.children:
        element.chars += child.chars
        element.link_chars += child.link_chars
        element.holds_headline |= child.holds_headline
        element.holds_article |= child.holds_article
        element.holds_main |= child.holds_main
    if (
        element.kind is ElementKind.MAIN
        or element.tag == "article"
        and element.holds_headline
    ):
        element.holds_main = True
    if (
        element.kind is ElementKind.PLAIN
        and element.children
        and _has_comments_heading(element)
    ):
        element.kind = ElementKind.COMMENTS
    parts = [
        part.strip() if type(part) is str else str(part.digest)
        for part in element.content
    ]
    element.digest = text_hash("\0".join(filter(None, [element.tag, *parts])))


def _has_comments_heading(element: Element) -> bool:
    first = next(
        part for part in element.content if type(part) is not str or part.strip()
    )
    if (
        type(first) is str
        or first.tag not in HEADINGS
        or first.holds_headline
        or first.children
    ):
        return False
    return bool(_COMMENTS_HEADING.fullmatch("".join(first.content)))
