"""Single-pass HTML parser that extracts visible text blocks and tolerates malformed markup."""

import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa

# Block zones inferred from the markup: unclassified, article content, or boilerplate.
PLAIN, ARTICLE, FURNITURE = range(3)

# HTML tag names, grouped by layout and parsing rules.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_HEADING_LEVELS = {"h1": 1, "h2": 2}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {"li": ["li"], "dd": ["dd", "dt"], "dt": ["dd", "dt"]}
_IMPLIED_END_TAGS |= {"td": ["td", "th"], "th": ["td", "th"], "tr": ["td", "th", "tr"]}
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*)?(?:>|\Z)|\Z", re.I)
    for name in "script style title textarea noscript template iframe svg".split()
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright discussion disqus footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe topbar""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_ARTICLE_CLASS = re.compile(f"(?:{'|'.join(_ARTICLE_WORDS)})[-_]*(?:body|content|text)")
# Classes that only describe an element's layout or topic, e.g. "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_CLASS = re.compile(r"(?:has|with|no|tag|category)[-_]")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
          | [!?/][^>]*(?:>|\Z) )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden|itemprop)\b", re.I)
_ALPHANUMERIC = re.compile(r"[^\W_]")


@dataclass(eq=False)
class _Element:
    """Parser state for an open element and the innermost block enclosing its content."""

    name: str = ""
    block: str = ""
    slot: int = 0
    zone: int = PLAIN
    depth: int = 0
    muted: bool = False
    in_link: bool = False
    in_article: bool = False


_ROOT = _Element()
# Maximum number of elements cached while parsing a batch of pages.
_ELEMENT_CACHE_SIZE = 4096


class BlockLocation(NamedTuple):
    """The location of a text block within its page.

    ``slot`` is a hash of the block's tag and class path, identifying its position in the template.
    ``depth`` is the number of ancestors shared with the previous block; an article is treated as a
    unit, so elements inside it are not counted. ``heading`` is 1 for h1, 2 for h2 and 0 otherwise.
    """

    slot: int
    zone: int
    depth: int
    heading: int


@dataclass
class Page:
    """A parsed page: its blocks in order, and the name and raw attributes of link and meta tags."""

    texts: list[str] = field(default_factory=list)
    places: list[BlockLocation] = field(default_factory=list)
    title: str | None = None
    references: list[tuple[str, str]] = field(default_factory=list)


def parse(html: str, element_factory: Callable[..., _Element] | None = None) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace.

    Some sites wrap the whole page in a form, or in a class such as "sidebar-left". An element that
    contains the headline and most of the text is therefore not treated as boilerplate.

    Pass ``element_factory`` to share a memoized :func:`_opened` across pages.
    """
    element_factory = element_factory or _opened
    parser = _BlockParser(element_factory, wrapper_at=None)
    parser.read(html)
    n_chars = sum(map(len, parser.page.texts))
    for offset in parser.headlined:
        if 2 * parser.furniture_chars[offset] > n_chars:
            return _BlockParser(element_factory, wrapper_at=offset).read(html)
    return parser.page


def parse_attributes(raw: str) -> dict[str, str]:
    """Parse a tag's attributes, keyed by lowercase name and keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(raw))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def blocks(pages: pa.Array) -> pa.Array:
    """Parse an HTML column into ``text`` (one block per line) and ``places`` (block locations)."""
    # Cache elements, since lists, tables and templates repeat the same tags in the same context.
    element_factory = lru_cache(_ELEMENT_CACHE_SIZE)(_opened)
    parsed = (
        parse(html.as_py().decode("utf-8-sig", errors="replace"), element_factory)
        for html in pages
    )
    location_type = pa.struct(dict.fromkeys(BlockLocation._fields, pa.int32()))
    result_type = pa.struct({"text": pa.string(), "places": pa.list_(location_type)})
    return pa.array(
        (("\n".join(page.texts), page.places) for page in parsed), result_type
    )


class _BlockParser:
    """Tracks the stack of open elements, implicitly closing those with optional end tags.

    Outermost boilerplate elements are identified by their start offset. The element at
    ``wrapper_at`` is treated as a page wrapper rather than boilerplate.
    """

    def __init__(
        self, element_factory: Callable[..., _Element], wrapper_at: int | None
    ) -> None:
        self.page = Page()
        self.furniture_chars = defaultdict(int)
        self.headlined: set[int] = set()
        self._opened = element_factory
        self._wrapper_at = wrapper_at
        self._furniture_at = 0
        self._inner = _ROOT
        self._outer: list[_Element] = []
        self._n_open = defaultdict(int)
        self._pieces: list[str] = []
        self._only_links = True
        self._shared_depth = 0

    def read(self, html: str) -> Page:
        offset = 0
        while offset < len(html):
            offset = self._read_visible(html, offset)
        self._end_block()
        return self.page

    def _read_visible(self, html: str, offset: int) -> int:
        """Parse up to the next raw text element, skip it, and return the offset to resume from."""
        for tag in _MARKUP.finditer(html, offset):
            start, end = tag.span()
            if start > offset and not self._inner.muted:
                self._text(html[offset:start])
            offset = end
            slash, name, raw = tag.groups("")
            name = name.lower()
            if slash:
                self._close(name)
            elif name in _RAW_TEXT_END_PATTERNS and not raw.endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[name].search(html, offset)
                if name == "title" and self.page.title is None:
                    self.page.title = _collapse_whitespace(
                        _decode_entities(html[offset : end_tag.start()])
                    )
                return end_tag.end()
            elif name:
                self._start(name, raw, start)
        if not self._inner.muted:
            self._text(html[offset:])
        return len(html)

    def _text(self, raw: str) -> None:
        text = _decode_entities(raw) if "&" in raw else raw
        # Skip leading whitespace, such as indentation, which is never part of a block's text.
        if self._pieces or not text.isspace():
            self._pieces.append(text)
            if self._only_links and not self._inner.in_link:
                self._only_links = not _ALPHANUMERIC.search(text)

    def _start(self, name: str, raw: str, offset: int) -> None:
        if name in _BLOCK_TAGS:
            if self._pieces or self._n_open["p"]:
                self._close("p")
            while (
                name in _IMPLIED_END_TAGS
                and self._inner.block in _IMPLIED_END_TAGS[name]
            ):
                self._close(self._inner.block)
        elif name in ("a", "img", "link", "meta"):
            self.page.references.append((name, raw))
            if name == "a" and self._n_open["a"]:
                self._close("a")
        elif name in ("br", "hr"):
            self._end_block()
        if name in _VOID_TAGS:
            return
        parent = self._inner
        relevant_attrs = raw if raw and _RELEVANT_ATTRIBUTE.search(raw) else ""
        self._inner = element = self._opened(
            parent, name, relevant_attrs, offset == self._wrapper_at
        )
        if element.zone == FURNITURE != parent.zone:
            self._furniture_at = offset
        self._outer.append(parent)
        self._n_open[name] += 1

    def _close(self, name: str) -> None:
        if self._pieces and name in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != name and self._n_open[name]:
            closed_tag = self._inner.name
            if self._pieces and closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._inner = self._outer.pop()
            self._n_open[closed_tag] -= 1
        if self._inner.depth < self._shared_depth:
            self._shared_depth = self._inner.depth

    def _end_block(self) -> None:
        if text := _collapse_whitespace("".join(self._pieces)):
            element = self._inner
            zone = element.zone
            heading = _HEADING_LEVELS.get(element.block, 0)
            if zone == FURNITURE:
                self.furniture_chars[self._furniture_at] += len(text) * (not heading)
                if heading == 1:
                    self.headlined.add(self._furniture_at)
            elif self._only_links and _is_menu_entry(element, text):
                zone = FURNITURE
            self.page.texts.append(text)
            self.page.places.append(
                BlockLocation(element.slot, zone, self._shared_depth, heading)
            )
            self._shared_depth = element.depth
        self._pieces, self._only_links = [], True


def _opened(outer: _Element, name: str, telling: str, is_wrapper: bool) -> _Element:
    """Build a child element of ``outer``; ``telling`` holds its raw attributes, if relevant."""
    zone, label, hidden = _role(name, telling, outer.zone)
    skip_text = outer.muted or hidden
    in_link = outer.in_link or name == "a"
    if name in _BLOCK_TAGS:
        block = name
        slot = zlib.crc32(label, outer.slot) >> 1
        zone = outer.zone if is_wrapper else zone
        depth = outer.depth if outer.in_article else outer.depth + 1
    else:
        skip_text |= zone == FURNITURE != outer.zone
        block = outer.block
        slot = outer.slot
        zone = outer.zone
        depth = outer.depth
    in_article = outer.in_article or name == "article"
    return _Element(name, block, slot, zone, depth, skip_text, in_link, in_article)


def _is_menu_entry(element: _Element, links: str) -> bool:
    """Check whether a link-only block is navigation, not a paragraph, headline or article text."""
    if element.in_article or element.block in ("p", "h1"):
        return False
    return bool(_ALPHANUMERIC.search(links))


def _role(name: str, raw: str, outer_zone: int) -> tuple[int, bytes, bool]:
    """Return an element's content zone, its label for the slot hash, and whether it is hidden."""
    label = name
    words = ()
    role = None
    hidden = False
    is_article = name == "article"
    if raw and name not in ("html", "body"):
        attrs = parse_attributes(raw)
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}".lower().split()
        names = " ".join(
            token for token in names if not _DESCRIPTIVE_CLASS.match(token)
        )
        # On an article, only a whole class name marks boilerplate: "comment", not "comments-open".
        words = names.split() if is_article else re.split("[-_ ]", names)
        # Strip long numbers, as in "post-1234", which identify the page rather than the template.
        label = (
            name if is_article else re.sub("[0-9]{3,}", "", f"{name} {names}").strip()
        )
        role = attrs.get("role")
        style = attrs.get("style", "").replace(" ", "").lower()
        hidden = (
            "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
        )
        is_article |= attrs.get("itemprop") == "articleBody" or bool(
            _ARTICLE_CLASS.search(names)
        )

    # A header inside an article contains the headline, so it is not a site header.
    is_header = name == "header" or "header" in words
    is_site_header = (
        is_header and outer_zone != ARTICLE and _ARTICLE_WORDS.isdisjoint(words)
    )
    is_boilerplate_element = name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    if name == "main" or role == "main":
        zone = ARTICLE
    elif (
        is_boilerplate_element
        or is_site_header
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        zone = FURNITURE
    else:
        zone = ARTICLE if is_article and outer_zone == PLAIN else outer_zone
    return zone, label.encode(errors="replace"), hidden


def _decode_entities(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's integer conversion limit.
        return unescape(re.sub(r"&#[0-9]{100,}", "&#0", raw))


def _collapse_whitespace(text: str) -> str:
    is_collapsed = "  " not in text and text.isprintable()
    return text.strip() if is_collapsed else " ".join(text.split())
