"""Parse HTML into blocks of visible text, each annotated with its position in the DOM tree."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Region labels inferred from enclosing markup. A wrapper contains the article and possibly more.
BOILERPLATE, UNMARKED, WRAPPER, ARTICLE = range(-1, 3)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Maps each start tag to the open elements it implicitly closes.
_CELLS, _TERMS = ("td", "th"), ("dd", "dt")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": ("tr", *_CELLS),
}

# Tag names and class, id and role tokens that identify page regions.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer form gdpr header login masthead menu modal nav navbar
    navigation newsletter notice overlay pager pagination popup promo recommended related replies
    reply search share sharing side sidebar signup social sponsor sponsored subscribe teaser
    teasers toolbar topbar widget""".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_WRAPPER_NAMES = frozenset("content main".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Common prefixes and suffixes of region names, as in "sitefooter" and "commentlist".
_AFFIX = re.compile(
    r"^(?:bottom|left|main|page|right|site|sub|top|user)(?=...)"
    r"|(?<=..)(?:area|bar|block|body|box|container|list|section|slot|text|wrap|wrapper)$"
)
# Classes that would falsely match a region name: modifiers and wrappers around several regions.
_LAYOUT_MODIFIER = re.compile(
    r"\b(?:has|with|no|tag|category|format)[-_]\S*"
    r"|\b(?:ads?|comments?|share|sidebar)[-_](?:open|closed|enabled|disabled|free)\b"
    r"|\b(?:content[-_]sidebar|sidebar[-_]content)[-_]wrap\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHARREF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# A plain dict is pickled with the task; a functools cache would make executors import this package.
_name_cache: dict[str, frozenset[str]] = {}
_MAX_NAME_CACHE_SIZE = 1024


class Element(NamedTuple):
    """An open HTML element and the state inherited from its ancestors."""

    tag: str
    is_block: bool
    # Sequential ids of the nearest block element, its parent and its grandparent.
    lineage: tuple[int, int, int]
    region: int
    # The region enclosing the outermost boilerplate element, and the boilerplate names it matched.
    outside: tuple[int, frozenset[str]]
    in_heading: bool
    in_link: bool
    unread: bool


class Block(NamedTuple):
    """The text between two block boundaries, with its link density."""

    text: str
    link_share: float
    element: Element


def _tokenize_name(value: str) -> frozenset[str]:
    if (tokens := _name_cache.get(value)) is None:
        words = [
            word.lower() for word in _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", value))
        ]
        if len(_name_cache) >= _MAX_NAME_CACHE_SIZE:
            _name_cache.clear()
        tokens = _name_cache[value] = frozenset(
            words + [_AFFIX.sub("", word) for word in words]
        )
    return tokens


def _extract_element_names(tag: str, attributes: dict[str, str | None]) -> set[str]:
    names = {tag}
    if tag in ("html", "body"):
        return names
    for attribute in (
        ("class", "role") if tag in HEADINGS else ("class", "role", "id", "itemprop")
    ):
        if value := attributes.get(attribute):
            names |= _tokenize_name(value)
    return names


def _region_from_names(tag: str, names: set[str]) -> int:
    if tag != "main" and not names.isdisjoint(_BOILERPLATE_NAMES):
        return BOILERPLATE
    if not names.isdisjoint(_ARTICLE_NAMES):
        return ARTICLE
    return UNMARKED if names.isdisjoint(_WRAPPER_NAMES) else WRAPPER


def _resolve_region(tag: str, region: int, parent: Element) -> int:
    """Return the effective region. Main content and article headlines don't inherit boilerplate."""
    if region == BOILERPLATE:
        return region
    if parent.region != BOILERPLATE:
        return max(region, parent.region)
    outer_region, matched_names = parent.outside
    if tag == "main" or matched_names == {"form"} and region != UNMARKED:
        return region
    is_headline = (
        tag in HEADINGS and matched_names == {"header"} and outer_region != UNMARKED
    )
    return outer_region if is_headline else BOILERPLATE


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        outer = (UNMARKED, frozenset())
        self._open = [
            Element("", True, (0, 0, 0), UNMARKED, outer, False, False, False)
        ]
        self._n_open: Counter[str] = Counter()
        self._n_elements = self._n_linked = 0
        self._parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS:
            return
        attributes, parent = dict(attrs), self._open[-1]
        names = _extract_element_names(tag, attributes)
        region = _region_from_names(tag, names)
        outer = (parent.region, _BOILERPLATE_NAMES & names)
        # Treat an inline ad or menu as a separate block unless it is inside a sentence or code.
        in_text = self._parts or self._n_open["pre"] or self._n_open["code"]
        is_block = tag in _BLOCK_TAGS or (region == BOILERPLATE and not in_text)
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        self._n_elements += 1
        self._n_open[tag] += 1
        self._open.append(
            Element(
                tag,
                is_block,
                (self._n_elements, *parent.lineage[:2]) if is_block else parent.lineage,
                _resolve_region(tag, region, parent) if is_block else parent.region,
                parent.outside if parent.region == BOILERPLATE else outer,
                parent.in_heading or tag in HEADINGS,
                parent.in_link or tag == "a" and "href" in attributes,
                parent.unread or tag in _SKIPPED_TAGS or bool(hidden),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread and (self._parts or data.strip()):
            self._parts.append(data)
            if element.in_link:
                self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(Block(text, self._n_linked / len(text), self._open[-1]))
            self._parts, self._n_linked = [], 0

    def _start_block(self, tag: str) -> None:
        if not self._open[-1].unread or self._open[-1].tag == "p":
            self.end_block()
            self._close("p")
        if tags_to_close := _IMPLIED_END_TAGS.get(tag):
            while not self._open[-1].is_block or self._open[-1].tag in tags_to_close:
                self._close(self._open[-1].tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            if self._open[-1].is_block and not self._open[-1].unread:
                self.end_block()
            self._n_open[self._open.pop().tag] -= 1


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Truncate numeric references: int() rejects thousands of digits; eight is already out of range.
    parser.feed(_LONG_CHARREF.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks
