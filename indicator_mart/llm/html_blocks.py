"""Parse an HTML page into text blocks and classify them based on the markup."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Truncate numeric character references to eight digits, which already exceeds the maximum code
# point. Python raises an error when parsing integers with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr html li main menu nav ol p pre section summary table td
    th tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th tr".split())

# Tags, roles and class/id keywords that identify an element as boilerplate or content.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo recommended related replies reply responses search share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = set("article articlebody content entry main post story".split())
_PAGE_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

UNMARKED, CONTENT, ARTICLE = range(3)


@dataclass(slots=True, eq=False)
class _Element:
    """An open HTML element. ``furniture`` is its nearest boilerplate ancestor, including itself."""

    tag: str = ""
    parent: "_Element | None" = None
    block_tag: str = ""
    zone: int = UNMARKED
    furniture: "_Element | None" = None
    in_header: bool = False
    in_link: bool = False

    def ancestry(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class _Block:
    text: str
    element: _Element


def extract_main_blocks(html: str) -> tuple[list[str], bool]:
    """Return the candidate main text blocks and whether the markup labels them as content.

    Selects the first zone (article, content, then unmarked) that contains the headline or at least
    a quarter of the text. Non-article zones are narrowed to the lowest common ancestor of the
    headline and the longest block.
    """
    blocks = _remove_boilerplate(list(_parse_blocks(html)))
    headlines = _find_headlines(blocks)
    for zone in (ARTICLE, CONTENT, UNMARKED):
        selected = [block for block in blocks if block.element.zone >= zone]
        if 4 * _total_text_length(selected) >= _total_text_length(blocks) or (
            len(selected) > 1 and headlines & set(selected)
        ):
            break
    if not selected:
        return [], False
    longest = max(
        selected, key=lambda block: 0 if block in headlines else len(block.text)
    )
    preceding = reversed(blocks[: blocks.index(longest)])
    headline = next((block for block in preceding if block in headlines), None)
    if headline and zone != ARTICLE:
        ancestors = set(headline.element.ancestry())
        container = next(
            element for element in longest.element.ancestry() if element in ancestors
        )
        selected = list(_iter_blocks_within(container, selected))
    if (
        headline
        and headline.element.block_tag == "h1"
        and headlines.isdisjoint(selected)
    ):
        selected.insert(0, headline)
    return [block.text for block in selected], zone != UNMARKED


def _total_text_length(blocks: list[_Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _iter_blocks_within(container: _Element, blocks: list[_Block]) -> Iterator[_Block]:
    """Yield the blocks inside ``container``, memoizing so each ancestor is visited only once."""
    is_inside = {container: True, None: False}
    for block in blocks:
        element, visited = block.element, []
        while element not in is_inside:
            visited.append(element)
            element = element.parent
        is_inside.update(dict.fromkeys(visited, is_inside[element]))
        if is_inside[element]:
            yield block


def _find_headlines(blocks: list[_Block]) -> set[_Block]:
    """Return all ``h1`` blocks, falling back to a page's only ``h2`` if it is near the start."""
    if h1_blocks := {block for block in blocks if block.element.block_tag == "h1"}:
        return h1_blocks
    h2_indices = [
        i for i, block in enumerate(blocks) if block.element.block_tag == "h2"
    ]
    is_title = len(h2_indices) == 1 and 4 * _total_text_length(
        blocks[: h2_indices[0]]
    ) < _total_text_length(blocks)
    return {blocks[h2_indices[0]]} if is_title else set()


def _remove_boilerplate(blocks: list[_Block]) -> list[_Block]:
    """Drop boilerplate blocks, except those in a page wrapper.

    A boilerplate element such as a form or ``sidebar-layout`` is treated as a wrapper if it has
    the most text and an ``h1``, and there is no ``h1`` outside the boilerplate.
    """
    groups = defaultdict(list)
    for block in blocks:
        groups[block.element.furniture].append(block)
    h1_containers = {
        block.element.furniture for block in blocks if block.element.block_tag == "h1"
    }
    largest = max(
        groups,
        key=lambda container: _total_text_length(groups[container]),
        default=None,
    )
    wrapper = (
        largest if largest in h1_containers and None not in h1_containers else None
    )
    return [block for block in blocks if block.element.furniture in (None, wrapper)]


def _parse_blocks(html: str) -> Iterator[_Block]:
    for fragments in _iter_block_fragments(html):
        element = next(
            (parent for _, parent in fragments if not parent.furniture), fragments[0][1]
        )
        fragments = [
            (fragment, parent)
            for fragment, parent in fragments
            if parent.furniture is element.furniture
        ]
        if element.in_header and (
            element.zone == UNMARKED or element.block_tag not in _HEADING_TAGS
        ):
            continue
        text = " ".join("".join([fragment for fragment, _ in fragments]).split())
        if element.zone != ARTICLE and element.block_tag != "h1":
            if sum(
                len(fragment.strip())
                for fragment, parent in fragments
                if parent.in_link
            ) > 0.6 * len(text):
                continue
        if text:
            yield _Block(text, element)


def _iter_block_fragments(html: str) -> Iterator[list[tuple[str, _Element]]]:
    """Yield (decoded text, element) pairs per block. Unclosed elements close with their parent."""
    current, open_counts, fragments = _Element(), Counter(), []

    def close_element(tag: str) -> _Element:
        for element in current.ancestry():
            open_counts[element.tag] -= 1
            if element.tag == tag:
                return element.parent

    parts = [*_MARKUP_PATTERN.split(html), None, "/", "html", ""]
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append((_decode_entities(text), current))
        if not tag:
            continue
        tag = tag.lower()
        if fragments and tag in _BLOCK_TAGS:
            yield fragments
            fragments = []
        if tag in _VOID_TAGS:
            if fragments and tag == "br":
                fragments.append((" ", current))
        elif closing_slash:
            if open_counts[tag]:
                current = close_element(tag)
        elif tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
            if current.block_tag == "p" and tag in _BLOCK_TAGS:
                current = close_element("p")
            if current.block_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS:
                current = close_element(tag)
            current = _create_element(tag, attributes, current)
            open_counts[tag] += 1


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text)


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    is_hidden, keywords = (
        _extract_hints(tag, attributes) if attributes else (False, set())
    )
    zone = CONTENT if tag == "main" or keywords & _CONTENT_KEYWORDS else UNMARKED
    element = _Element(
        tag,
        parent,
        block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
        zone=ARTICLE if tag == "article" else max(zone, parent.zone),
        furniture=None if tag == "main" else parent.furniture,
        in_header=tag != "main"
        and (parent.in_header or tag == "header" or "header" in keywords),
        in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS:
        element.furniture = element
    return element


def _extract_hints(tag: str, attributes: str) -> tuple[bool, set[str]]:
    """Return whether the element is hidden and, for block tags, its class, id and role keywords."""
    if tag in ("html", "body", "main"):
        return False, set()
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    # Ignore heading ids, which are usually just slugs of the heading text.
    keys = ("class",) if tag in _HEADING_TAGS else ("class", "id", "role", "itemprop")
    names = (
        " ".join(values.get(key, "") for key in keys).split()
        if tag in _BLOCK_TAGS
        else []
    )
    hint_text = " ".join(
        name for name in names if not name.startswith(_PAGE_MODIFIER_PREFIXES)
    )
    return is_hidden, {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)
    }
