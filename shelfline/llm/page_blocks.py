"""Parse an HTML page into text blocks and hashed subtrees, the only Python step of extraction."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

from xxhash import xxh3_64_intdigest

from shelfline.web.markup import ATTRIBUTE, MARKUP, VOID_TAGS, decode_entities

SUBTREES_SCHEMA = "array<struct<digest: long, slot: long, region: long>>"
LAYOUT_SCHEMA = (
    "blocks array<string>,"
    " subtrees array<struct<digest: long, first: int, stop: int, in_article: boolean>>"
)

# Block-level HTML elements, which delimit text blocks.
BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Treated as authored content rather than site layout, unless they have a class, id or role.
PROSE_TAGS = set(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td
    tfoot th thead tr ul""".split()
)
BREAK_TAGS = {"br", "hr"}
DOCUMENT_TAGS = {"html", "head", "body"}

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Elements whose content is never body text.
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget
    """.split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}

# Modifier classes such as ``has-sidebar`` or ``tag-social`` do not identify what an element is.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class _Element:
    """An HTML element spanning the blocks ``first`` to ``stop - 1``.

    ``path`` hashes the tag path from the root, and ``slot`` also includes class and id names.
    ``region`` is the slot of the nearest site layout element, which may be this one.
    ``prose`` counts the non-link characters in the element itself and its direct children.
    """

    tag: str
    path: int
    slot: int
    region: int
    first: int
    stop: int = 0
    silent: bool = False
    furniture: bool = False
    main: bool = False
    prose: int = 0
    children: list[int] = field(default_factory=list)


def page_layout(html: str) -> tuple[list[str | None], list[tuple[int, int, int, bool]]]:
    """Parse a page into ``LAYOUT_SCHEMA``. Blocks the markup puts outside the article are null."""
    tree = _Tree(html)
    content_mask = _flag_content_blocks(tree)
    article = _find_article(tree, content_mask)
    first, stop = (article.first, article.stop) if article else (0, len(content_mask))
    is_explicit = article is not None and (article.main or article.tag == "article")
    blocks = [
        (
            text
            if first <= i < stop and content_mask[i] and (is_explicit or not link_only)
            else None
        )
        for i, (text, link_only) in enumerate(zip(tree.blocks, tree.linked))
    ]
    texts = filter(None, blocks)
    # An element that only wraps the text may also contain parts of the site template.
    confident = is_explicit or (
        article is not None and 2 * article.prose > sum(map(len, texts))
    )
    subtrees = [
        (digest, start, end, confident and start < stop and first < end)
        for digest, _, _, start, end in tree.subtrees
    ]
    return blocks, subtrees


def page_subtrees(html: str) -> list[tuple[int, int, int]]:
    """Return a page's sorted, distinct (digest, slot, region) hashes as ``SUBTREES_SCHEMA``."""
    return sorted({subtree[:3] for subtree in _Tree(html).subtrees})


class _Tree:
    """A parsed page: its text blocks, and its block elements in post-order.

    A subtree's hash covers its tags, text and ancestor tags but not attributes, so a menu that
    highlights the current page still matches across pages. Unclosed elements end with their parent.
    """

    def __init__(self, html: str):
        self.blocks = []
        self.linked = []
        self.headlines = []
        self.elements, self.subtrees = [], []
        root = _Element("", 0, 0, 0, 0)
        self._open = [root]
        self._open_blocks = [root]
        self._depths = defaultdict(int)
        self._run, self._only_links = [], True
        tokens = [None, None, *MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))]
        for tag, attributes, text in zip(tokens[::3], tokens[1::3], tokens[2::3]):
            if tag and tag[0] == "/":
                self._close(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._open[-1].silent:
                self._run.append(decode_entities(text))
                if self._only_links and not self._depths["a"]:
                    self._only_links = not any(map(str.isalnum, self._run[-1]))
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self._open_blocks[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._open_blocks[-1].tag)
        if (tag in BLOCK_TAGS or tag in BREAK_TAGS) and not self._open[-1].silent:
            self._end_block()
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            return
        if attributes.endswith("/") and ATTRIBUTE.sub("", attributes).endswith("/"):
            return
        element = self._element(tag, attributes)
        self._open.append(element)
        self._depths[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _element(self, tag: str, attributes: str) -> _Element:
        names = ""
        words = set()
        hidden = False
        is_main = tag == "main"
        if attributes:
            attrs = {
                name.lower(): "".join(value)
                for name, *value in ATTRIBUTE.findall(attributes)
            }
            hidden = "hidden" in attrs or bool(
                HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
            # Ignore heading ids, which are generated from the heading text.
            name_attrs = (
                ("class", "role") if tag[1:].isdigit() else ("class", "id", "role")
            )
            if names := " ".join(attrs[name] for name in name_attrs if name in attrs):
                words = set(
                    map(
                        str.lower,
                        NAME_WORD_PATTERN.findall(
                            DESCRIPTIVE_CLASS_PATTERN.sub("", names)
                        ),
                    )
                )
                is_main |= attrs.get("role") == "main"
                names = SERIAL_NUMBER_PATTERN.sub("", names)
        in_article = (
            self._depths["article"] or self._depths["main"] or words & ARTICLE_WORDS
        )
        in_code = self._depths["pre"] or self._depths["code"]
        is_boilerplate = not is_main and (
            tag in BOILERPLATE_TAGS
            or not (in_code or words.isdisjoint(BOILERPLATE_WORDS))
            or ((tag == "header" or "header" in words) and not in_article)
        )
        is_inline_boilerplate = is_boilerplate and tag not in BLOCK_TAGS
        skip_text = (
            self._open[-1].silent
            or hidden
            or is_inline_boilerplate
            or tag in IGNORED_TAGS
        )
        parent = self._open_blocks[-1]
        path = xxh3_64_intdigest(tag.encode(), parent.path)
        slot = xxh3_64_intdigest(f"{tag} {names}".encode(), parent.slot)
        region = parent.region if tag in PROSE_TAGS and not names else slot
        first = len(self.blocks)
        return _Element(
            tag, path, slot, region, first, first, skip_text, is_boilerplate, is_main
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any elements still open inside it."""
        target_depth = self._depths[tag] - 1
        while 0 <= target_depth < self._depths[tag]:
            element = self._open.pop()
            if element.tag in BLOCK_TAGS:
                self._end_element(element)
            self._depths[element.tag] -= 1

    def _end_element(self, element: _Element) -> None:
        if not element.silent:
            self._end_block()
        self._open_blocks.pop()
        element.stop = len(self.blocks)
        if len(element.children) > 1:
            self._add_subtree(str(element.children), element, element.first)
        else:
            self._open_blocks[-1].children += element.children
        if element.children:
            self.elements.append(element)

    def _end_block(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            if self._depths["h1"]:
                self.headlines.append(len(self.blocks))
            self.blocks.append(text)
            self.linked.append(self._only_links and not self._depths["h1"])
            for ancestor in () if self.linked[-1] else self._open_blocks[-2:]:
                ancestor.prose += len(text)
            self._add_subtree(text, self._open_blocks[-1], len(self.blocks) - 1)
        self._run, self._only_links = [], True

    def _add_subtree(self, content: str, root: _Element, first: int) -> None:
        digest = xxh3_64_intdigest(content.encode(), root.path) >> 1
        self.subtrees.append(
            (digest, root.slot >> 1, root.region >> 1, first, len(self.blocks))
        )
        self._open_blocks[-1].children.append(digest)


def _flag_content_blocks(tree: _Tree) -> list[bool]:
    """Flag blocks outside boilerplate, exempting wrappers of a headline and most of the text."""
    mask = [True] * len(tree.blocks)
    offsets = [0, *accumulate(map(len, tree.blocks))]
    for element in tree.elements:
        if element.furniture:
            has_most_text = (
                2 * (offsets[element.stop] - offsets[element.first]) > offsets[-1]
            )
            if element.tag == "header" or not (
                has_most_text and _contains_any(element, tree.headlines)
            ):
                mask[element.first : element.stop] = [False] * (
                    element.stop - element.first
                )
    return mask


def _find_article(tree: _Tree, content_mask: list[bool]) -> _Element | None:
    """Find the explicitly marked article, or the smallest element with a headline and the body.

    The body is most of the prose, or its largest run of paragraphs if no sibling could continue it.
    """
    blocks = zip(tree.blocks, content_mask, tree.linked)
    offsets = [
        0,
        *accumulate(
            len(text) * (keep and not link_only) for text, keep, link_only in blocks
        ),
    ]
    headlines = [i for i in tree.headlines if content_mask[i]]

    def prose_fraction(element: _Element) -> float:
        return (offsets[element.stop] - offsets[element.first]) / max(offsets[-1], 1)

    explicit_candidates = [
        ((element.tag == "article", has_headline, prose_fraction(element)), element)
        for element in tree.elements
        if element.main or element.tag == "article"
        if (has_headline := _contains_any(element, headlines))
        or prose_fraction(element) >= 1 / 3
    ]
    if explicit_candidates:
        return max(explicit_candidates, key=lambda candidate: candidate[0])[1]
    prose_elements = (e for e in tree.elements if prose_fraction(e))
    body = max(prose_elements, key=lambda element: element.prose, default=None)
    slot_counts = Counter(element.slot for element in tree.elements)
    for element in tree.elements:
        if element.stop - element.first > 1 and _contains_any(element, headlines):
            has_body = element.first <= body.first and body.stop <= element.stop
            if prose_fraction(element) > 1 / 2 or (
                has_body and slot_counts[element.slot] == 1
            ):
                return element
    return None


def _contains_any(element: _Element, block_indices: list[int]) -> bool:
    return bisect_left(block_indices, element.first) < bisect_left(
        block_indices, element.stop
    )
