"""Block features derived from each block's ancestors, text and position in the page.

No feature depends on the vocabulary of the text, so one model works for every language.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

from tallyhouse.llm.extraction.blocks import (
    HEADINGS,
    TEXT_TAGS,
    Block,
    Element,
    Page,
    parse_attributes,
)

# Keywords in tags, classes, ids and ARIA roles that indicate each page component.
HINT_WORDS = {
    "content": "article articlebody main content post entry story prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar logo",
    "footer": "footer foot contentinfo colophon copyright legal",
    "sidebar": "aside sidebar side rail widget widgets complementary",
    "teaser": "related recommended popular trending teaser more",
    "advert": "ad ads advert adverts advertisement advertising banner promo sponsor sponsored",
    "notice": "cookie cookies consent gdpr notice alert dialog alertdialog modal popup overlay",
    "form": "form search login signup subscribe newsletter",
    "share": "share sharing social tags",
    "byline": "byline meta author",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
}
_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_MAX_CACHE_KEY_LENGTH = 200
# Minimum number of characters for a block to count as prose rather than a name, date or label.
_MIN_LEAD_LENGTH = 40

# Edge types between a block and the previous block.
SAME_STYLE, SAME_BOX, APART = range(3)
NUM_EDGE_TYPES = 3


@dataclass(slots=True, eq=False)
class ElementContext:
    """The DOM context inherited by the blocks of an element.

    `furniture` holds the boilerplate hints. `box` is the container: the nearest layout element with
    multiple blocks. `wrapper` describes the outermost layout element that wraps only this block, or
    is empty if there is none. `series` describes the start of the nearest repeated element, which
    distinguishes comments from chapters.
    """

    ancestry: frozenset[str]
    furniture: frozenset[str]
    box: Element
    wrapper: str
    series: str


def build_element_contexts(page: Page) -> dict[Element, ElementContext]:
    offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    article_start = _find_article_start(page)
    root = page.elements[0]
    styles_and_hints = {
        element: _get_style_and_hints(element)
        for element in page.elements[1:]
        if element.last > element.first
    }
    sibling_counts = Counter(
        (element.parent, style) for element, (style, _) in styles_and_hints.items()
    )
    contexts = {root: ElementContext(frozenset(), frozenset(), root, "", "")}
    for element, (style, hints) in styles_and_hints.items():
        parent_context = contexts[element.parent]
        is_multi_block = element.last - element.first > 1
        # A class such as "has-sidebar" on a page-level wrapper does not describe the blocks in it.
        is_large = 2 * (offsets[element.last] - offsets[element.first]) > offsets[-1]
        if element.tag in ("html", "body") or is_large and element.holds(article_start):
            hints = hints & {"content"}
        if element.tag in TEXT_TAGS:
            container = parent_context.box
            wrapper = parent_context.wrapper
        elif is_multi_block:
            container, wrapper = element, ""
        else:
            container = parent_context.box
            wrapper = parent_context.wrapper or (style if element.tag != "td" else "")
        is_item = is_multi_block and (
            element.tag == "li" or sibling_counts[element.parent, style] > 1
        )
        contexts[element] = ElementContext(
            parent_context.ancestry.union(
                [f"in:{element.tag}"], [f"hint:{hint}" for hint in hints]
            ),
            parent_context.furniture | hints - {"content"},
            container,
            wrapper,
            (
                f"{element.tag},{_block_shape(page.blocks[element.first])}"
                if is_item
                else parent_context.series
            ),
        )
    return contexts


def extract_page_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and the type of its edge to the previous block."""
    if not page.blocks:
        return [], []
    context_by_element = build_element_contexts(page)
    contexts = [context_by_element[block.element] for block in page.blocks]
    outline = _Outline(page, contexts)
    features = [
        [
            *context.ancestry,
            *_text_features(block, page.title),
            *outline.place(index, context),
        ]
        for index, (block, context) in enumerate(zip(page.blocks, contexts))
    ]
    return features, [APART, *(_classify_edge(*pair) for pair in pairwise(contexts))]


class _Outline:
    """Reference points for a page's positional features.

    These are the container with the most prose (`_core`), the headline, and the container of the
    first prose block after the headline (`_lead`).
    """

    def __init__(self, page: Page, contexts: list[ElementContext]):
        self._blocks = page.blocks
        self._prose = Counter()
        self._by_wrapper = Counter()
        prose_scores, container_scores = [], Counter()
        for block, context in zip(page.blocks, contexts):
            score = (
                len(block.text)
                * (1.001 - block.linked)
                * (0.02 if context.furniture else 1)
            )
            self._prose[context.box] += score
            self._by_wrapper[context.box, context.wrapper] += score
            container_scores[context.box] += score * (0.4 if context.series else 1)
            prose_scores.append(score)
        self._core = max(container_scores, key=container_scores.get)
        headline_range = range(min(self._core.first + 3, self._core.last))
        self._headline = max(
            (i for i in headline_range if page.blocks[i].element.tag == "h1"),
            default=-1,
        )
        lead_range = range(self._headline + 1, len(prose_scores))
        self._lead = next(
            (
                contexts[i].box
                for i in lead_range
                if prose_scores[i] >= _MIN_LEAD_LENGTH
            ),
            self._core,
        )
        self._scopes = [
            self._with_headline(container) for container in (self._core, self._lead)
        ]
        self._of_box = {
            container: self._box_features(container) for container in self._prose
        }

    def place(self, index: int, context: ElementContext) -> list[str]:
        block = self._blocks[index]
        core = self._core
        has_boilerplate_hint = bool(context.furniture)
        core_side = (
            "before"
            if index < core.first
            else "within" if index < core.last else "after"
        )
        headline_side = (
            (index > self._headline) - (index < self._headline)
            if self._headline >= 0
            else None
        )
        near_core, near_lead = (scope.holds(index) for scope in self._scopes)
        wrapper_ratio = (
            self._by_wrapper[context.box, context.wrapper] / self._prose[context.box]
        )
        size_bucket = min(len(self._blocks).bit_length(), 4)
        return [
            *self._of_box[context.box],
            f"core:{core_side},{context.box is core},{near_core},{headline_side}",
            f"core:{core_side},{context.box is core},{near_core},{block.element.tag}",
            f"lead:{context.box is self._lead},{near_lead},{headline_side}",
            f"headline:{headline_side}",
            f"series:{context.series}",
            f"page:{size_bucket},{has_boilerplate_hint},{block.linked > 0.5}",
            f"end:{index == len(self._blocks) - 1},{size_bucket},{block.element.tag}",
            f"wrapper:{bool(context.wrapper)},{int(3.99 * wrapper_ratio)}",
            f"furniture:{has_boilerplate_hint}",
            f"furniture:{has_boilerplate_hint},{bool(context.wrapper)},{'hint:content' in context.ancestry}",
        ]

    def _box_features(self, container: Element) -> list[str]:
        core = self._core
        same_style = _get_style_and_hints(container)[0] == _get_style_and_hints(core)[0]
        return [
            f"share:{min(int(8 * (self._prose[container] / self._prose[core]) ** 0.5), 8)}",
            f"blocks:{min((container.last - container.first).bit_length(), 5)}",
            f"opens with:{_block_shape(self._blocks[container.first])}",
            f"like core:{container.parent is core.parent},{same_style},{container is core}",
            f"around core:{container.holds(core.first) and container is not core}",
            f"has headline:{container.holds(self._headline)}",
        ]

    def _with_headline(self, container: Element) -> Element:
        """Return the lowest common ancestor of the container and the headline, if there is one."""
        while self._headline >= 0 and not container.holds(self._headline):
            container = container.parent
        return container


def _find_article_start(page: Page) -> int:
    """Return the block index of the longest `h1`, else the first `main` or `article`, else -1."""
    h1_indices = [
        index for index, block in enumerate(page.blocks) if block.element.tag == "h1"
    ]
    landmarks = (
        element.first for element in page.elements if element.tag in ("main", "article")
    )
    return max(
        h1_indices,
        key=lambda index: len(page.blocks[index].text),
        default=next(landmarks, -1),
    )


def _block_shape(block: Block) -> str:
    return f"{block.element.tag},{len(block.text) < _MIN_LEAD_LENGTH}"


def _text_features(block: Block, title: str) -> list[str]:
    text, tag = block.text, block.element.tag
    length_bucket = min(len(text).bit_length(), 10)
    link_density_bucket = int(4 * block.linked + 0.75)
    ending = (
        "stop" if text[-1] in ".!?。！？" else "word" if text[-1].isalnum() else "other"
    )
    return [
        f"tag:{tag}",
        f"length:{length_bucket}",
        f"linked:{link_density_bucket}",
        f"linked:{link_density_bucket},{tag}",
        f"ending:{ending}",
        f"in title:{len(text) > 8 and title.startswith(text[:40])}",
        f"copyright:{'©' in text}",
    ]


def _classify_edge(previous: ElementContext, current: ElementContext) -> int:
    if previous.box is not current.box:
        return APART
    same_style = (
        previous.wrapper == current.wrapper and previous.furniture == current.furniture
    )
    return SAME_STYLE if same_style else SAME_BOX


def _get_style_and_hints(element: Element) -> tuple[str, frozenset[str]]:
    """Return the element's `tag.class` style key and the hints found in its tag and attributes."""
    parse = (
        _parse_style_and_hints_cached
        if len(element.attributes) <= _MAX_CACHE_KEY_LENGTH
        else _parse_style_and_hints
    )
    return parse(element.tag, element.attributes)


def _parse_style_and_hints(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    values = parse_attributes(attributes)
    # Ignore heading and paragraph ids, which are usually generated from the element's own text.
    if tag in HEADINGS or tag == "p":
        values.pop("id", None)
    names = (values.get(name, "") for name in _NAMING_ATTRIBUTES)
    words = [tag, *_NAME_WORD.findall(" ".join(names))]
    hints = frozenset(
        _HINT_BY_WORD[word] for word in map(str.lower, words) if word in _HINT_BY_WORD
    )
    return f"{tag}.{values.get('class', '')}", hints


_parse_style_and_hints_cached = lru_cache(1 << 14)(_parse_style_and_hints)
