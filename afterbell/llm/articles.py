"""Article extraction using the page template of each host.

The template slot with the most text locates the article body. Everything in the element containing
that slot and the title is kept, except for static template text, repeated records such as comments,
and containers labelled as ads or other boilerplate.
"""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from afterbell.llm.markup import (
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    LAYOUT_WORDS,
    BOILERPLATE_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    BoilerplateLevel,
    Page,
)

# Down-weight comments and teasers, which can be longer than the article they follow.
_BOILERPLATE_WEIGHT = 0.1
# Boost text within a few blocks after the page title, allowing for a byline or lead in between.
_TITLED_WEIGHT = 3
_MAX_TITLE_DISTANCE = 4

_CONTAINER_TAGS = ("div", "section", "li", "article")
# Table and code blocks, which have their own containers within an article.
_TABLE_AND_CODE_TAGS = ("caption", "th", "td", "pre")
# A container starting with static text in one of these tags is an article section, as in a recipe.
_SECTION_LABEL_TAGS = ("h2", "h3", "caption", "th", "dt")
_MAX_LABEL_LENGTH = 30

# A boilerplate label has at least one word from the first set and no words outside the second.
_BOILERPLATE_LABEL_WORDS = BOILERPLATE_WORDS | set(
    "also latest more most paid popular readers recommended reply responses trending".split()
)
_LABEL_WORDS = _BOILERPLATE_LABEL_WORDS.union(
    LAYOUT_WORDS,
    "a by for from leave like may might news on our read say the this us you".split(),
)

# Text counts as prose if it ends in one of these characters or meets the minimum length.
_SENTENCE_ENDS = tuple('.!?…。！？"”')
_MIN_PROSE_CHARS = 60


@dataclass(frozen=True)
class Template:
    """The structure shared by a host's pages. If empty, only single-page heuristics apply.

    ``fixed`` holds the tokens of static template text, ``records`` holds the paths of repeated
    compound elements, and ``slots`` maps each path to its typical character count per page.
    """

    fixed: frozenset[int] = frozenset()
    records: frozenset[int] = frozenset()
    slots: Mapping[int, float] = field(default_factory=dict)


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all of their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _is_mostly_links(block: Block) -> bool:
    return block.element.tag != "p" and 5 * block.unlinked < len(block.text)


def _is_prose(block: Block) -> bool:
    return block.text.endswith(_SENTENCE_ENDS) or len(block.text) >= _MIN_PROSE_CHARS


def _is_boilerplate_label(label: Block) -> bool:
    """Return True for labels like "Sponsored" or "Share this", not "Method" or "Share price"."""
    words = set(re.findall(r"[^\W\d]+", label.text.lower()))
    return words <= _LABEL_WORDS and not _BOILERPLATE_LABEL_WORDS.isdisjoint(words)


def get_content_blocks(page: Page) -> list[Block]:
    """Return the page's blocks, excluding boilerplate elements and navigation links."""
    unlinked_chars: Counter[Element | None] = Counter()
    plain_item_margin: Counter[Element | None] = Counter()
    for block in page.blocks:
        unlinked_chars[block.element] += block.unlinked
        if block.element.tag == "li":
            plain_item_margin[block.element.parent] += (
                -1 if _is_mostly_links(block) else 1
            )
    for element in reversed(page.elements):
        unlinked_chars[element.parent] += unlinked_chars[element]
    # A form or "with-sidebar" wrapper around the main content is not itself boilerplate.
    wrappers = _with_ancestors(
        elem for elem in page.elements if elem.tag in ("main", "h1")
    )

    title_parents = {elem.parent for elem in page.elements if elem.tag == "h1"} - {
        page.elements[0]
    }
    positions = [block.place for block in page.blocks]
    offsets = [0, *accumulate(len(block.text) for block in page.blocks)]

    def is_article_part(element: Element) -> bool:
        """Check for a heading or prose section, even if its name suggests boilerplate."""
        if element.tag in HEADING_TAGS or element.furniture == BoilerplateLevel.SURELY:
            return element.tag in HEADING_TAGS
        start = bisect(positions, element.first)
        end = bisect(positions, element.last)
        if start < end and page.blocks[start].element.tag in HEADING_TAGS:
            is_section = not _is_boilerplate_label(page.blocks[start])
        else:
            is_section = element.tag in ("section", "p")
        return is_section and 3 * unlinked_chars[element] > 2 * (
            offsets[end] - offsets[start]
        )

    article_elements = set()
    article_headers = set()
    excluded = set()
    for element in page.elements:
        is_wrapper = (
            element in wrappers and 2 * unlinked_chars[element] > unlinked_chars[None]
        )
        in_article = element.parent in article_elements
        if (
            in_article
            or element.tag in ("article", "main")
            or (is_wrapper and element in title_parents)
        ):
            article_elements.add(element)
        if element.parent in excluded:
            excluded.add(element)
        elif element.tag == "header" and in_article:
            article_headers.add(element)
        elif element.tag in BOILERPLATE_TAGS:
            excluded.add(element)
        elif (
            element.furniture
            and not is_wrapper
            and not (in_article and is_article_part(element))
        ):
            excluded.add(element)
        elif element.parent in article_headers:
            article_headers.add(element)

    def is_content(block: Block) -> bool:
        if block.element.tag in HEADING_TAGS:
            return True
        if block.element in article_headers:
            return _is_prose(block) and not _is_mostly_links(block)
        # A list of mostly plain-text items is not a navigation menu.
        return (
            not _is_mostly_links(block) or plain_item_margin[block.element.parent] > 0
        )

    return [
        block
        for block in page.blocks
        if block.element not in excluded and is_content(block)
    ]


def _starts_article_section(label: Block) -> bool:
    """Return whether the container starting with this static label is an article section."""
    element = label.element
    in_section = element.tag in HEADING_TAGS and element.parent.tag == "section"
    return (
        in_section or element.tag in _SECTION_LABEL_TAGS
    ) and not _is_boilerplate_label(label)


def _find_boilerplate_elements(
    page: Page, content: list[Block], records: set[Element], template: Template
) -> set[Element]:
    """Find elements in repeated records, nested articles or containers starting with static text.

    These are comments, teasers and ads, unless the record or container is a titled article section.
    """
    title_ancestors = _with_ancestors(
        block.element for block in content if block.element.tag == "h1"
    )
    positions = [block.place for block in content]
    boilerplate = set()
    article_elements = {
        element for element in title_ancestors if element.tag == "article"
    }
    for element in page.elements:
        idx = bisect(positions, element.first)
        if element.parent in article_elements:
            article_elements.add(element)
        is_nested = (
            element.tag == "article"
            and element in article_elements
            and element not in title_ancestors
        )
        if is_nested or element.parent in boilerplate:
            boilerplate.add(element)
        elif (
            element.tag in _CONTAINER_TAGS
            and element not in title_ancestors
            and idx < len(positions)
        ):
            is_record = element in records and content[idx].element.tag != "h2"
            if (
                positions[idx] < element.last
                and page.tokens[positions[idx]] in template.fixed
            ):
                if not _starts_article_section(content[idx]):
                    boilerplate.add(element)
            elif is_record and element.tag != "section":
                boilerplate.add(element)
    return boilerplate


def _find_body_blocks(
    page: Page, blocks: list[Block], boilerplate: set[Element], template: Template
) -> list[Block]:
    """Return the blocks of the container path with the highest weighted text length."""
    container_paths: dict[Element, int] = {}
    for element in page.elements:
        container_paths[element] = (
            container_paths[element.parent]
            if element.tag in PROSE_TAGS
            else element.path
        )

    block_counts = Counter(block.element.path for block in blocks)
    scores: Counter[int] = Counter()
    paths_after_title: set[int] = set()
    for idx, block in enumerate(blocks):
        slot = block.element.path
        path = container_paths[block.element]
        length = (
            template.slots[slot] / block_counts[slot]
            if slot in template.slots
            else block.unlinked
        )
        scores[path] += length * (
            _BOILERPLATE_WEIGHT if block.element in boilerplate else 1
        )
        if block.element.tag == "h1":
            next_blocks = blocks[idx + 1 : idx + 1 + _MAX_TITLE_DISTANCE]
            paths_after_title.update(
                container_paths[other.element] for other in next_blocks
            )
    for path in paths_after_title:
        scores[path] *= _TITLED_WEIGHT

    # If exactly one article element contains the page title, restrict the search to it.
    title_ancestors = _with_ancestors(
        block.element for block in blocks if block.element.tag == "h1"
    )
    articles = [
        elem
        for elem in page.elements
        if elem.tag == "article" and elem in title_ancestors
    ]
    scope = articles[0] if len(articles) == 1 else page.elements[0]
    eligible = [
        block
        for block in blocks
        if scope.first < block.place < scope.last and block.unlinked
    ]
    best_path = max(
        (container_paths[block.element] for block in eligible),
        key=scores.get,
        default=None,
    )
    return [block for block in eligible if container_paths[block.element] == best_path]


def _find_article_records(
    page: Page, blocks: list[Block], body: list[Block], records: set[Element]
) -> set[Element]:
    """Find the article's records: all within the body, plus lists, tables and code at either end.

    At either end of the body, within the article's container, a comment or teaser is distinguished
    from a list item by having its own container or a second block type, such as a byline.
    """
    containers: dict[Element, Element] = {}
    enclosing_record: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in PROSE_TAGS else element
        )
        enclosing_record[element] = (
            element if element in records else enclosing_record[element.parent]
        )
    body_start = body[0].place
    body_end = body[-1].place
    body_containers = {containers[block.element] for block in body}
    body_containers.update(
        elem for elem in _ancestors(body[0].element) if elem.tag == "article"
    )
    start = min(elem.first for elem in body_containers)
    end = max(elem.last for elem in body_containers)

    slots: dict[Element, int] = {}
    excluded: set[Element] = set()
    for element in (block.element for block in blocks):
        record = enclosing_record[element]
        container = containers[element]
        if (
            record
            and element.tag not in _TABLE_AND_CODE_TAGS
            and container.tag not in _TABLE_AND_CODE_TAGS
        ):
            slot_differs = (
                element.tag != "li"
                and slots.setdefault(record, element.path) != element.path
            )
            if slot_differs or container not in body_containers:
                excluded.add(record)
    body_records = {elem for elem in records if body_start < elem.first < body_end}
    return body_records | {
        elem for elem in records - excluded if start < elem.first < end
    }


def _find_last_content_index(blocks: list[Block], last_block: Block) -> int:
    """Return the body's end position, including trailing tables and code in the same container."""
    container = next(
        elem for elem in _ancestors(last_block.element) if elem.tag not in PROSE_TAGS
    )
    limit = container.last if container.parent else 0
    positions = (
        block.place for block in blocks if block.element.tag in _TABLE_AND_CODE_TAGS
    )
    return max(
        (pos for pos in positions if last_block.place < pos < limit),
        default=last_block.place,
    )


def _find_title(blocks: list[Block], body: list[Block]) -> Block | None:
    """Return the last h1 up to the body's start, or else the highest-level heading just before."""
    preceding = [block for block in blocks if block.place <= body[0].place]
    if h1_blocks := [block for block in preceding if block.element.tag == "h1"]:
        return h1_blocks[-1]
    nearby = (
        preceding[-1:]
        if body[0].element.tag in HEADING_TAGS
        else preceding[-1 - _MAX_TITLE_DISTANCE :]
    )
    headings = (
        block for block in reversed(nearby) if block.element.tag in HEADING_TAGS
    )
    # The heading's parent must contain the body, or the heading may belong to other content.
    candidates = (
        block for block in headings if block.element.parent.last > body[0].place
    )
    return min(candidates, key=lambda heading: heading.element.tag, default=None)


def _find_article_container_blocks(
    blocks: list[Block], body: list[Block], is_known: bool
) -> list[Block]:
    """Return the blocks in the article or main element, or else in the one holding title and body.

    If the template ``is_known``, the blocks are page-specific, so all in that element are included.
    Otherwise, loose text is indistinguishable from site boilerplate and only prose is included.
    """
    first, last, title = (
        body[0].place,
        _find_last_content_index(blocks, body[-1]),
        _find_title(blocks, body),
    )
    # Skip sections, paragraphs and lists, since each holds only part of an article.
    ancestors = [
        elem
        for elem in _ancestors(body[0].element)
        if elem.last > last and elem.tag != "section" and elem.tag not in PROSE_TAGS
    ]
    container = next(
        elem for elem in ancestors if elem.first < (title or body[0]).place
    )
    semantic_containers = [elem for elem in ancestors if elem.tag == "article"]
    nearby = (container, container.parent) if is_known else (container,)
    semantic_containers += [
        elem for elem in ancestors if elem.tag == "main" and elem in nearby
    ]
    if semantic_containers:
        first, last = semantic_containers[0].first, semantic_containers[0].last
    elif title and (
        is_known or (container.parent and title.element.parent is container)
    ):
        first = title.place
        # The container holding the title and body may be only the first of several in the article.
        outer = (
            container.parent
            if is_known and container is ancestors[0] and container.parent
            else container
        )
        for block in blocks:
            has_prose_tag = block.element.tag in PROSE_TAGS
            if block.place < container.last and (
                has_prose_tag or (is_known and container.parent)
            ):
                last = max(last, block.place)
            elif block.place < outer.last and has_prose_tag and _is_prose(block):
                last = max(last, block.place)
    preceding = [block for block in blocks if block.place < first][
        -_MAX_TITLE_DISTANCE:
    ]
    return [title] * (title in preceding) + [
        block for block in blocks if first <= block.place <= last
    ]


def _add_section_labels(
    page: Page, article_blocks: list[Block], static_blocks: Iterable[Block]
) -> list[Block]:
    """Restore static labels that precede article text, and drop headings of removed boilerplate."""

    def is_label(block: Block) -> bool:
        tag = block.element.tag
        is_short = (
            tag == "p" and len(block.text) <= _MAX_LABEL_LENGTH and not _is_prose(block)
        )
        return tag in HEADING_TAGS or tag in _SECTION_LABEL_TAGS or is_short

    static_labels = (
        block
        for block in static_blocks
        if block.place > article_blocks[0].place and is_label(block)
    )
    labels = {block for block in static_labels if not _is_boilerplate_label(block)}
    candidates = labels.union(article_blocks)
    selected = []
    is_selected = False
    for block in reversed(page.blocks):
        needs_content = block in labels or (
            block.element.furniture and block.element.tag in HEADING_TAGS
        )
        if is_selected := block in candidates and (is_selected or not needs_content):
            selected.append(block)
    return selected[::-1]


def extract_article_blocks(page: Page, template: Template) -> list[Block]:
    """Extract the article's title, content blocks and section labels from a page."""
    content = get_content_blocks(page)
    containers = (
        element for element in page.elements if element.tag in _CONTAINER_TAGS
    )
    records = {
        container for container in containers if container.path in template.records
    }
    boilerplate = _find_boilerplate_elements(page, content, records, template)
    blocks = [
        block for block in content if page.tokens[block.place] not in template.fixed
    ]
    if not (body := _find_body_blocks(page, blocks, boilerplate, template)):
        return []
    core_body = [block for block in body if block.element not in boilerplate]
    if (
        records
        and core_body
        and (article_records := _find_article_records(page, blocks, core_body, records))
    ):
        boilerplate = _find_boilerplate_elements(
            page, content, records - article_records, template
        )
    if clean_body := [block for block in body if block.element not in boilerplate]:
        body, blocks = clean_body, [
            block for block in blocks if block.element not in boilerplate
        ]
    static_blocks = (
        block for block in content if page.tokens[block.place] in template.fixed
    )
    article_blocks = _find_article_container_blocks(
        blocks, body, is_known=bool(template.slots)
    )
    return _add_section_labels(
        page,
        article_blocks,
        (block for block in static_blocks if block.element not in boilerplate),
    )
