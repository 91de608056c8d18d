"""Extract articles from web pages by inferring each host's template from all of its pages.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens that
occur equally often on every page of a host form an equivalence class. The frequent classes that are
consistently ordered and properly nested make up the template. The gaps between their tokens are
slots for page content, and the slots around the one with the most text hold the article.

A token's occurrence vector is never materialized. It is reduced to a sum of hashes, which supports
partial aggregation, so even a very large host's pages are never shuffled to a single task.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lower,
    regexp_extract,
    struct,
    to_json,
    when,
    xxhash64,
)

from afterbell.functions.sql import summarize, unused_name
from afterbell.llm.articles import Template, extract_article_blocks, get_content_blocks
from afterbell.llm.batches import with_text_columns, map_batches, iter_text_slices
from afterbell.llm.columns import utf8
from afterbell.llm.markup import Page, is_text_token
from afterbell.operators.skew import salted_join
from afterbell.schemas import to_ddl, columns_of_type
from afterbell.sources.scratch import materialize

# Maximum fraction of its pages on which a valid class may be out of order or cross another class.
_TOLERANCE = 0.1
# A host is treated as all boilerplate unless some slot averages this many page-specific characters.
_MIN_ARTICLE_LENGTH = 40

_STAT_COLUMNS = ("pages", "sound", "repeats", "own", "common")


def _parse_page(html: bytes) -> Page:
    return Page(html.decode("utf-8-sig", errors="replace"))


def _host_hash() -> Column:
    """Return a hash of the lowercased host in ``url``, or null if there is no host."""
    host = lower(
        regexp_extract("url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    return when(host != "", xxhash64(host))


def _join_by_host(
    pages: DataFrame, host_col: str, lookup: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Left-join pages to a per-host ``lookup``. Broadcast it if small, otherwise salt the join."""
    lookup = materialize(lookup.withColumnRenamed("host", host_col), "hosts")
    estimated_bytes = lookup.agg(F.sum(length(to_json(struct("*"))))).first()[0] or 0
    if estimated_bytes <= broadcast_bytes:
        return pages.join(broadcast(lookup), host_col, "left")
    return salted_join(pages, lookup, [host_col], "url, html", "left")


def _token_counts(htmls: list[bytes]) -> tuple[list, list]:
    pages = [_parse_page(html) for html in htmls]
    content_hashes = (
        sum(page.tokens[block.place] for block in get_content_blocks(page))
        for page in pages
    )
    counts = [list(Counter(page.tokens).items()) for page in pages]
    return [content_hash // 4 % 64 for content_hash in content_hashes], counts


def find_frequent_classes(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the ``host`` and ``tokens`` of each equivalence class that meets the minimum support.

    Pages with duplicate content count once towards ``min_pages``. A class is no larger than a page.
    """
    schema = "content int, counts array<struct<token: long, n: int>>"
    pages_with_id = pages.withColumn("page", F.hash("url", "html"))
    token_counts = with_text_columns(pages_with_id, schema, _token_counts, "html")
    token_stats = summarize(
        token_counts.selectExpr("host", "page", "content", "inline(counts)"),
        ["host", "token"],
        support="count(*)",
        vector="sum(hash(page, n))",
        contents="bit_count(bit_or(shiftleft(1L, content)))",
    ).where(col("contents") >= min_pages)
    classes = summarize(
        token_stats, ["host", "support", "vector"], tokens="collect_list(token)"
    )
    classes = materialize(classes, "token-classes")
    # Every page has the root element, so the maximum support is the host's page count.
    page_counts = summarize(classes, ["host"], pages="max(support)")
    with_page_counts = salted_join(classes, page_counts, ["host"], "vector")
    return with_page_counts.where(col("support") >= min_share * col("pages")).select(
        "host", "tokens"
    )


class _ClassMatch(NamedTuple):
    """A class matched on one page: its token order, validity (``sound``) and whether it repeats."""

    tokens: tuple[int, ...]
    sound: bool
    repeats: bool


def _match_classes(
    tokens: list[int], classes: list[list[int]]
) -> Iterator[_ClassMatch]:
    """Match the classes that contain tags against one page, checking their order and nesting.

    A class is ``sound`` if all its occurrences have the same token order and each lies within one
    slot of the enclosing class. A class that is still open at the next token of an outer class
    crosses that class and is misnested.
    """
    tag_classes = [
        members for members in classes if not all(map(is_text_token, members))
    ]
    class_by_token = {
        token: class_id
        for class_id, members in enumerate(tag_classes)
        for token in members
    }
    seen_tokens: dict[int, list[int]] = defaultdict(list)
    open_classes: list[int] = []
    misnested: set[int] = set()
    for token in filter(class_by_token.__contains__, tokens):
        class_id = class_by_token[token]
        position = len(seen_tokens[class_id]) % len(tag_classes[class_id])
        seen_tokens[class_id].append(token)
        if class_id in misnested:
            continue
        if not position:
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            misnested.add(open_classes.pop())
        if position + 1 == len(tag_classes[class_id]):
            open_classes.pop()
    for class_id, sequence in seen_tokens.items():
        order = sequence[: len(tag_classes[class_id])]
        is_ordered = len(set(order)) == len(
            tag_classes[class_id]
        ) and sequence == order * (len(sequence) // len(order))
        yield _ClassMatch(
            tuple(order),
            is_ordered and class_id not in misnested,
            len(sequence) > len(order),
        )


def _compute_page_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Aggregate ``_STAT_COLUMNS`` by host, slot and tokens for each slice of pages.

    There are three kinds of rows:

    * null slot: the tokens are a class, in the order observed;
    * a slot and one token: a frequent text, whose characters count towards ``common``;
    * a slot and no tokens: page-specific text, whose characters count towards ``own``.
    """
    for htmls, hosts, host_classes in iter_text_slices(batches):
        stats: dict[tuple, Counter[str]] = defaultdict(Counter)
        for html, host, classes in zip(
            htmls, hosts.to_pylist(), host_classes.to_pylist()
        ):
            page = _parse_page(html)
            frequent_tokens = {token for members in classes for token in members}
            for tokens, is_sound, repeats in _match_classes(page.tokens, classes):
                stats[host, None, tokens].update(
                    pages=1, sound=int(is_sound), repeats=int(repeats)
                )
            filled_slots: set[int] = set()
            for block in get_content_blocks(page):
                slot, token = block.element.path, page.tokens[block.place]
                if token in frequent_tokens:
                    stats[host, slot, (token,)]["common"] += len(block.text)
                elif slot in frequent_tokens:
                    stats[host, slot, ()]["own"] += block.unlinked
                filled_slots.add(slot)
            for slot in filled_slots & frequent_tokens:
                stats[host, slot, ()]["pages"] += 1
        if rows := [
            (*key, *(counts[name] for name in _STAT_COLUMNS))
            for key, counts in stats.items()
        ]:
            yield tuple(zip(*rows))


def _select_valid_classes(page_stats: DataFrame) -> DataFrame:
    """Return the text tokens (``bound``) and record start tokens of each host's valid classes."""
    orderings = summarize(
        page_stats.where("slot IS NULL"),
        ["host", "tokens"],
        pages="sum(pages)",
        sound="sum(sound)",
        repeats="sum(repeats)",
    )
    classes = summarize(
        orderings,
        ["host", "array_min(tokens) AS name"],
        pages="sum(pages)",
        usual="max(struct(sound, repeats, tokens))",
    )
    valid_classes = classes.where(f"usual.sound >= {1 - _TOLERANCE} * pages").select(
        "host", "usual.*"
    )
    return summarize(
        valid_classes,
        ["host"],
        bound="flatten(collect_list(filter(tokens, token -> token % 2 = 1)))",
        records="collect_list(IF(repeats > 0 AND size(tokens) > 2, tokens[0], NULL))",
    )


def infer_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.05,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per ``host`` that has a ``template``, with the ``articles.Template`` fields.

    A frequent text belongs to the template if its slot rarely contains anything else. In the slot
    with the most page-specific text, frequent text must instead be a minority of the content and
    share a valid class with tags, since a line or story repeated across many articles is still
    article content.
    """
    host_pages = pages.select(
        _host_hash().alias("host"), "url", utf8("html").alias("html")
    ).dropna()
    frequent_classes = find_frequent_classes(host_pages, min_pages, min_share)
    classes_by_host = summarize(
        frequent_classes, ["host"], classes="collect_list(tokens)"
    )
    with_classes = _join_by_host(
        host_pages, "host", classes_by_host, broadcast_bytes
    ).where("classes IS NOT NULL")
    schema = f"host long, slot long, tokens array<long>, {to_ddl(columns_of_type('long', *_STAT_COLUMNS))}"
    partial_stats = map_batches(
        with_classes.select("html", "host", "classes"), schema, _compute_page_stats
    )
    page_stats = materialize(partial_stats, "template-tallies")

    slot_stats = summarize(
        page_stats.where("slot IS NOT NULL"),
        ["host", "slot"],
        own="sum(own)",
        common="sum(common)",
        pages="sum(pages)",
        texts="collect_set(get(tokens, 0))",
    )
    host_stats = summarize(
        slot_stats,
        ["host"],
        most="max(own)",
        fullest="max(own / pages)",
        slots="collect_list(struct(slot, own, common, pages, texts))",
    )
    fixed_texts_expr = """CASE WHEN s.own < most AND 9 * s.own < s.common THEN s.texts
                    WHEN s.own > s.common THEN array_intersect(s.texts, bound)
                    ELSE array() END"""
    template_expr = f"""struct(
        flatten(transform(slots, s -> {fixed_texts_expr})) AS fixed,
        records,
        transform(slots, s -> struct(s.slot AS slot, s.own / s.pages AS usual)) AS slots)"""
    article_hosts = host_stats.where(col("fullest") >= _MIN_ARTICLE_LENGTH).join(
        _select_valid_classes(page_stats), "host"
    )
    return article_hosts.selectExpr("host", f"{template_expr} AS template")


def _extract_article_texts(
    htmls: list[bytes], hosts: pa.Array, stored: pa.Array
) -> list[list[bytes]]:
    template_cache: dict[int | None, Template] = {}
    texts = []
    for html, host, template_row in zip(htmls, hosts.to_pylist(), stored):
        if host not in template_cache and template_row.is_valid:
            fixed, records, slots = template_row.as_py().values()
            avg_slot_lengths = {entry["slot"]: entry["usual"] for entry in slots}
            template_cache[host] = Template(
                frozenset(fixed), frozenset(records), avg_slot_lengths
            )
        blocks = extract_article_blocks(
            _parse_page(html), template_cache.get(host) or Template()
        )
        texts.append(
            "\n\n".join(block.text for block in blocks).encode(errors="replace")
        )
    return [texts]


def extract_articles(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.05,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, using the template of its ``url``'s host.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A token class is frequent if it occurs on at least ``min_pages`` distinct pages
    and ``min_share`` of the host's pages. Templates are broadcast if their total size is within
    ``broadcast_bytes``; otherwise a salted join is used.

    A page with a null url, or whose host has too few distinct pages, has no template and is
    extracted from its own markup alone. Null html is treated as empty, and a page without an
    article gets empty text. If containers tie on content, the first is used. Duplicate rows are
    preserved, pages are never truncated, and empty input gives empty output. An existing ``text``
    column is replaced; other columns pass through.
    """
    host_col = unused_name("host")
    template_col = unused_name("template")
    inferred = infer_templates(pages, min_pages, min_share, broadcast_bytes)
    templates = inferred.toDF("host", template_col)
    joined = _join_by_host(
        pages.withColumn(host_col, _host_hash()), host_col, templates, broadcast_bytes
    )
    extracted = with_text_columns(
        joined,
        "text string",
        _extract_article_texts,
        utf8("html"),
        host_col,
        template_col,
    )
    return extracted.drop(host_col, template_col)
