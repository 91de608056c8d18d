"""Tests for article extraction on synthetic sites with known article text."""

import re
from collections import Counter, defaultdict
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from afterbell.llm.articles import Template, extract_article_blocks
from afterbell.llm.html_templates import extract_articles, find_frequent_classes
from afterbell.llm.markup import Page
from tests.llm.texts import CLASHING_COLUMNS, sort_rows, make_text

COMMON_LINE = "A line that half of all the articles really do contain."


def make_paragraphs(seed):
    paragraphs = [
        make_text(100 * seed + n, 8 + seed * n % 40) for n in range(1 + seed % 6)
    ]
    return [*paragraphs, COMMON_LINE] if seed % 2 else paragraphs


def make_paragraphs_html(seed):
    return "".join(f"<p>{paragraph}</p>" for paragraph in make_paragraphs(seed))


def make_comments_html(seed, css_class):
    comments = (
        f"<div class={css_class}><div class=by>user{seed}{n}</div><p>{make_text(-9 * seed - n, 50)}</div>"
        for n in range(seed % 4)
    )
    return "".join(comments)


def semantic_site(seed):
    return f"""<!DOCTYPE html><head><title>Title {seed}</title><script>x = "</p><p>no";</script>
        <body class="has-sidebar"><form><header><h1>The Daily Example</h1></header>
        <nav><a href=/>Home</a></nav><main><article><header><h1>Title {seed}</h1>By someone</header>
        <div class="adSlot">{make_text(-seed, 90)}</div>{make_paragraphs_html(seed)}<footer>Tags</footer></article>
        <section id="comments">{make_comments_html(seed, "entry")}</section></main></form>"""


def anonymous_site(seed):
    """Build a page with no semantic markup, so only comparing pages reveals the boilerplate."""
    return f"""<html><body><div class="k1">{make_text(77, 300)}</div>
        <div class="k2">{make_text(-seed, 12)}</div>
        <div class="k3 post-{seed}"><h1>Title {seed}</h1>
        <div class="k7"><h4>Paid for</h4><p>{make_text(-seed - 50, 20)}</div>{make_paragraphs_html(seed)}
        <div class="k4">Offer number {seed % 2} ends soon</div><p>Thanks for reading us.</p></div>
        <div class="k5"><h3>Readers say</h3>{make_comments_html(seed, "k6")}</div></body></html>"""


def bare_site(seed):
    return f"""<div>{make_text(79, 99)}</div><div>{make_text(-seed, 9)}</div>
        <div><h1>Title {seed}</h1><div>{make_paragraphs_html(seed)}</div></div><div><ul><li>{make_text(80, 9)}"""


def table_site(seed):
    body = "<br>\n<br>".join(make_paragraphs(seed))
    return f"""<table><tr><td class=l><a href=1>{make_text(seed + 7, 200)}</a><td class=m>
        <h1>Title {seed}</h1>{body}<tr><td class=f>{make_text(78, 150)}</table>"""


def make_article_text(seed):
    return "\n\n".join([f"Title {seed}", *make_paragraphs(seed)])


def make_pages_df(spark, rows):
    columns = [pa.array([row[n] for row in rows], pa.string()) for n in range(2)]
    df = spark.createDataFrame(pa.table(columns, names=["url", "html"])).repartition(3)
    return df.withColumns(dict.fromkeys([*CLASHING_COLUMNS, "text"], lit("extra")))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_templates_extract_only_article_text(spark, broadcast_bytes):
    sites = {
        "a.example": semantic_site,
        "B.example:80": anonymous_site,
        "c.example": table_site,
    }
    sites["d.example"] = bare_site
    rows = [
        (f"https://{host}/{seed}", site(seed), make_article_text(seed))
        for host, site in sites.items()
        for seed in [*range(1, 25), *[5] * 12]
    ]
    rows += [
        (f"http://copies.example/{n}", semantic_site(3), make_article_text(3))
        for n in range(9)
    ]
    rows += [
        (url, semantic_site(2), make_article_text(2))
        for url in ("http://single.example", None)
    ]
    rows += [
        ("https://a.example/null", None, ""),
        ("https://c.example/", "", ""),
        (None, None, ""),
    ]
    articles_df = extract_articles(
        make_pages_df(spark, rows), broadcast_bytes=broadcast_bytes
    )
    assert sort_rows(articles_df.select("url", "text", "host").collect()) == sort_rows(
        (url, text, "extra") for url, _, text in rows
    )


def make_manual_page(seed, tag, last_section):
    """Return the HTML and article text of a page with prose, lists, code blocks and comments."""
    section_formats = {
        "prose": ("{}", "<p>{}</p>"),
        "list": ("<ul>{}</ul>", "<li><p>{}</p></li>"),
        "listing": ("{}", "<div class=code><pre>{}</pre></div>"),
    }
    html = f"<h1>Title {seed}</h1>"
    texts = [f"Title {seed}"]
    for index, kind in enumerate(["prose", "list", "listing", "prose", last_section]):
        section_texts = [
            make_text(1000 * seed + 10 * index + n, 20)
            for n in range(1 + seed % (index + 2))
        ]
        wrapper_format, item_format = section_formats[kind]
        html += wrapper_format.format("".join(map(item_format.format, section_texts)))
        texts += section_texts
    replies = (
        f"<li><p class=by>u{seed}{n}<p>{make_text(-seed, 9 + n)}</li>"
        for n in range(seed % 7)
    )
    html += f"{make_comments_html(seed, 'k6')}<ol class=k8>{''.join(replies)}</ol>"
    return f"<{tag} class=k3>{html}</{tag}>", "\n\n".join(texts)


def test_inferred_template_keeps_lists_and_code_blocks_but_drops_comments(spark):
    rows = [
        (
            f"https://{tag}.{last_section}.example/{seed}",
            *make_manual_page(seed, tag, last_section),
        )
        for tag in ("article", "div")
        for last_section in ("prose", "list", "listing")
        for seed in range(1, 25)
    ]
    articles_df = extract_articles(make_pages_df(spark, rows)).select("url", "text")
    assert sort_rows(articles_df.collect()) == sort_rows(
        (url, text) for url, _, text in rows
    )


# TITLE, SHORT and LONG are placeholders for article text; AD, TALK and NAMED for boilerplate.
LAYOUTS = {
    "topics": """<article><h1>TITLE</h1><p>LONG<p>LONG</p>AD
        <section id=related-work><h2>Related work</h2><p>SHORT</section>
        <section id=social-security><h2>SHORT</h2><p>SHORT</section>TALK</article>""",
    "anchors": """<article><h1>TITLE</h1><p>LONG</p><h2 id=share-price>Share price</h2><p>LONG</p>
        AD<h2 id=cookies>SHORT</h2><p>LONG</p><h2 id=comments>Comments</h2>TALK</article>""",
    "recipe": """<article><h1>TITLE</h1><p>LONG</p>
        <section><h2>Ingredients</h2><ul><li>SHORT<li>SHORT</ul></section>AD
        <section><h2>Method</h2><p>SHORT</section></article>TALK""",
    "boxes": """<div class=k1><h1>TITLE</h1><div class=k2><h3>You need</h3><ul><li>SHORT</ul></div>
        <div class=k3><h3>Steps</h3><p>LONG<p>LONG</div>AD
        <table><tr><th>Energy<th>Fat<tr><td>SHORT<td>SHORT</table>TALK</div>""",
    "sections": """<main><section class=opening><h1>TITLE</h1><p>LONG<p>LONG</section>AD
        <section class=middle><h2>SHORT</h2><p>SHORT</section>
        <section class=ending><p>SHORT</section>TALK</main>""",
    "parts": """<div class=story><h1>TITLE</h1><div class=intro><p>SHORT</div>AD
        <div class=body><p>LONG<p>LONG</div><div class=closing>SHORT</div></div>TALK""",
    "flat": """<h1>TITLE</h1><div class=intro><p>SHORT</div><div class=body><p>LONG<p>LONG</div>
        AD<div class=closing><p>SHORT</div>TALK""",
    "lead": """<article><header><h1>TITLE</h1><p>SHORT.</p><time></time></header>AD
        <p>LONG<p>LONG</p></article>TALK""",
    "opening": """<div id=k1><div class=intro><h1>TITLE</h1><p>LONG<p>LONG<p>LONG</div>
        <div class=body><p>LONG</div>AD<div class=closing><p>SHORT.</div>TALK</div>""",
    "subtitle": """<div class=post><h2>TITLE</h2><div class=intro><p>SHORT</div>
        <div class=text><p>LONG<p>LONG</div><div class=closing><p>SHORT</div></div>TALK""",
    "labels": """<article><h1>TITLE</h1><p>LONG</p><h4>Ingredients</h4><ul><li>SHORT</ul>AD
        <p><b>Method</b><p>LONG</p>NAMED</article>""",
}


def render_layout(layout, seed):
    seeds = count(1000 * seed)
    lengths = {"TITLE": 4, "SHORT": 7, "LONG": 40}
    article_html = re.sub(
        "TITLE|SHORT|LONG",
        lambda match: make_text(next(seeds), lengths[match[0]]),
        layout,
    )
    texts = (
        " ".join(part.split())
        for part in re.split("<[^>]*>|AD|TALK|NAMED|Comments", article_html)
    )
    ads = f"<div class=ad-banner><p>{make_text(-seed, 30)}</div>"
    ads += f"<div class=k7><h3>Sponsored</h3><p>{make_text(-seed - 50, 20)}</div>"
    html = article_html.replace("AD", ads).replace("<time>", f"<time>{seed} May")
    boilerplate = f"<section class=comments-thread><h2>What you think</h2><p>{make_text(seed, 9)}</section>"
    boilerplate += f"<section id=jp-related><h2>Related posts</h2><p>{make_text(seed, 8)}</section>"
    html = html.replace("NAMED", boilerplate)
    html = html.replace(
        "TALK",
        f"<div class=k5><h3>Readers say</h3>{make_comments_html(seed, 'k6')}</div>",
    )
    html = f"<div class=k0>{make_text(77, 30)}</div>{html}<div class=k9><p>{make_text(78, 30)}</div>"
    return html, "\n\n".join(filter(None, texts))


def test_keeps_all_article_sections_and_drops_comments_and_ads(spark):
    rows = [
        (f"https://{name}.example/{seed}", *render_layout(layout, seed))
        for name, layout in LAYOUTS.items()
        for seed in range(1, 13)
    ]
    articles_df = extract_articles(make_pages_df(spark, rows)).select("url", "text")
    assert dict(articles_df.collect()) == {url: text for url, _, text in rows}


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    sites = [semantic_site, anonymous_site, table_site]
    expected = set()
    for host, site in enumerate(sites):
        counts, classes = [
            Counter(Page(site(seed)).tokens) for seed in range(20)
        ], defaultdict(set)
        for token in set().union(*counts):
            classes[tuple(page[token] for page in counts)].add(token)
        frequent_classes = (
            tokens for vector, tokens in classes.items() if vector.count(0) <= 15
        )
        expected.update((host, frozenset(tokens)) for tokens in frequent_classes)
    rows = [
        (f"{host}/{n}", site(n)) for host, site in enumerate(sites) for n in range(20)
    ]
    pages_df = make_pages_df(spark, rows).selectExpr(
        "int(left(url, 1)) AS host", "url", "binary(html)"
    )
    actual = find_frequent_classes(pages_df, min_pages=3, min_share=0.25).collect()
    assert {(row.host, frozenset(row.tokens)) for row in actual} == expected


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("no markup at all", ["no markup at all"]),
        ("<p>a&amp;b &lt;i&gt; &#233;&#x80A1;&nbsp;\n c", ["a&b <i> é股 c"]),
        (
            "<P>un<B>cut</b> <a href='x>y'>link</a><br>line<p>1 < 2",
            ["uncut link line", "1 < 2"],
        ),
        ("<p>a<!-- <p>b --><style>c</style><span hidden>d</span></p><script>e", ["a"]),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d</table></article>",
            list("abcd"),
        ),
        ("<article><pre>x <span class=comment># why</span></pre>", ["x # why"]),
        ("<nav>menu</nav><form><p>sign up</form><footer>legal</footer>", []),
        ("<p>cut off <a href='", ["cut off"]),
        ("<h1>Outside</h1><article><p>the body</article>", ["Outside", "the body"]),
    ],
)
def test_falls_back_to_markup_without_a_template(html, blocks):
    assert [
        block.text for block in extract_article_blocks(Page(html), Template())
    ] == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>one <span hidden>no <span>no</span> no</span>block", ["one block"]),
        ("<p>a <span hidden>never closed<p>b", ["a", "b"]),
        (
            "<p>a <svg><svg><text>no</text></svg><text>no</text></svg>b <svg/>c",
            ["a b c"],
        ),
        ("<div><button>Menu</div><article><p>a<p>b</article>", ["a", "b"]),
        ("<form><select><option>no<option>no</form><p>a", ["a"]),
        ("<p>a <video><source src=x><p>Cannot be played</p></video>b", ["a b"]),
        (
            "<div>a <template><div>no</div><script>'</template>'</script>no</template>b",
            ["a b"],
        ),
    ],
)
def test_controls_and_hidden_elements_do_not_split_or_drop_article_text(html, blocks):
    assert [
        block.text for block in extract_article_blocks(Page(html), Template())
    ] == blocks


@pytest.mark.parametrize(
    ("html", "ending"),
    [
        ("<div><h1>Title</h1><p>{}<table><tr><td>a<td>b</table></div>", ["a", "b"]),
        (
            "<div><h1>Title</h1><p>{}<div class=code><pre>x = 1</pre></div></div>",
            ["x = 1"],
        ),
        ("<h1>Title</h1><p>{}<table><tr><td>Imprint</table>", []),
        ("<div class=post><h2>Title</h2><div class=text><p>{}</div></div>", []),
        (
            "<div><h3>News</h3><article><h1>Title</h1><div><p>{}</div></article></div>",
            [],
        ),
        ("<article class='post tag-social'><h2>Title</h2><p>{}</article>", []),
        (
            "<div class=has-sidebar><article><h2>Title</h2><p>{}</article><aside>no</div>",
            [],
        ),
        (
            "<article><h1>Title</h1><p>{}<ul><li><a href=x>a</a><li>b<li>c</article>",
            list("abc"),
        ),
        (
            "<article><h1>Title</h1><p>{}<ul><li><a href=x>no</a><li><a href=y>no</article>",
            [],
        ),
        (
            "<article><h1>Title</h1><p>{}<article><p>A reader says</article></article>",
            [],
        ),
    ],
)
def test_article_spans_title_to_last_content_block(html, ending):
    page = Page(html.format(COMMON_LINE) + "<div class=end>Small print</div>")
    actual = [block.text for block in extract_article_blocks(page, Template())]
    assert actual == ["Title", COMMON_LINE, *ending]


def test_character_references_of_any_length_are_decoded():
    html = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000};"
    assert [block.text for block in Page(html).blocks] == ["A \ufffd \ufffd"]


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        len(extract_article_blocks(Page("<article>" + "<p>line" * 50_000), Template()))
        == 50_000
    )
    assert (
        len(
            extract_article_blocks(
                Page("<div>" * 50_000 + "deep" + "</i>" * 50_000), Template()
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(make_pages_df(spark, [])).collect() == []
