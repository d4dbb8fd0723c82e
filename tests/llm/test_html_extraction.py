"""Tests for wrapper induction and main text extraction, using synthetic sites with known article text."""

import html
import random
import re
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mainwatch.llm import html_extraction, queries, wrappers
from mainwatch.llm.html_extraction import (
    ExtractionConfig,
    extract_main_text,
    learn_wrappers,
    extract_page_text,
)
from mainwatch.llm.html_tokens import parse_page
from mainwatch.operators.frames import create_local_df
from tests.llm.corpora import generate_text
from tests.support import get_executed_plan

SCHEMA = "page_id long, url string, html string"

# Only the first site labels its sections with semantic markup.
SITE_TEMPLATES = {
    "marked": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><div class='cookieBar'>{noise}</div><main><article><header>"
        "<h1>{title}</h1></header><div class='ad-slot'>{noise}</div>{body}<form><p>Write to us</p></form>"
        "<section id=comments>{comments}</section></article><aside><p>{noise}</aside></main><footer>{noise}</footer>"
    ),
    "opaque": (
        "<div class=k>{menu}</div><div class=q><p>{fixed}</div><div class=w><div class=x><h1>{title}</h1>{body}"
        "<div class=t>Tell a friend</div></div><div class=y>{comments}</div></div><div class=z>{noise}</div>"
    ),
    "bare": "<div>{menu}</div><div><h2>{title}</h2>{body}</div><div>{noise}</div><div><p>{fixed}</p></div>",
    "split": "<div class=a>{noise}</div><div class=b><h1>{title}</h1></div><div class=d><div>{body}</div>{comments}",
    "teaser": "<div class=a><h1>{title}</h1>{body}</div><div class=b><article><p>{noise}</p></article></div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{fixed}</table>",
}


def render_site_page(site, seed):
    rng = random.Random(seed)
    title, *paragraphs = [
        generate_text(rng.random(), length) for length in (4, *[40] * rng.randint(1, 6))
    ]
    comment_template = "<div class=c><div class=u>{}</div><p>{}</p></div>"
    links = "".join(
        f"<li><a href=/>{generate_text(rng.random(), 2)}</a>"
        for _ in range(rng.randint(3, 40))
    )
    markup = SITE_TEMPLATES[site].format(
        menu=f"<ul>{links}</ul>",
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        comments="".join(
            comment_template.format(seed, generate_text(rng.random(), 30))
            for _ in range(rng.randrange(9))
        ),
        noise=generate_text(rng.random(), 8),
        fixed=generate_text(0, 200),
    )
    return markup, "\n".join([title, *paragraphs])


def make_crawl_data(spark, seeds):
    pages = [
        (site, *render_site_page(site, seed))
        for site in SITE_TEMPLATES
        for seed in seeds
    ]
    rows = [
        (page_id, f"https://{site}.example.org/{page_id}", markup)
        for page_id, (site, markup, _) in enumerate(pages)
    ]
    return create_local_df(spark, rows, SCHEMA), {
        page_id: text for page_id, (*_, text) in enumerate(pages)
    }


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "<h1>#text</h1><p>#literal</p>"),
        (["<h1>a</h1><p>x", "<p>y"], "(<h1>#literal</h1>)?<p>#text</p>"),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#text</div>)+"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", "<hr>"],
            "(<dt>#text</dt><dd>#text</dd>)*",
        ),
        (
            ["<ul><li>a<li>b<p>c</ul>", "<ul><li>d</ul>"],
            "<ul>(<li>#text(<p>#literal</p>)?</li>)+</ul>",
        ),
    ],
)
def test_mismatches_generalise_to_fields_optionals_and_repeats(pages, expected):
    wrapper = reduce(wrappers.generalise, (parse_page(page)[0] for page in pages))
    assert wrapper.expression() == f"<body>{expected}</body>"


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain  text < 3", "plain text < 3"),
        (
            "<p>a&amp;amp;<b>b</b>\n&#x1F642;&nbsp;&lt;p&gt;<br>c<p title='>'>d",
            "a&amp;b 🙂 <p>\nc\nd",
        ),
        (
            "<P>a<!-- <p>b --><SCRIPT>'</p>'</script><svg/>c<span class=ad>x<span>y</span>z</span>d<a href",
            "acd",
        ),
        ("<article></article><div>other</div>", ""),
        (
            "<form><div class=with-sidebar><h1>a</h1><p>b<p hidden>c</div></form>",
            "a\nb",
        ),
        (
            f"<h1>a</h1><table><tr><th>b<tr><td>{'c' * 50}</table><p>d<div>e</div>",
            f"a\nb\n{'c' * 50}\nd",
        ),
        ("<div>" * 5_000 + "deep" + "</div>" * 5_000, "deep"),
        (f"&#{'9' * 5_000};", "�"),
    ],
    ids=range(8),
)
def test_extracts_text_from_malformed_html(markup, expected):
    assert extract_page_text(markup, None) == expected


def test_alignment_preserves_each_block_exactly_once():
    rng = random.Random(1)
    fragments = [
        f"<{slash}{tag}>"
        for tag in "div p h2 li dt dd td article nav b".split()
        for slash in ("", "", "/")
    ]
    wrapper = parse_page("")[0]
    for i in range(300):
        markup = "".join(
            rng.choice([*fragments, "<div class=a>", *"xy" * 9])
            for _ in range(rng.choice([9, 60, 600]))
        )
        page, blocks = parse_page(markup)
        aligned = wrappers.generalise(wrapper, page)
        assert sorted(
            block for term in aligned.walk() for block in term.blocks
        ) == list(range(len(blocks)))
        assert set(extract_page_text(markup, wrapper).split()) <= set(blocks)
        wrapper = wrappers.loads(
            wrappers.dumps(wrappers.prune_wrapper(aligned, 300) if i % 50 else page)
        )


def test_learned_wrappers_improve_extraction_on_held_out_pages(spark):
    wrappers_df, (held_out_df, articles) = learn_wrappers(
        make_crawl_data(spark, range(12))[0]
    ), make_crawl_data(spark, range(100, 130))
    assert (
        dict(
            extract_main_text(held_out_df, wrappers_df)
            .select("page_id", "text")
            .collect()
        )
        == articles
    )
    assert any(
        extract_page_text(row.html, None) != articles[row.page_id]
        for row in held_out_df.collect()
    )


def test_wrappers_cover_all_pages_in_any_order_and_work_without_broadcast(
    spark, many_partitions, monkeypatch
):
    pages_df, articles = make_crawl_data(spark, range(40))
    wrappers_df = learn_wrappers(pages_df.repartition(7))
    assert sorted(wrappers_df.collect()) == sorted(
        learn_wrappers(pages_df.orderBy("html").coalesce(1)).collect()
    )
    assert [row.pages for row in wrappers_df.collect()] == [40] * len(SITE_TEMPLATES)
    monkeypatch.setattr(html_extraction, "has_few_rows", lambda df: False)
    extracted_df = extract_main_text(pages_df, wrappers_df).select("page_id", "text")
    assert (
        "Broadcast" not in get_executed_plan(extracted_df)
        and dict(extracted_df.collect()) == articles
    )


def test_wrapper_at_max_terms_preserves_text(spark):
    rows = [
        (page_id, "//a.example", f"<div class={'k' * page_id}><p>text {page_id}</div>")
        for page_id in range(1, 60)
    ]
    pages_df = create_local_df(spark, rows, SCHEMA)
    config = ExtractionConfig(max_terms=20)
    assert (
        len(
            list(
                wrappers.loads(learn_wrappers(pages_df, config).first().wrapper).walk()
            )
        )
        <= 20
    )
    assert all(
        row.text == f"text {row.page_id}"
        for row in extract_main_text(pages_df, rules=config).collect()
    )


def test_handles_edge_case_rows(spark):
    lines = [f"line {i} " + "x" * 300 for i in range(20_000)]
    cases = [
        *[("http://copies.example", "<h1>Title</h1><p>Same 🙂", "Title\nSame 🙂")] * 5,
        ("http://a.example", "<p>".join(["", *lines]), "\n".join(lines)),
        *(
            ("http://a.example", markup, "")
            for markup in (None, "", " ", "<html><nav>menu")
        ),
        *((url, "<p>no host", "no host") for url in (None, "", "not a url")),
    ]
    pages_df = create_local_df(
        spark, [(None, url, markup) for url, markup, _ in cases], SCHEMA
    )
    conflicting_columns_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "wrapper", "row", "a.b"], F.lit("other"))
    )
    actual = extract_main_text(conflicting_columns_df).collect()
    assert [(row.text, row.n_chars, row.host) for row in actual] == [
        (text, len(text), "other") for *_, text in cases
    ]
    assert extract_main_text(conflicting_columns_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    def extract_article(markup):
        inner_html = "".join(
            re.findall("<article>(.*)</article>", markup or "", re.DOTALL)
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", inner_html)
                ),
            )
        )

    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert sorted(queries.page_main_texts(spark, corpus_dir).collect()) == sorted(
        expected
    )
