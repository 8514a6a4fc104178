"""Tests for main-text extraction. Pages are synthetic, except those from the sample table."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fraudmart.llm.html_extraction import extract_main_text, select_content_paths
from fraudmart.llm.html_pages import Page
from fraudmart.llm.queries import page_texts
from tests.llm.support import DETERMINISTIC_SETTINGS, prose
from tests.support.tables import make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
ONE = prose(40, 1)
TWO = prose(30, 2)
OTHER = prose(200, 3)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>c",
        f"<div class=post>{BODY}</div><div id=comments><p>{OTHER}</p></div>",
        f"<article>{BODY}<section class='userComments'><article>{OTHER}</article></section>",
        f"<div class=k>{BODY}<div class=q><h3>2 Comments</h3><p>{OTHER}</p></div></div>",
        f"<article><p>{ONE}</p><div class='ad-slot'>Buy</div><aside>x</aside><p>{TWO}</article>",
        f"<div class=k>{BODY}<form><p>Sign up</p><input></form>{MENU}<p hidden>x</p></div>",
        f"<div class=story><div class=lead>{ONE}</div><div class=rest><p>{TWO}</div></div><p>Legal",
        f"<article><section><p>{ONE}</p></section><div><div>{TWO}</div></div></article><p>Legal",
        f"<div id=all><div><p>Welcome</p></div><div>{BODY}</div><div><p>Imprint</p></div></div>",
        f"<div class=k><div><p>{ONE}</p></div><div><p>{TWO}</p></div></div><p>Imprint</p>",
        f"<div class=k><div class=para>{ONE}</div><div class=para>{TWO}</div></div><div>Bye</div>",
        f"<div>{BODY}</div><div>" + f"<div><p>Reader</p><p>{TWO}</p></div>" * 9,
        f"<table><tr><td>{MENU}<td>{ONE}<br><br>{TWO}<tr><td>Imprint</table>",
        f"<form id=all><div class='content-sidebar-wrap'><main>{BODY}</main></div></form>",
        f"<div class='page has-sidebar'><div class=a>{BODY}</div><div class=sidebar>{OTHER}</div>",
        f"<script>x = '</p><p>{OTHER}'</script><!-- <p>old --><P title='a>b'><b>{ONE}<br><p>{TWO}",
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert Page(page).main_text({}) == f"{ONE}\n{TWO}"


def test_handles_entities_whitespace_inline_markup_and_short_blocks():
    page = "<h1> A &amp;amp; B </h1><p>x<i>y</i>\n\t<a>z</a> &#x1F600; 1 < 2</p><ul><li>a<li>a"
    assert Page(page).main_text({}) == "A &amp; B\nxy z 😀 1 < 2\na\na"


def test_keeps_header_and_link_lists_inside_article():
    page = f"<article><header><h1>Title</h1></header>{BODY}{MENU}</article>"
    assert Page(page).main_text({}) == f"Title\n{ONE}\n{TWO}" + "\nSection" * 5


def test_votes_match_unnamed_containers_by_position():
    votes = dict.fromkeys(
        Page(f"<div>Site</div><div>{BODY}</div>").best_container().paths(), 9
    )
    with_comments = f"<div>Site</div><div>{BODY}</div><div>{BODY}<p>{TWO}</p></div>"
    with_banner = f"<div>Site</div><div><p>Sale</p><p>today</p></div><div>{BODY}</div>"
    assert (
        Page(with_comments).main_text(votes)
        == Page(with_banner).main_text(votes)
        == f"{ONE}\n{TWO}"
    )


@pytest.mark.parametrize(
    "names", ["content comments comment", "ka kb kc", "c1 c2 c3", "  "]
)
def test_votes_find_short_articles_among_long_comments(names):
    def make_page(article, comment_count):
        main_class, section_class, comment_class = names.split(" ")
        comments = (
            f"<div class='{comment_class}'><b>Reader</b><p>{OTHER}</p></div>"
            * comment_count
        )
        content = f"<div class='{main_class}'><h1>Title</h1><p>{article}</p></div>"
        return Page(
            f"<div>{MENU}</div>{content}<div class='{section_class}'>{comments}</div>"
        )

    votes = dict.fromkeys(make_page(OTHER, 1).best_container().paths(), 9)
    assert make_page("Brief", 15).main_text(votes) == "Title\nBrief"


def test_spurious_match_with_host_layout_does_not_override_article():
    votes = dict.fromkeys(Page(f"<div>{BODY}</div>").best_container().paths(), 9)
    page = Page(
        f"<div><p>We use</p><p>biscuits</p></div><div><article>{BODY}</article><p>Bye"
    )
    assert page.main_text(votes) == f"{ONE}\n{TWO}"


def test_parses_pathological_markup_without_truncation():
    assert Page("<div>" * 50_000 + "deep").main_text({}) == "deep"
    assert Page("<p>a" + "<b x='" * 50_000).main_text({}) == "a"
    assert Page("<p>a &#" + "9" * 5000 + ";").main_text({}) == "a �"
    assert Page("<article>" + "<p>line" * 30_000).main_text({}).count("line") == 30_000


MARKUP = """
    <p> </p> <div> </div> <a> </a> <nav> </nav> <b> </b> <li> <td> <article> </article> <h1>
    <header> <button> </button> <!-- --> <script> </script> < > ' &amp; text
""".split()


@settings(DETERMINISTIC_SETTINGS, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_markup_parses_to_trimmed_lines(parts):
    assert all(
        line == line.strip() for line in Page("".join(parts)).main_text({}).splitlines()
    )


def test_host_votes_select_article_over_longer_unmarked_comments(spark):
    def make_page(n, comment):
        return (
            f"<div class='k post-{n}'>{BODY}</div><div class=q><p>{comment}</p></div>"
        )

    rows = [
        (n, f"https://user@Blog.test:80/{n}", make_page(n, "Nice")) for n in range(6)
    ]
    rows += [
        (6, "http://blog.test/6", make_page(6, OTHER)),
        (7, "http://alone.test", make_page(7, OTHER)),
    ]
    rows += [(8, "http://blog.test/other-layout", f"<section>{BODY}</section>")]
    rows += [(9, "http://blog.test/no-article", make_page(9, "Nice").replace(BODY, ""))]
    pages = make_df(spark, PAGE_SCHEMA, rows)
    texts = dict(extract_main_text(pages).select("page_id", "text").collect())
    assert texts == {n: f"{ONE}\n{TWO}" for n in range(9)} | {7: OTHER, 9: ""}
    assert dict(select_content_paths(pages).collect()) == {
        "blog.test": {"~body/div.k": 6, "~body/div.q": 2, "body/div.q": 2}
    }


def test_handles_nulls_duplicates_empty_input_and_column_name_collisions(spark):
    rows = [
        (1, None, BODY),
        (2, "x", None),
        (None, "", ""),
        *[(3, "::", f"<nav>{MENU}</nav>")] * 2,
    ]
    pages = make_df(spark, PAGE_SCHEMA, rows).withColumns(
        {n: lit(5) for n in ("host", "Votes", "text")}
    )
    result = extract_main_text(pages).orderBy("page_id").collect()
    assert [row.text for row in result] == ["", f"{ONE}\n{TWO}", "", "", ""]
    assert {(row.host, row.Votes) for row in result} == {(5, 5)}
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = spark.read.parquet(str(sample_tables / "pages.parquet")).collect()
    texts = page_texts(spark, str(sample_tables)).select("page_id", "text").collect()
    assert dict(texts) == {page.page_id: extract_article(page.html) for page in pages}
