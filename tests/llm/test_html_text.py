"""Main text of made-up pages with every kind of surroundings."""

from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelhouse.llm.html_text import main_text, with_main_text

ARTICLE = (
    "<h1>Title &amp; more</h1><p><b>First  paragraph\n of the text with caf&eacute;.<br><p>Second <i>par</i>agraph, "
    "which is long enough to read.</p><p>Ok.</p><ul><li>one<li>two</ul>"
)
TEXT = "Title & more\nFirst paragraph of the text with café.\nSecond paragraph, which is long enough to read.\nOk.\none\ntwo"
AROUND = [
    "<nav><ul><li><a href=/a>A menu entry</a></ul></nav>", '<div class="ad">Buy this long advert text now, really.</div>',
    '<div id="cookie-notice"><p>We use cookies.</p></div>', "<form><p>Your name</p><input></form>",
    "<aside><p>Other things to read.</p></aside>", "<script>var t='</p>';</script><style>p{}</style>",
    '<section class="comments"><article><p>A reader says a lot of things here.</p></article></section>',
    "<footer><p>&copy; example</p></footer>", "<!-- <p>gone</p> -->",
]


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize("end", ["</body></html>", ""])
def test_surroundings_go(container, end):
    before = "<html><head><title>No</title></head><body><header><p>Site name</p></header>" + "".join(AROUND)
    page = f"{before}<{container}>{ARTICLE}</{container}>{''.join(AROUND)}{end}"
    assert main_text(page) == TEXT


def test_header_and_parts_inside_an_article():
    page = f"<article><header><h1>Head</h1></header><div><p>Some text in a part.</p></div>{''.join(AROUND)}<p>End.</p></article>"
    assert main_text(page) == "Head\nSome text in a part.\nEnd."


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div id="page" class="with-comments no-banner"']
)
def test_misnamed_wrappers_are_read(container, wrapper):
    controls = "<button>Send</button><select><option>Pick one</select><textarea>Write</textarea>"
    inside = f"{''.join(AROUND)}<{container}>{ARTICLE}</{container}>{controls}{''.join(AROUND)}"
    assert main_text(f"<body><{wrapper}>{inside}</{wrapper.split()[0]}><footer>The end of it.</footer></body>") == TEXT


def test_article_open_for_comments_is_read():
    assert main_text(f'<body><article class="post comments-open">{ARTICLE}</article>{"".join(AROUND)}</body>') == TEXT


def test_long_surroundings_stay_out():
    long = "<article><p>" + "A reader or another page says a lot. " * 50 + "</p></article>"
    links = "<nav>" + "<a href=/x>A long menu entry with many words</a>" * 50 + "</nav>"
    for around in (f'<div id="comments" class="comments-area">{long}</div>', links, f'<aside class="related">{long[:90]}</article></aside>'):
        assert main_text(f"<body><div>{ARTICLE}</div>{around}</body>") == TEXT


def test_link_lists_without_names_go():
    links = "".join(f"<a href=/{i}><span><b>x{i}</b></span></a> " for i in range(9))
    prose = "<p>" + "A sentence of ordinary text. " * 9 + "</p>"
    page = f"<body><div>{links}</div><div>{links}</div><div>{links}</div><div>{links}</div><div>{prose * 3}<p>Short.</p></div></body>"
    assert main_text(page).startswith("A sentence") and main_text(page).endswith("Short.")


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "plain words", "x"), (3, "plain words", "x"), (4, "<p>" + "long " * 300_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted((row.page_id, row.text) for row in with_main_text(pages).collect())
    assert found == [(1, ""), (2, ""), (3, "plain words"), (3, "plain words"), (4, ("long " * 300_000).strip())]
    assert with_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("broken", ["<![foo]>", "<![>", "<![if !IE]>", "<!>", "</>", "<! x>", "<?php ?>"])
def test_broken_markup_is_passed_over(broken):
    assert main_text(f"<article>{broken}{ARTICLE}</article>") == TEXT


PIECES = ["<", ">", "!", "[", "]", "-", "/", "?", "&", "#", "a", " ", "'", '"', "=", "<p>", "<li>", "<table>", "<td>", "<!--", "<![", "</p>", "<svg>", "\x00", "é"]


@given(st.lists(st.sampled_from(PIECES), max_size=40).map("".join))
def test_any_markup_gives_a_text(html):
    assert isinstance(main_text(html), str)


def test_time_grows_with_the_page():
    start = time.process_time()
    main_text("<div>" * 100_000 + "</p>" * 100_000 + "x")
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "menu",
    [
        '<table><tr><td class="sidebar"><table><tr><td>Menu entry<td>Another entry</table>More menu<td></table>',
        "<ul><li><nav><ul><li>Menu entry<li>Another entry</ul>More menu</nav></ul>",
    ],
)
def test_nested_cells_and_items_stay_left_out(menu):
    assert main_text(f"<body>{menu}<article>{ARTICLE}</article>") == TEXT


@pytest.mark.parametrize(
    "inside", ["<script>x<y</script>", "<svg><path d=1><g></g></svg>", "<input>", "<select><option>a<option>b</select>", "<audio></audio>"]
)
def test_elements_in_a_line_do_not_end_it(inside):
    assert main_text(f"<article><p>One line {inside}of text that goes on.</p></article>") == "One line of text that goes on."


def test_names_of_code_headings_and_targets_do_not_leave_text_out():
    page = (
        '<article><h2 id="comments">On comments</h2><p class="notice">Note this well, dear reader.</p>'
        '<pre>x = 1 <span class="hljs-comment"># one</span></pre><section id="related-work"><p>Others did more.</p></section></article>'
    )
    assert main_text(page) == "On comments\nNote this well, dear reader.\nx = 1 # one\nOthers did more."
