"""The HTML reader behind the page pass, on small hand-written pages (markup made up for the tests)."""

import gc

import pytest

from gamepulse.functions import markup
from gamepulse.functions.markup import parse, read_page

GAME_PAGE = """
<html><head><script type="application/ld+json">{"name": "Gears 5"}</script>
<script>if (a < b) { x = '</p>'; }</script></head><body>
<div class="product_title"><a href="/g"><h1>
  Gears 5 </h1></a></div>
<span class="platform"><a href="/p"> Xbox One </a></span>
<div class="details"><span class="count"><a href="/c">111 reviews</a></span></div></div>
<div class="developer"><span>Developer:</span><a href="/d"> The Coalition </a></div>
<div class="summary"><a href="/s">86 Critic Reviews</a></div>
<div class="user">8.4</div>
<div class="summary"><a href="/u">3735 Ratings</a></div>
<p>line<br>break</p>
</body></html>
"""


def test_game_markup_fields():
    out = read_page(GAME_PAGE, ("game", "identity"))
    assert out["developer_text"] == " The Coalition "
    assert out["critic_count_text"] == "111 reviews"
    assert out["user_score_text"] == "8.4"
    assert out["user_count_text"] == "3735 Ratings"
    assert out["heading"] == "Gears 5"
    assert out["platform_text"] == "Xbox One"


def test_game_markup_defaults():
    page = '<div class="summary"><a>1 Rating</a></div><div class="user">tbd</div>'
    out = read_page(page, ("game", "identity"))
    assert out["developer_text"] is None
    assert out["critic_count_text"] is None
    assert out["user_score_text"] == "tbd"
    assert out["user_count_text"] is None
    assert out["heading"] is None and out["platform_text"] is None


def test_developer_without_link_is_empty():
    assert read_page('<div class="developer">Studio</div>', ("game",))["developer_text"] == ""


CRITIC_PAGE = """
<div class="review_content"><div class="source"><a href="https://x.invalid/r1">Pixel Post</a></div>
<div class="date">Mar 25, 2022</div><div class="metascore_w medium game positive">100</div>
<div class="review_body">
   Great game.   </div></div>
<div class="review_content"><div class="source">No Link Weekly</div><div class="metascore_w">NR</div>
<div class="review_body">Fine.</div></div>
<div class="review_content"><div class="ad_slot">Sponsored</div></div>
<div class="review_content"><div class="source">After The Ad</div></div>
<ul class="pages"><li class="page first_page"><span class="page_num">1</span></li>
<li class="page last_page"><a class="page_num" href="?page=1">2</a></li></ul>
"""


def test_critic_blocks_stop_at_first_block_without_source():
    out = read_page(CRITIC_PAGE, ("critic", "pager"))
    blocks = out["blocks"]
    assert [b["critic"] for b in blocks] == ["Pixel Post", "No Link Weekly"]
    assert blocks[0]["review_source"] == "https://x.invalid/r1"
    assert blocks[0]["score_text"] == "100"
    assert blocks[0]["review"] == "Great game."
    assert blocks[0]["date_text"] == "Mar 25, 2022"
    assert blocks[1]["review_source"] is None
    assert blocks[1]["date_text"] is None
    assert out["pager_text"] == "2"


USER_PAGE = """
<div class="review_content"><div class="name"><a href="/u/a">alpha</a></div><div class="date">Dec 12, 2020</div>
<div class="review_grade"><div class="metascore_w user">10</div></div>
<div class="review_body"><span class="blurb blurb_collapsed">Short…</span><span class="blurb blurb_expanded"> Long text. </span></div></div>
<div class="review_content"><div class="name"><span>beta</span></div><div class="review_grade">7</div>
<div class="review_body"><span>Only span</span></div></div>
<div class="review_content"><div class="name"></div><div class="review_body"></div></div>
"""


def test_user_blocks_prefer_expanded_text():
    blocks = read_page(USER_PAGE, ("user",))["blocks"]
    assert [b["user"] for b in blocks] == ["alpha", "beta", None]
    assert blocks[0]["review"] == "Long text."
    assert blocks[1]["review"] == "Only span"
    assert blocks[2]["review"] == ""
    assert blocks[0]["score_text"] == "10"
    assert blocks[0]["date_text"] == "Dec 12, 2020"


def test_pager_absent_and_listing_links():
    page = '<a class="title" href="/game/x/a">A</a><a class="title">no href</a><a class="title" href="/game/x/a">A</a>'
    out = read_page(page, ("listing", "pager"))
    assert out["links"] == ["/game/x/a", "/game/x/a"]
    assert out["pager_text"] is None


SALES_PAGE = """
<div id="generalBody"><table><tr></tr><tr><td colspan="15"></td></tr><tr><th>Pos</th></tr>
<tr><td>1</td><td><img src="b.jpg"></td><td><a>Halo Read the review</a></td><td><img alt="Series" src="x"></td>
<td>Pub</td><td>Dev</td><td>N/A</td><td>40.24</td><td>NA</td><td></td><td>0.1m</td><td>0.2m</td><td>4th Jul 20</td><td>01th Jan 22</td></tr>
<tr><td>2</td></tr></table></div><table><tr><td>footer</td></tr></table>
"""


def test_sales_rows_from_first_table():
    out = read_page(SALES_PAGE, ("sales",))
    assert out["has_table"] is True
    first, second = out["rows"]
    assert first[2] == "Halo Read the review"
    assert first[3] == "Series"
    assert first[7] == "40.24" and first[8] == "NA" and first[9] == ""
    assert second[0] == "2" and second[1] is None


def test_sales_without_body_and_genre_menu():
    assert read_page("<table><tr><td>x</td></tr></table>", ("sales",)) == {"has_table": False, "rows": []}
    menu = '<select name="console"><option value="XOne">x</option></select><select name="genre"><option value="">All</option><option value="Action">A</option><option value="Board Game">B</option><option value="Action">A</option></select>'
    assert read_page(menu, ("genres",))["genres"] == ["Action", "Board Game", "Action"]


def test_stray_closing_tags_and_entities():
    doc = parse('<div class="a"></span><p>x &amp; y</div></div><div class="b">z</div>')
    assert doc.find("div", ("a",)).text() == "x & y"
    assert doc.find("div", ("b",)).text() == "z"


def test_a_page_is_freed_when_it_was_read():
    gc.collect()
    gc.disable()
    try:
        read_page(USER_PAGE, ("identity", "user"))
        assert gc.collect() == 0
    finally:
        gc.enable()


def _content(doc):
    return [(n.tag, n.attrs, n.classes, n.text()) for n in doc.elements()], doc.text()


@pytest.mark.parametrize(
    "html, plain",
    [
        ("<!DOCTYPE html><title>A &amp; B</title><DIV class='x'>a</DIV>", False),
        ('<!doctype html><title>A &amp; B</title><P Class="a  b" hidden>one<br>two<br/>&lt;3</p></b>x &copy', True),
        ('<a href="?a=1&amp;b=2&copy=3">n</a><a href="?a=1&copy=3">n</a>', True),
        ('<script type="application/ld+json">{"a": "</p> &amp; <b>"}</script><i>if</i>', True),
        ("<script>if (a<b) x = '</p>'</SCRIPT><i>y</i>", True),
        ("<script>a <!-- b --></script><i>y</i>", False),
        ("<title>a <b>c</b></title>d", False),
        ("<div>1 < 2</div><!-- <p> --><p>x", False),
        ('<div title="a > b"><p>x</div>', False),
        ("<textarea><b>x</b></textarea>", False),
        ("<script>never closed <b>", False),
    ],
)
def test_pages_of_plain_tags_give_the_trees_of_the_parser(html, plain):
    builder = markup._TreeBuilder()
    builder.feed(html)
    builder.close()
    assert (markup._plain_tree(html) is not None) == plain
    assert _content(markup.parse(html)) == _content(builder.root)
