"""Articles of pages written by hand, in layouts that the labeller's samples were not made from."""

from __future__ import annotations

import numpy as np
import pytest

from parcelwatch.llm import web_text

# all pages are made up for the test: the layout, then the blocks of the article
PAGES = {
    "blog in nested elements": (
        """<html><head><title>Bread | My blog</title></head><body class="home single"><div id="page" class="hfeed site"><header id="masthead" class="site-header"><div class="site-branding"><p class="site-title"><a href="/">My blog</a></p></div><nav id="site-navigation"><ul><li><a href="/">Home</a></li><li><a href="/about">About</a></li></ul></nav></header>
<div id="content" class="site-content"><div id="primary" class="content-area"><div id="post-12" class="post-12 post type-post hentry"><h1 class="entry-title">How I bake bread</h1><div class="entry-content"><p>Every Sunday morning I mix flour, water and salt in a large bowl.</p><p>The dough rests for three hours before it goes into the oven.</p><h2>What you need</h2><ul><li>500 g of flour</li><li>A hot oven</li></ul><p>Let the loaf cool before you cut it.</p></div></div>
<div id="comments" class="comments-area"><h2 class="comments-title">2 comments</h2><ol class="comment-list"><li class="comment"><p>Thanks, this worked well for me!</p></li><li class="comment"><p>Mine came out flat.</p></li></ol></div></div>
<div id="secondary" class="widget-area"><div class="widget"><h3>Recent posts</h3><ul><li><a href="/a">Soup for winter</a></li><li><a href="/b">My garden</a></li></ul></div></div></div><footer id="colophon" class="site-footer"><p>Powered by a blog engine</p></footer></div></body></html>""",
        ["How I bake bread", "Every Sunday morning I mix flour, water and salt in a large bowl.", "The dough rests for three hours before it goes into the oven.", "What you need", "500 g of flour", "A hot oven", "Let the loaf cool before you cut it."],
    ),
    "table as layout": (
        """<html><head><title>Club</title></head><body><table width="100%"><tr><td colspan="2"><a href="/">Home</a> | <a href="/news">News</a> | <a href="/contact">Contact</a></td></tr><tr><td width="150"><a href="/a">Members</a><br><a href="/b">Events</a><br><a href="/c">Archive</a></td><td><h1>Summer walk</h1><p>On Saturday we walked along the river from the mill to the old bridge.</p><p>Twenty members came, and the weather stayed dry until the evening.</p></td></tr><tr><td colspan="2">Last updated 3 May 2004</td></tr></table></body></html>""",
        ["Summer walk", "On Saturday we walked along the river from the mill to the old bridge.", "Twenty members came, and the weather stayed dry until the evening."],
    ),
    "newspaper with a box inside the article": (
        """<!doctype html><html><body><noscript>Please enable JavaScript to use this site.</noscript><div class="layout-outer"><div class="top-strip"><a href="/">Daily Paper</a></div><div class="nav-main"><a href="/w">World</a><a href="/s">Sport</a></div><div class="grid"><div class="col-8"><div class="story"><h1>Council approves new tram line</h1><div class="story-body"><p>The city council voted on Tuesday to build a tram line to the harbour.</p><p>Work is to begin next spring, the mayor said, and will take four years.</p><div class="related-links"><h4>Related</h4><a href="/x">Tram fares rise again</a></div><p>Residents along the route had asked for more time to comment.</p></div></div></div><div class="col-4"><div class="most-read"><h3>Most read</h3><ol><li><a href="/1">Storm closes port</a></li><li><a href="/2">Museum reopens</a></li></ol></div></div></div><div class="site-footer"><p>© Daily Paper. All rights reserved.</p></div></div></body></html>""",
        ["Council approves new tram line", "The city council voted on Tuesday to build a tram line to the harbour.", "Work is to begin next spring, the mayor said, and will take four years.", "Residents along the route had asked for more time to comment."],
    ),
    "formula and drawing in a line": (
        """<body><nav><a href="/">Home</a></nav><article><h1>Energy</h1><p>Einstein wrote <math><mi>E</mi><mo>=</mo><mi>m</mi></math> in 1905.</p><p>It changed how we see <svg><title>x</title><text>mass</text></svg> and time.</p></article><footer>© us</footer></body>""",
        ["Energy", "Einstein wrote E=m in 1905.", "It changed how we see mass and time."],
    ),
    "manual with a side menu": (
        """<html><body><div class="wy-grid"><div class="wy-side-scroll"><div class="menu"><ul><li><a href="i">Install</a></li><li><a href="u">Usage</a></li><li><a href="f">FAQ</a></li></ul></div></div><section class="wy-content-wrap"><div class="rst-content"><div role="main" class="document"><div itemprop="articleBody"><section id="usage"><h1>Usage</h1><p>Call the program with the name of a file to convert.</p><pre>convert input.txt</pre><p>The result is written beside the input.</p></section></div></div><footer><p>© Copyright 2020, the authors.</p></footer></div></section></div></body></html>""",
        ["Usage", "Call the program with the name of a file to convert.", "convert input.txt", "The result is written beside the input."],
    ),
    "small site in German": (
        """<html><body><div id="wrap"><div id="head"><ul class="menu"><li><a href="/">Start</a></li><li><a href="/k">Kontakt</a></li></ul></div><div id="main"><div id="inhalt"><h1>Unser Garten</h1><p>Im Frühjahr haben wir drei neue Beete angelegt und viele Kräuter gepflanzt.</p><p>Besucher sind an jedem Samstag willkommen.</p></div></div><div id="foot"><p>Impressum | Datenschutz</p></div></div></body></html>""",
        ["Unser Garten", "Im Frühjahr haben wir drei neue Beete angelegt und viele Kräuter gepflanzt.", "Besucher sind an jedem Samstag willkommen."],
    ),
    "a recipe site whose article is one of several cards": (
        """<html><body class="no-js"><div class="app"><div class="app-bar"><span>Kitchen</span><ul><li><a href="/r">Recipes</a></li><li><a href="/v">Videos</a></li></ul></div><div class="stage"><div class="card card-lg"><h1>Lentil soup</h1><p>This soup is cheap, filling and ready in half an hour.</p><ol><li>Fry the onion until it is soft.</li><li>Add the lentils and the stock.</li></ol></div><div class="newsletter-box"><p>Get a recipe every week</p><form><input name="e"><button>Subscribe</button></form></div></div><div class="page-bottom-footer">© Kitchen 2021</div></div></body></html>""",
        ["Lentil soup", "This soup is cheap, filling and ready in half an hour.", "Fry the onion until it is soft.", "Add the lentils and the stock."],
    ),
    "a university page of the nineties": (
        """<html><head><title>Dept</title></head><body bgcolor="white"><center><a href="/">Home</a> | <a href="/staff">Staff</a> | <a href="/search">Search</a></center><hr><h1>Reading group</h1><p>We meet every second Thursday in room 12 to discuss a recent paper.<p>New members are welcome and need no preparation.<hr><address>Last updated: 2 June 1998. Contact webmaster</address></body></html>""",
        ["Reading group", "We meet every second Thursday in room 12 to discuss a recent paper.", "New members are welcome and need no preparation."],
    ),
}


@pytest.fixture(scope="module")
def labeller():
    return web_text.train_labeller()


@pytest.mark.parametrize("layout", PAGES)
def test_article_of_a_page(labeller, layout):
    html, article = PAGES[layout]
    assert web_text.main_texts([html], labeller)[0].split("\n\n") == article


def test_long_pages_are_read_in_parts_with_the_same_result(labeller, monkeypatch):
    html = "<nav><a href=/>Home</a></nav><article>" + "<p>One more sentence of a long story.</p>" * 300 + "</article><footer>© us</footer>"
    vectors = web_text._vectors(web_text.blocks(html))
    whole = labeller.predict(*web_text._padded([vectors]))[0]
    assert np.allclose(labeller.predict_long(lambda a, b: vectors[a:b], len(vectors), 64), whole, atol=1e-4)
    text = web_text.main_texts([html], labeller)
    monkeypatch.setattr(web_text, "STEPS", 50)
    assert web_text.main_texts([html], labeller) == text
