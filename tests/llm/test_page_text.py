"""Main texts of invented pages whose true text is known."""

from __future__ import annotations

from revisit.llm.page_text import main_texts

ARTICLE = (
    '<article class="post"><h1>Title &amp; more</h1><p><b>First  line<br>goes on.<br><p>A <a href="/x>y">link</a>,\n text &lt;b&gt;</p>'
    "<ul><li>one</li><li>two</li></ul></article>"
)
TEXT = "Title & more\n\nFirst line goes on.\n\nA link, text <b>\n\none\n\ntwo"


def page(article, extra=""):
    return (
        '<!DOCTYPE html><html lang="en"><head><title>No</title><style>p{}</style><script>var t="</article><p>no";</script></head><body>'
        '<nav><ul><li><a href="/">menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">buy now</div><header>site</header>'
        f'<div class="cookie-notice">cookies</div>{article}<div id="comments"><div class="comment"><p>{"I agree. " * 99}</p></div></div>'
        f"<form><p>sign up</p></form><div>Made by us{extra}</div><footer>&copy; us</footer>"
    )


def test_texts_of_one_layout(spark):
    rows = [(i, f"http://a.net/{i}", page(ARTICLE), "x") for i in range(6)]
    rows += [(20, "http://a.net/long", page(f"<article class='post'><p>{'long text ' * 40_000}</p></article>"), "x")]
    rows += [(30, "http://b.net/", page(ARTICLE) + "</body></html>", "x"), (31, None, None, "x"), (32, "", "", "x")]
    rows += [(33, "http://a.net/other", "<p>Other layout &eacute;</p><div>kept", "x"), (None, "http://c.net/", "plain < text & more", "x")]
    rows += [(34, "http://d.net/", "<div class='x>unclosed <p>quote</p>", "x"), (0, "http://a.net/0", page(ARTICLE), "x")]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert all(texts[i] == TEXT for i in (*range(6), 30))
    assert texts[20] == ("long text " * 40_000).strip()
    assert (texts[31], texts[32], texts[33], texts[None]) == ("", "", "Other layout é\n\nkept", "plain < text & more")
    assert all(r.n_chars == len(r.text) for r in found)


def test_main_slot_without_telling_names(spark):
    html = '<html><body><div class="m1">Home About</div><div class="m2"><p>{}</p></div><div class="m3">Copyright</div></body></html>'
    rows = [(i, f"http://e.net/{i}", html.format(f"Story {i} has its own long text here.")) for i in range(9)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} has its own long text here." for i in range(9)}


def texts_of(spark, layout, count=6):
    """Main texts of one host's pages, where N in the layout stands for the page's number."""
    rows = [(i, "http://f.net/", layout.replace("N", str(i))) for i in range(count)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == count
    return {r.text.replace(str(r.page_id), "N") for r in found}


def test_wrappers_named_like_side_parts_keep_their_text(spark):
    article, side = "<h1>Title N</h1><p>Text N goes on.</p>", '<div class="sidebar">Links</div><div id="comments"><p>Me too, me too, N</p></div>'
    for layout in (
        f'<html class="menu"><body class="single has-sidebar"><article class="post no-comments">{article}</article>{side}</body></html>',
        f'<body><form id="all"><div class="header">Site</div><article>{article}</article>{side}</form></body>',
        f'<body><form><div class="page">{article}</div>{side}</form><div class="footer">Us</div></body>',
        f'<body><div class="sidebar-right"><main class="share">{article}</main>{side}</div></body>',
        f'<body><div class="post">{article}</div><div id="comments"><article class="comment">{"I agree. " * 50}</article></div></body>',
    ):
        assert texts_of(spark, layout) == {"Title N\n\nText N goes on."}, layout


def test_whole_articles_whatever_their_parts(spark):
    long, short = "Most of the text N. " * 9, "The other part N. " * 8
    whole = "\n\n".join(("Title N", "Lead N", long.strip(), short.strip()))
    parts = f'<h1>Title N</h1><p>Lead N</p><div class="body">{long}</div><div class="more">{short}</div>'
    for layout in (
        f"<body><div>Made by us</div><article>{parts}</article><div>Seen N times</div></body>",
        f'<body><div class="m1">Home About</div><div class="m2">{parts}</div><div class="m3">Copyright</div></body>',
        f'<body><div class="m1">Home About</div>{parts}<div class="m3">Copyright</div></body>',
    ):
        assert texts_of(spark, layout) == {whole}, layout


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_subjects_named_like_side_parts_stay_unless_the_template_has_them(spark):
    for name in ('section class="related-work"', 'div class="social-policy"', 'div id="market-share"', 'div class="banner-image-caption"'):
        part = f"<{name}><p>Own words N</p></{name.split()[0]}>"
        assert texts_of(spark, f"<body><article><h1>Title N</h1>{part}<p>End N</p></article></body>") == {"Title N\n\nOwn words N\n\nEnd N"}, name
        fixed = part.replace(" N", "")
        assert texts_of(spark, f"<body><article><h1>Title N</h1>{fixed}<p>End N</p></article></body>") == {"Title N\n\nEnd N"}, name
    side = '<div class="share-buttons"><p>Send N</p></div><ul></ul><div class="related posts"><p>See N</p></div>'
    assert texts_of(spark, f"<body><article><h1>Title N</h1>{side}<p>End N</p></article></body>") == {"Title N\n\nEnd N"}


def test_classes_tell_template_from_repeated_words(spark):
    layout = '<body><article><h1>Title {0}</h1><div class="market-share"><p>{1}</p></div></article></body>'
    # Half of the pages say the same in a part that all pages have, so it is not in the part's class.
    rows = [(i, "http://g.net/", layout.format(i, "Shares fell." if i % 2 else f"Shares rose by {i}.")) for i in range(8)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n\n")[1:] for r in found} == {i: ["Shares fell." if i % 2 else f"Shares rose by {i}."] for i in range(8)}
