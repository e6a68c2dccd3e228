"""Main text of small pages made up for these tests."""

from adoption_mart.llm.html_text import main_text, main_text_column

LONG = "This sentence belongs to the article and is long enough to be told from a menu entry."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><header><p>Site</p></header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">We use</div>
    <article><header><h1>Title &amp;&nbsp;more</h1></header><p><b>{LONG}<br>Next<p>Short.</p>
    <div class=ad>Buy</div><form><p>Mail</p></form><ul><li>One<li>T<i>w</i>o</ul><aside>See also</aside></article>
    <section id="comments"><p>{LONG} I disagree.</p></section><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"Title & more\n{LONG} Next\nShort.\nOne\nTwo"


def test_regions_without_an_article_element():
    links = "".join(f"<li><a href=/{i}>Item {i}</a></li>" for i in range(12))
    page = f"<body><div><ul>{links}</ul></div><div><h2>Head</h2><p>{LONG}</p><p>{LONG}</p><p>End.</p></div></body>"
    assert main_text(page) == f"Head\n{LONG}\n{LONG}\nEnd."


def test_class_words_do_not_hide_the_article():
    menu = '<div class="sidebar"><p>Menu</p></div>'
    for page in (f'<div class="layout has-sidebar"><article><p>{LONG}</p></article>{menu}</div>',
                 f'{menu}<article class="post comments-open"><p>{LONG}</p></article>',
                 f'<div class="no-banner"><div id="social-page"><main><p>{LONG}</p></main></div>{menu}</div>',
                 f'<div class="layout has-sidebar"><div><p>{LONG}</p></div></div>'):
        assert main_text(f"<body>{page}</body>") == LONG


def test_articles_beside_the_article():
    comments = f'<div id="comments"><article class="comment"><p>{LONG} I disagree.</p></article></div>'
    teaser = '<div class="related"><article><a href=x><b><i>More</i></b></a></article></div>'
    assert main_text(f"<article><p>{LONG}</p></article>{comments}") == LONG
    # Among the lines of an article without class words, the ratio of text to tags rules the teasers out.
    text = "\n".join([LONG] * 4)
    for tag in ("article", "div"):
        assert main_text(f"<{tag}>" + f"<p>{LONG}</p>" * 4 + f"</{tag}>{teaser * 6}") == text


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text", "<p>open", "</div></p>x", "<![weird[x]]><p>a</p>", "<!-- never closed", "<",
             "<p>" * 3000 + "deep", "<a <b>c", "&#xFFFFFFF; &unknown; &lt;p&gt;"]
    want = ["", "", "", "plain text", "open", "x", "a", None, None, "deep", None, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "id long, html string")
    got = {r.id: r.text for r in df.select("id", main_text_column(df.html).alias("text")).collect()}
    assert all(text is not None for text in got.values())
    assert all(got[i] == text for i, text in enumerate(want) if text is not None)
