"""Main text: known pages, neighbours that share lines, and odd markup."""

import random

from melodex.llm.main_text import _common, main_text, page_lines


def extract(spark, pages):
    frame = spark.createDataFrame([(k, *p, 0) for k, p in enumerate(pages)], "page_id long, url string, html string, Shared int").repartition(3)
    return {r.page_id: r.main_text for r in main_text(frame).collect()}


def test_article_without_furniture(spark):
    # a page made up for the test
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <article class="post"><header><h1>Ti&amp;tle  one</h1></header><p><b>First<br>line &lt;b&gt;<br><p>Second &eacute;
    li<i>n</i>e</p><div class="cookie-notice">Accept</div><div id="comments"><p>Nice</p></div><p>Last</p></article>
    <footer>&copy; site</footer></body></html>"""
    got = extract(spark, [("http://x.example/1", page), ("http://x.example/2", page), ("http://y.example/2", page[: page.index("Last") + 2]), (None, None), ("http://[", ""), (None, "plain <b>te</b>xt &am")])
    assert got[0] == got[1] == "Ti&tle one\nFirst line <b>\nSecond é line\nLast"
    assert got[2] == "Ti&tle one\nFirst line <b>\nSecond é line\nLa"
    assert (got[3], got[4], got[5]) == ("", "", "plain text &am")


def test_lines_that_neighbours_share_go(spark):
    page = lambda k: f"<div>Welcome</div><div>Story {k}</div><p>Text {k % 7} of {k}</p><div>All rights kept</div>"
    pages = [(f"https://host.example/{k // 50}/{k:03}", page(k)) for k in range(300)] + [("https://lone.example/", page(1))]
    got = extract(spark, pages)
    assert [got[k] for k in range(300)] == [f"Story {k}\nText {k % 7} of {k}" for k in range(300)]
    assert got[300] == "Welcome\nStory 1\nText 1 of 1\nAll rights kept"


def test_notices_within_articles_go(spark):
    page = lambda k: f"<article><h1>Story {k}</h1><p>All of the text of story {k}, told at length.</p><p>Write to us.</p>{'<p>Thanks</p>' * (k == 4)}</article><footer>Thanks</footer>"
    got = extract(spark, [(f"https://host.example/{k}", page(k)) for k in range(9)])
    assert [got[k] for k in range(9)] == [f"Story {k}\nAll of the text of story {k}, told at length." + "\nThanks" * (k == 4) for k in range(9)]


def test_equals_a_plain_reading_of_articles(spark):
    """Sites made up for the test: articles that quote each other, notices of a whole site, headings that all pages have."""
    rng = random.Random(5)
    quotes = [f"Quoted sentence number {k}, which many articles have." for k in range(12)]
    pages, want = [], []
    for k in range(120):
        site = k % 3
        lines = [f"Headline {k % 40}", *(rng.choice([f"Only page {k} says {n}.", rng.choice(quotes)]) for n in range(rng.randrange(3, 12)))]
        middle = [f"<p>{line}</p>" for line in lines[1:]]
        notice = "<p>Read our terms.</p>" if site else ""  # two of the sites close each article with a notice
        pages.append((f"https://site{site}.example/{k // 9}/{k}", f"<nav>Menu</nav><article><h1>{lines[0]}</h1>{''.join(middle)}<h2>Sources</h2>{notice}</article>"))
        want.append("\n".join([*lines, "Sources"]))
    got = extract(spark, pages)
    assert [got[k] for k in range(len(want))] == want


def test_wrappers_and_headings_stay():
    main = lambda html: [text for text, state in page_lines(html) if state == max(s for _, s in page_lines(html)) > 0]
    body = "<p>The text of the page, which is longer than all else.</p>"
    text = body[3:-4]
    assert main(f'<article><div class="elementor-widget elementor-widget-text-editor">{body}</div><h2 id="related-work">Related</h2><h2 id="related">More</h2></article>') == [text, "Related", "More"]
    assert main(f'<div class="with-sidebar"><div class="sidebar">Menu</div>{body}</div>') == [text]
    assert main(f'<form id="aspnetForm"><nav>Menu</nav>{body}</form>') == [text]
    assert main(f'<form><nav>Menu</nav><div>Top</div><article>{body}</article></form>') == [text]
    assert main(f'<div class="widget"><article>{body}</article></div><p>End</p>') == [text]
    assert main('<aside><article>Teaser</article></aside><p>The text of the page</p>') == ["The text of the page"]


def test_longest_common_subsequence():
    rng = random.Random(7)
    for _ in range(500):
        one, other = ([rng.randrange(6) for _ in range(rng.randrange(12))] for _ in range(2))
        length = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                length[i + 1][j + 1] = length[i][j] + 1 if a == b else max(length[i][j + 1], length[i + 1][j])
        found = [one[k] for k in sorted(_common(one, other))]
        rest = iter(other)
        assert len(found) == length[-1][-1] and all(v in rest for v in found)


def test_open_and_broken_markup():
    assert page_lines('<p>a<p>b</div><a href="x') == [("a", 1), ("b", 1)]
    assert page_lines("<script>x") == [] and page_lines("1 < 2 <3") == [("1 < 2 <3", 1)]
    assert page_lines("<nav>m</nav><p>t") == [("m", 0), ("t", 1)]


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "url string, html string")).collect() == []
