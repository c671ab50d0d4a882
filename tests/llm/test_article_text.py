"""Articles cut out of small made-up pages."""

import time

import pytest

from camadas.llm.article_text import article_text, extract_articles

LONG = "The river rose in the night and by morning the lower fields lay under water, as they had ten years before."
MORE = "Nobody was hurt, but the mill at the bend lost its wheel and will stand still until the summer."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Sport</a></li></ul>"

PAGES = {
    "marked article": (
        f"<html><head><title>T</title><style>p{{}}</style><script>var a='</p><p>no';</script></head><body><nav>{MENU}</nav>"
        f"<header><p>The Daily Page</p></header><article><header><h1>Flood</h1></header><p>{LONG}<p>{MORE}</article>"
        f"<aside><p>{MORE} {MORE}</p></aside><footer>&copy; 2024 The Daily Page, all rights reserved</footer></body></html>",
        f"Flood {LONG} {MORE}",
    ),
    "nothing marked": (
        f"<body><div>{MENU}</div><div><div><h1>Flood</h1><p>{LONG}</p><p>{MORE}</p><p>{LONG}</p></div></div><div>{MENU}</div>",
        f"Flood {LONG} {MORE} {LONG}",
    ),
    "two sections": (
        f"<body>{MENU}<div><div><h2>One</h2><p>{LONG}</p><p>{LONG}</p></div><div><h2>Two</h2><p>{MORE}</p><p>{LONG}</p></div></div>{MENU}",
        f"One {LONG} {LONG} Two {MORE} {LONG}",
    ),
    "text beside the article by name": (
        f"<body class='has-sidebar'><div id='cookie-notice'>{MORE}</div><main class=search><p>{LONG}</p><p class=notice>{MORE}"
        f"<p>{MORE}</p><div class='ad-slot'>{LONG}</div><form><label>Your address</label><input></form>"
        f"<section id=comments><article class=comment><p>{LONG} {LONG} {LONG}</p></article></section></main>",
        f"{LONG} {MORE}",
    ),
    "short article, long advert": (f"<body><div class='ad'>{LONG}</div><article><h1>Hi</h1><p>Of.</p></article>", "Hi Of."),
    "wrapper named like a sidebar": (f"<body><div class='sidebar widget'><article><p>{LONG}</p></article></div>", LONG),
    "page in one form": (f"<body><form action='/x'><input name=v><div><p>{LONG}</p><p>{MORE}</p></div></form>", f"{LONG} {MORE}"),
    "references, spaces and inline markup": (
        "<article><p>A&nbsp;&lt;b&gt;\n\t c<b>d</b>e &amp f &#233;&#x20AC; &bogus;<br>g</p><p></p>h<!-- no <p> --><i>i</i></article>",
        "A <b> cde & f é€ &bogus; g hi",
    ),
    "brackets in values": (f"<article><p title='a > b' data-x=\">\">{LONG}</p></article>", LONG),
    "unclosed everything": (f"<article><div><b>{LONG}<p><i>{MORE}<table><tr><td>1<td>2<tr><td>3", f"{LONG} {MORE} 1 2 3"),
    "bare text": ("Just a line, 1 < 2", "Just a line, 1 < 2"),
    "hidden": (f"<article><p>{LONG}</p><p hidden>{MORE}</p><p style='display: none'>{MORE}</p></article>", LONG),
    "empty": ("", ""),
    "null": (None, ""),
    "no text": ("<html><body><p> </p><script>x</script></body></html>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of(name):
    page, text = PAGES[name]
    assert article_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<p>a", "<b>a", "<div>", "</p>", "<!--", "<a href='", '<a b="', "<", "&amp", "<li>x</b>", "<script>", "<td><table>", "<i></b>"]
)
def test_time_grows_with_the_page_alone(piece):
    start = time.process_time()
    article_text(f"<article>{piece * (400_000 // len(piece))}")
    assert time.process_time() - start < 8


def test_rows_stay_as_they_are(spark):
    rows = [(i, page, "x", 1) for i, (page, _) in enumerate(PAGES.values())]
    rows += [rows[0], (None, "<p>a b</p>", None, None), (99, f"<article>{'<p>word</p>' * 200_000}</article>", "x", 2)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    got = extract_articles(pages).collect()
    assert len(got) == len(rows)
    texts = [text for _, text in PAGES.values()]
    texts += [texts[0], "a b", " ".join(["word"] * 200_000)]
    assert sorted((r.page_id is None, r.page_id, r.text) for r in got if r.page_id is not None) == sorted(
        (r[0] is None, r[0], t) for r, t in zip(rows, texts) if r[0] is not None
    )
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_articles(pages.limit(0)).collect() == []
