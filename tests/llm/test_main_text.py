"""Main text of web pages; all pages are made up for the tests."""

import pytest

from tabspark.llm.main_text import extract_main_text, main_text

LONG = "The river rose by two metres in the night, and by morning the lower fields lay under water as far as the old mill."
OTHER = "Nobody was hurt, but the bridge to the village stays closed until the engineers have looked at its middle pier."

MARKED = f"""<!DOCTYPE html><html><head><title>Flood</title><script>var t="</p><article>";</script><style>p{{margin:0}}</style></head>
<body class="has-sidebar"><header><h2>The Daily Page</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">{LONG}</div><article><header><h1>High &amp; dry?</h1><div>By A. Writer</div></header><p>{LONG}</p>
<div class="ad">Buy {LONG}</div><p>Short.</p><p><a href="/map">A map</a></p><ul><li>one</li><li>t<b>w</b>o<br>lines</li></ul>
<form>Write to us <textarea>{LONG}</textarea></form><p>{OTHER}
<section id="comments"><article><p>{LONG} I was there!</p></article></section></article><p>After it</p><footer>&copy; {LONG}</footer>"""

PLAIN = f"""<body><div id="top"><a href="/">Home</a> | <a href="/news">News from all over the country and the rest of the world, every single day</a></div>
<div><div class="story"><h1>High water</h1><p>{LONG}</p><p>Short.</p><!-- <p>gone</p> --><p>{OTHER}</p></div></div>
<div><div><p>All rights kept.</p></div></div>"""


@pytest.mark.parametrize("html, text", [
    ("", ""), ("   ", ""), ("Just words", "Just words"), ("a < b &lt; c &#233;&nbsp; d", "a < b < c é d"),
    (MARKED, "\n".join(["High & dry?", LONG, "Short.", "A map", "one", "two lines", OTHER])),
    (PLAIN, "\n".join(["High water", LONG, "Short.", OTHER])),
    ("<article></article><p>" + LONG, ""),
    ("<nav><p>Menu</nav><main>Tiny</main>", "Tiny"),
    ("<article><p>open <b>tags<p>and <i>ends</article", "open tags\nand ends"),
    ('<article><p title="a > b">x</p><p class="comment">no</p><p>y</p></article>', "x\ny"),
    ("<script>never closed <p>" + LONG, ""), ("<p>x<!-- never closed", "x"), ("<p>x</p><!-- never > closed", "x"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_pages_take_linear_time():
    many = 40_000
    assert main_text("<article>" + f"<p>{OTHER}</p>" * many).count("\n") == many - 1
    for part in ("<", "<a", '<a "', "<!", "<div>", "</nav>", "<nav>", "&"):
        main_text(part * 200_000)


def test_column(spark):
    rows = [(1, None, "x", 5), (2, "", "x", 5), (3, MARKED, None, 5), (3, MARKED, None, 5)]
    schema = "id long, html string, text string, weight int"
    got = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert [(r["id"], r["text"]) for r in got] == [(i, main_text(h or "")) for i, h, *_ in rows]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
