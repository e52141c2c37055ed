import itertools
import random
import time

from churnkit.llm.main_text import extract_main_text, main_text, minimum_cut
from churnkit.llm.perspectives import rotate_perspectives

# A made-up page with one of everything that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>No</p>";</script></head><body class="post">
<header><h1>Site no</h1></header><nav><ul><li><a href="/">No</a><li><a href="/b">No no</a></ul></nav>
<div class="cookie-notice">We use cookies, no.</div><div class='ad'>Buy this now, no no no no no no no no no no no no no.</div>
<article><header><h1>A &amp; B</h1></header><p><b>First   one
here<br>and on.<p>Second &lt;tag&gt; caf&eacute;&nbsp;x</p><ul><li>Item</li><li><a href="x">Linked item</a></li></ul>
<!-- no <p>no</p> --><form>no<input value="a>b"></form><section id="comments"><p>Nice article, no doubt at all about it!</p></section></article>
<aside>no</aside><footer>&copy; no</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "A & B\nFirst one here and on.\nSecond <tag> café x\nItem\nLinked item"


def test_page_without_marks_keeps_prose_and_drops_links():
    prose = "This is a long enough paragraph of plain running text about one thing and another. " * 3
    page = f"<body><div><a href=1>Home</a> <a href=2>About</a></div><div><p>{prose}</p><p>Short.</p><p>{prose}</p></div><div><a href=3>Imprint</a></div>"
    assert main_text(page) == f"{prose.strip()}\nShort.\n{prose.strip()}"


def test_cut_has_the_least_cost():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            own = sum(max(-x, 0) if content else max(x, 0) for x, content in zip(scores, labels))
            return own + sum(price for a, b, price in edges if labels[a] != labels[b])

        assert abs(cost(minimum_cut(scores, edges)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_odd_pages(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "<p>", "x"), (4, "u", "<article>" + "<p>word word</p>" * 5000, "x"), (4, "u", "plain < text", "x"), (5, "u", "<script>no", "x")]
    got = sorted((r.page_id, r.n_chars, r.text) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect())
    assert [g[1] for g in got] == [0, 0, 0, len(got[3][2]), 5000 * 10 - 1, 0]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_broken_markup_takes_time_in_proportion():
    """Made-up pages of a megabyte or so that never close what they open."""
    prose = "Plain running text about one thing and another, long enough to count. " * 8
    pages = ["<a" * 500_000, "<a '" * 200_000, "<!" * 500_000, '<a b="' * 150_000, "<li>x" * 100_000, "<div><b>x" * 50_000, "</x><i>" * 100_000]
    pages.append("".join(f"<p>{prose}<li><a href=1>Link {i}</a>" for i in range(10_000)))
    start = time.monotonic()
    texts = [main_text(page) for page in pages]
    assert time.monotonic() - start < 30
    assert texts[-1].count(prose.strip()) == 10_000


def test_items_and_cells_end_where_the_next_one_starts():
    page = "<article><ul><li>One<li class=ad>Buy<li>Two</ul><table><tr><td>a<td class=promo>b<td>c<tr><td>d</table><dl><dt class=share>x<dd>y</dl></article>"
    assert main_text(page) == "One\nTwo\na\nc\nd\ny"


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up conversation of three.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé 😀"), (1, 3, "cy", None), (1, 4, "ann", "Bye")]
    rows += [(2, 0, "system", "Alone"), (3, None, None, "x"), (3, None, None, "x"), (None, 700, "dan", "late")]
    rows += [(4, i, "ann" if i % 2 else "bob", f"t{i}") for i in range(600)]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    by = {(r.conv_id, r.speaker, r.part): r for r in got}
    assert len(by) == len(got) == 3 + 1 + 1 + 6
    ann = by[1, "ann", 0]
    assert ann.text == (
        "<|start|>system\nBe kind.<|end|>\n<|start|>assistant\nHi<|end|>\n<|start|>user name=bob\nHé 😀<|end|>\n"
        "<|start|>user name=cy\n<|end|>\n<|start|>assistant\nBye<|end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.loss_spans] == ["Hi<|end|>\n", "Bye<|end|>\n"]
    assert [by[1, "bob", 0].text[s.start : s.end] for s in by[1, "bob", 0].loss_spans] == ["Hé 😀<|end|>\n"]
    assert by[3, "unknown", -1].n_turns == 2 and (None, "dan", 2) in by
    whole = "".join(by[4, "ann", p].text[s.start : s.end] for p in range(3) for s in by[4, "ann", p].loss_spans)
    assert whole == "".join(f"t{i}<|end|>\n" for i in range(1, 600, 2))


def test_turns_without_distinct_numbers_are_cut_by_position(spark):
    # Made-up conversations whose turns lack a number or share one.
    rows = [(1, None, "ann" if i % 3 else "bob", f"t{i:04}") for i in range(1000)] + [(1, 5, "ann", "again")] * 700
    rows += [(None, 3, "cy", f"n{i:04}") for i in range(300)] + [(2, 700, "dan", "hi")]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    by = {(r.conv_id, r.speaker, r.part): r for r in got}
    assert len(by) == len(got) == 2 * 7 + 2 + 1 and (2, "dan", 2) in by
    assert [by[1, "bob", p].n_turns for p in range(7)] == [256] * 6 + [1700 - 6 * 256]
    for conv, speaker, parts in ((1, "ann", 7), (1, "bob", 7), (None, "cy", 2)):
        said = "".join(by[conv, speaker, p].text[s.start : s.end] for p in range(parts) for s in by[conv, speaker, p].loss_spans)
        want = sorted((t or -1, text) for c, t, role, text in rows if (c, role) == (conv, speaker))
        assert said == "".join(f"{text}<|end|>\n" for _, text in want)
