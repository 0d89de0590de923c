"""URL rules against a plain scan of all rules, and page text against what a browser shows."""

import random

import pytest

from corpus_support import table
from tempora.llm.html_text import extract_text, page_text
from tempora.llm.url_rules import judge_urls

RULES = [
    ("net/", "block"), ("example.net/en/", "allow"), ("www.example.net/", "block"), ("example.net/en/x", "block"), ("org", "allow"),
    ("Example.ORG/a", "block"), ("example.org/a", "allow"), (None, "block"), ("/path", "block"),
]


def _judge(url):
    """Host and path by hand, and the longest of all rules that fit."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in RULES:
        own, slash, more = (rule or "/").partition("/")
        if own and (host == own.lower() or host.endswith("." + own.lower())) and path.startswith(slash + more):
            fits.append((len(rule), own.count("."), verdict, rule))
    return (host, path, *(max(fits)[:1:-1] if fits else (None, "allow")))


@pytest.mark.parametrize("rows_per_part", [10**6, 20])
def test_verdicts_equal_a_scan_of_all_rules(table, rows_per_part):
    chance = random.Random(1)
    hosts = ["example.net", "WWW.example.net", "a.b.example.net", "example.org", "notexample.org", "net", "x.com", "example.net.", "éx.org", ""]
    paths = ["", "/", "/en/", "/en/x?a=/b", "/a#x", "?q", "#f", "/A"]
    urls = [None, "", "no scheme", "http://", "://net/", *(f"http{chance.choice(['', 's'])}://{chance.choice(hosts)}{chance.choice(paths)}" for _ in range(200))]
    pages = table([(i, url, "clash") for i, url in enumerate(urls)] + [(None, "http://net/", "x")], "page_id long, url string, rule string")
    found = judge_urls(pages, table(RULES, "rule string, verdict string"), rows_per_part=rows_per_part).collect()
    judged = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in found}
    assert len(found) == len(urls) + 1 and judged.pop(None) == ("net", "/", "net/", "block")
    for i, url in enumerate(urls):
        host, path, rule, verdict = _judge(url)
        assert judged[i] == (host, path, judged[i][2], verdict) and (judged[i][2] or "").lower() == (rule or "").lower(), url


def test_no_pages_and_no_rules(table):
    rules = table([], "rule string, verdict string")
    assert judge_urls(table([], "page_id long, url string"), rules).count() == 0
    assert judge_urls(table([(1, "http://a/")], "page_id long, url string"), rules, default="block").first().verdict == "block"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("<head><title>t</title><style>p{}</style><body>a<script>'</p>'</script> b", "a b"),
        ("<h1>Head  line</h1><p>one <b>two</b>\n three<br>four<p>five", "Head line\n\none two three\nfour\n\nfive"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><ol start=3><li>x<li>y</ol>", "- a\n- b\n  - c\n\n3. x\n4. y"),
        ("<table><tr><th>Name<th>N<tr><td>Alpha<td>1<tr><td>B<td>22</table>tail", "Name   N\nAlpha  1\nB      22\n\ntail"),
        ("<table><tr><td rowspan=2>r<td>1<tr><td>2</table>", "r  1\n   2"),
        ("<table><tr><td>out<td><table><tr><td>in<td>side</table></table>", "out  in  side"),
        ("a<div hidden>no<p>no</div><div style='display: none'>no</div><!-- no -->b", "ab"),
        ("<pre>\n x\n   y</pre>z", " x\n   y\n\nz"),
        ("</p></td></li>a &amp; b &lt;<![if x]>c</body> after", "a & b <c after"),
        ("<td>cell without table", "cell without table"),
        ("<head>text in the head", "text in the head"),
    ],
)
def test_visible_text(html, text):
    assert page_text(html) == text


def test_deep_pages_take_linear_time():
    for tag in ("<b>", "<li>", "<ul>", "<div>", "<p>", "</p>"):
        assert page_text(tag * 20_000 + "x").strip(" -") == "x"


def test_every_page_gives_a_row(table):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, "x"), (2, "", "x")]
    found = extract_text(table(rows, "page_id long, html string, text string")).collect()
    assert sorted((row.page_id or 0, row.text) for row in found) == [(0, ""), (1, "a"), (1, "a"), (2, "")]
    assert extract_text(table([], "page_id long, html string")).count() == 0


def test_cells_after_a_spanning_header_stay_in_their_column():
    page = "<table><tr><th colspan=2>A<th>B<tr><td>one<td>two<td>three</table>"
    assert page_text(page) == "A         B\none  two  three"


def test_ordered_lists_keep_their_first_number():
    for start in (1990, 0, -1):
        assert page_text(f"<ol start={start}><li>a<li>b</ol>") == f"{start}. a\n{start + 1}. b"


@pytest.mark.parametrize("html, text", [
    ('<div style="visibility:hidden">no<span style="visibility: visible">yes</span>no</div>', "yes"),
    ('<div style="display:none">no<span style="visibility:visible">no</span></div>yes', "yes"),
    ("<ol><li>a<li value=7>b<li>c</ol>", "1. a\n7. b\n8. c"),
    ("<ol><li>a<li hidden>b<li>c</ol>", "1. a\n2. c"),
    ("<p>Code: <textarea>\n<b>x</b> &amp;\n  y</textarea><p>end", "Code: <b>x</b> &\n  y\n\nend"),
])
def test_what_a_browser_shows(html, text):
    assert page_text(html) == text
