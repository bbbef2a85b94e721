"""Languages, licences, benchmark passages, URLs and pages on rows made for the tests."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from feedgate.llm.decontaminate import contamination, drop_contaminated
from feedgate.llm.html_text import extract_pages, read_page, text_below
from feedgate.llm.language import drop_unidentified, fit_languages, identify_languages, infer_mixtures
from feedgate.llm.licenses import scan_licenses
from feedgate.llm.urls import judge_urls

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_contamination_against_a_plain_search(spark, monkeypatch):
    pick = random.Random(1)
    some = [a + b for a in ("ka", "lo", "Mi", "ü") for b in ("ra", "ne", "7")]
    items = [(str(i), " ".join(pick.choice(some) for _ in range(n))) for i, n in enumerate((30, 12, 10, 9, 2, 25))]
    items += [("null", None), (None, "mi7 mi7 mi7"), ("twin", items[0][1]), ("blank", "...")]
    docs = [" ".join(pick.choice(some) for _ in range(pick.randint(0, 400))) for _ in range(30)]
    docs += [f"start, {text[: len(text) - cut]}! END" for _, text in items if text for cut in (0, 3)] + [None, ""]
    rows = [(i, text, 5) for i, text in enumerate(docs)]
    windows = {}
    for name, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(name)
    want = {}
    for i, text in enumerate(docs):
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names - {None}
        want[i] = (len(own), len(hit), sorted(found))
    table = spark.createDataFrame(rows, "doc_id long, text string, n_hit long")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for at_once in (1_000_000, 20):  # one pass, and several
        monkeypatch.setattr("feedgate.llm.decontaminate.WORDS_AT_ONCE", at_once)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(table, benchmark).collect()}
        assert got == want
        clean = drop_contaminated(table, benchmark)
        assert sorted(r.doc_id for r in clean.collect()) == [i for i, w in want.items() if not w[1]]
    assert contamination(table, benchmark.limit(0)).where("n_hit > 0").isEmpty()
    assert contamination(table.limit(0), benchmark).isEmpty()


@pytest.fixture(scope="module")
def speech(spark):
    """Texts of two made-up languages, with letters and endings of their own."""
    pick = random.Random(2)
    parts = {"aa": ["the", "ing", "wha", "er"], "bb": ["ção", "iel", "os", "qué"]}

    def text(lang, n):
        return " ".join("".join(pick.choice(parts[lang]) for _ in range(pick.randint(1, 3))) for _ in range(n))

    rows = [(i, text(lang, pick.randint(1, 60)), lang) for i in range(200) for lang in parts]
    rows += [(900, f"{text('aa', 70)} {text('bb', 20)}", None), (901, None, "aa"), (902, "12 !?", "aa"), (903, "×÷", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_by_held_out_accuracy(speech):
    model = fit_languages(speech.where("doc_id % 2 = 0"))
    assert model.languages == ["aa", "bb"]
    found = identify_languages(speech, model).join(speech.select("doc_id", "lang", "text"), "doc_id")
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id >= 900").collect()}
    assert odd[901] == odd[902] == odd[903] == ("und", 0.0)
    assert odd[900][0] == "aa" and 0.6 < odd[900][1] < 0.95
    pairs = identify_languages(speech.where("doc_id < 900 and doc_id % 2 = 1 and lang = 'bb'"), model)
    assert pairs.where("lang_pred = 'bb'").count() >= 0.97 * pairs.count()
    assert sorted(r.doc_id for r in drop_unidentified(speech.where("doc_id >= 900"), model).collect()) == [900]
    untaught = fit_languages(speech.limit(0))
    assert identify_languages(speech, untaught).where("lang_pred <> 'und'").isEmpty()


def test_a_text_can_mix_all_languages(spark):
    pick = random.Random(5)
    parts = {"aa": ["the", "ing"], "bb": ["ção", "qué"], "cc": ["что", "это"], "dd": ["zzy", "xxu"], "ee": ["λόγ", "και"]}

    def text(lang, n):
        return " ".join("".join(pick.choices(parts[lang], k=2)) for _ in range(n))

    model = fit_languages(spark.createDataFrame([(text(lang, 50), lang) for lang in parts], "text string, lang string"))
    mixed = " ".join(text(lang, 60 if lang == "aa" else 35) for lang in parts)
    assert infer_mixtures(pa.array([mixed]), model)[0].tolist() == pytest.approx([0.3] + [0.175] * 4, abs=0.01)


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 !?", None), (4, "×÷", None), (5, None, None), (6, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in drop_unidentified(docs, fit_languages(docs)).collect()) == [1, 2]


def test_licenses(spark):
    rows = [
        (1, "Code. This work is licensed under the GNU General Public License, version 3."),
        (2, "MIT-License or the apache LICENSE; apache license"),
        (3, "license mit, the general public license"),
        (4, "Licensed under CC BY-NC 4.0"),
        (5, None),
        (6, ""),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: sorted((p.label, p.word) for p in r.places) for r in found.collect()}
    assert got == {
        1: [("gpl", 7), ("gpl-3.0", 7)],
        2: [("apache", 4), ("apache", 6), ("mit", 0)],
        3: [],
        4: [("cc-by", 2), ("cc-by-nc-4.0", 2)],
        5: [],
        6: [],
    }


def test_urls(spark):
    rows = {
        "https://Shop.Example.NET:80/en/1?x=/": ("shop.example.net:80", "/en/1", None, "allow"),
        "http://a.example.net/en/x": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://www.example.com/de/1#a": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "http://best-casino.example.com/": ("best-casino.example.com", "/", None, "block"),
        "http://occasinos.example.com/winter": ("occasinos.example.com", "/winter", None, "allow"),
        "http://x.com/free?a=bonus": ("x.com", "/free", None, "block"),
        "http://x.com/free/free": ("x.com", "/free/free", None, "allow"),
        "no scheme/free": ("", "", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(rows.values()))


def test_pages(spark):
    page = (
        "<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Menu</a></nav>"
        '<div class="cookie-notice">We use cookies</div><div class="post n17"><h1>Title</h1><p>Some <b>bo</b>ld &amp; '
        'more<br>text<p>with <a href="x">li</a>nks, \n and an end.<script>var a = "</p>";</script><form>Name</form></div>'
        '<div id="comments"><p>A reader comment that is far longer than the whole article, again and again.</p></div>'
        "<footer>&copy; us</footer></body></html>"
    )
    short = '<body><div class="teaser">Quite a long teaser text</div><div class="post n9"><p>Brief.</p></div>'
    rows = [(i, "http://a.org/1", page) for i in range(3)] + [(3, "http://a.org/2", short), (4, None, None), (5, "x", "<")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    whole = "Title Some bold & more text with links, and an end."
    assert got == {0: whole, 1: whole, 2: whole, 3: "Brief.", 4: "", 5: "<"}


def test_title_and_lead_in_containers_of_their_own(spark):
    page = """<html><body>
      <div class="top"> <a href="/">Home</a> <a href="/news">All the news</a> </div>
      <div class="post">
        <h1>Title</h1>
        <div class="lead">What it is about.</div>
        <div class="share">Share</div>
        <div class="wrap"><div class="content"><p>A long text that goes on and on.</p><p>And then it ends.</p></div></div>
      </div>
      <div class="more"> <a href="/2">Another long text to read</a> by us </div>
    </body></html>"""
    found = extract_pages(spark.createDataFrame([(1, "http://a.org/1", page)], "page_id long, url string, html string"))
    row = found.first()
    assert row.text == "Title What it is about. A long text that goes on and on. And then it ends."
    assert row.path == ">body>div.post"


def test_article_in_another_layout_than_the_host_s_other_pages(spark):
    usual = '<body><div class="post"><p>The text of an ordinary page.</p></div></body>'
    story = "A story that is laid out in its own way. " * 5
    other = f'<body><div class="post">See also our shop.</div><div class="story"><p>{story}</p></div></body>'
    rows = [(i, "http://a.org/", usual) for i in range(3)] + [(3, "http://a.org/", other)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()}[3].endswith(story.strip())


@pytest.mark.parametrize("name", ["ad-hoc-networks", "search-engines", "share-prices", "form-factor", "related-work"])
def test_sections_named_by_their_subject_stay(name):
    page = f'<article><p>It begins.</p><section class="{name}"><p>With <a href="/">a link</a> in it.</p></section></article>'
    assert text_below(read_page(page), None) == "It begins. With a link in it."
    links = page.replace("With ", "").replace(" in it.", "")
    assert text_below(read_page(links), None) == "It begins."


def test_broken_markup_takes_no_longer():
    """Made-up pages of about a megabyte; each took hours when parsing went back or up for every tag."""
    pages = ['<p class="a' * 90_000, "<div>" * 90_000 + "<p>a b</p>" * 50_000, "<a" * 500_000, "<b>" * 150_000 + "</i><p>c" * 70_000]
    began = time.process_time()
    lengths = [len(text_below(read_page(page), None)) for page in pages]
    assert lengths == [990_000, 199_999, 1_000_000, 139_999]
    assert time.process_time() - began < 60
