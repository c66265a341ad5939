"""Phrases, source comparison and main text against brute-force versions. All texts and pages are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from glissade.llm import main_text, phrase_mining, source_divergence

TO_LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, lang string, source string, text string, n int, term string, phrase string, score int"


def documents(spark, rows):
    """Documents with extra columns whose names clash with the jobs' own."""
    return spark.createDataFrame([(i, *r, 1, "t", "p", 2) for i, r in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    words = ["Sea", "salt", "the", "The", "wing", "buoy", "été", "x²", "a\x00b", "don't", "42", "-", "red\ttide"]
    text = lambda n: " ".join(rng.choice(words, n, p=[0.2, 0.2, 0.2, 0.1] + [0.3 / 9] * 9)) + rng.choice([".", "\n", " ; ", ""])
    made = [(["en", "de", None, ""][i % 4], ["a", "b", "", None, "é"][i % 5], "".join(text(12) for _ in range(i % 7))) for i in range(120)]
    odd = [("en", "a", None), ("en", "only empty", ""), ("xx", "alone", "sea"), ("en", "b", "sea salt " * 3000), ("en", "b", " \t\r\n.,"), ("no terms", "c", "1 2 3")]
    return made + odd + [made[13]] * 5


def count_runs(rows):
    runs, sizes = defaultdict(Counter), Counter()
    for lang, _, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            lang = "und" if lang is None else lang
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                runs[lang].update(zip(*[words[i:] for i in range(k)]))
    return runs, sizes


@pytest.mark.parametrize("budget", [1_000_000, 400])
def test_phrases_equal_brute_force(spark, rows, budget):
    want, (runs, sizes) = set(), count_runs(rows)
    for lang, count in runs.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        inside = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:30]):
            want.add((lang, i + 1, p.decode(), -a, l, r, sizes[lang], -score))
    got = phrase_mining.find_phrases(documents(spark, rows), top=30, budget=budget).collect()
    assert len(got) == len(want) > 40 and {tuple(r) for r in got} == want


@pytest.mark.parametrize("block_cells", [250_000, 7])
def test_source_distances_equal_brute_force(spark, rows, block_cells):
    count, held, groups, want = defaultdict(Counter), defaultdict(Counter), set(), set()
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))
        groups.add((lang or "", source or ""))
        count[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    apart = lambda p, q: (p - q) ** 2 // q
    for lang in {g[0] for g in groups}:
        terms, sources = [t for t, n in held[lang].items() if n >= 3], [s for g, s in groups if g == lang]
        share = lambda c, total: 1 + 10**9 * (c + 1) // (total + len(terms))
        size = {s: sum(count[lang, s][t] for t in terms) for s in sources}
        p = {(s, t): share(count[lang, s][t], size[s]) for s in sources for t in terms}
        q = {t: share(sum(count[lang, s][t] for s in sources), sum(size.values())) for t in terms}
        for s in sources:
            pairs = [(-sum(apart(p[s, t], p[o, t]) for t in terms), o.encode()) for o in sources if o != s]
            own = [(-apart(p[s, t], q[t]), t.encode()) for t in terms if count[lang, s][t] and p[s, t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(own)[:3])):
                want |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(ranked)}
    got = source_divergence.audit_sources(documents(spark, rows), top_terms=3, block_cells=block_cells).collect()
    assert len(got) == len(want) > 60 and {tuple(r) for r in got} == want


def test_empty_corpus(spark):
    assert phrase_mining.find_phrases(documents(spark, [])).count() == 0
    assert source_divergence.audit_sources(documents(spark, [])).count() == 0
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.fixture(scope="module")
def layout():
    return main_text.fit_layout(main_text.LABELLED_PAGES.read_text(encoding="utf-8").split("\n\n"))


PAGES = {
    "article among everything else": (
        "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>"
        "<!-- <p>old</p> --><div class='cookie-notice'>We use cookies</div><article class='post no-comments'><header><h1>Fish &amp; ships</h1></header>"
        "<p><b>One\n  two.<br>Three<p>Four &lt;five&gt; &#8364;</p><aside>Buy</aside><ul><li>six<li>seven</ul><form><p>Vote</p></form></article>"
        "<section id=comments><article><p>Nice one, I read it all the way to the end.</p></article></section><footer>&copy; Site</footer>",
        "Fish & ships\n\nOne two. Three\n\nFour <five> €\n\nsix\n\nseven",
    ),
    "no article element": (
        "<body><ul><li><a href=/a>Home and garden</a></li><li><a href=/b>News</a></li></ul><div class=wrap><h1>Tides</h1><p>They come and go twice a day.</p>"
        "<div class=AdBox>Boats, cheap</div><p>Mind them.</p></div><div class='sidebar'><p>Other long texts of this site that are not asked for</p></div></body>",
        "Tides\n\nThey come and go twice a day.\n\nMind them.",
    ),
    "page within a form": ("<form id=page><div><p>All of this page is in one form.</p></div></form>", "All of this page is in one form."),
    "short text beside long adverts": ("<div class=ad>" + "buy boots " * 500 + "</div><article><h1>Up.</h1><p>Go.</p></article>", "Up.\n\nGo."),
    "cut off in a tag": ("<article><p>Ends early</p><p cla", "Ends early"),
    "no text": ("<html><body><nav><a href=/>Home</a></nav></body></html>", None),
    "plain text": ("just 3 < 4 words", "just 3 < 4 words"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("case", PAGES)
def test_main_text_of_made_up_pages(layout, case):
    page, want = PAGES[case]
    assert main_text.main_text(page, layout) == want or want is None


def test_main_text_keeps_rows_and_long_pages(spark):
    text = " ".join(["word"] * 300_000)
    rows = [(1, None, None), (2, "u", f"<article><p>{text}</p></article>"), (2, "u", "<p>a</p>"), (2, "u", "<p>a</p>"), (None, "u", "")]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, url string, html string, text int")
    got = main_text.extract_main_text(pages).collect()
    assert sorted((r.page_id or 0, len(r.text)) for r in got) == [(0, 0), (1, 0), (2, 1), (2, 1), (2, len(text))]


def test_best_stretch_equals_all_stretches():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.integers(-5, 5, rng.integers(0, 12)).tolist()
        start, end = main_text.best_stretch(scores)
        every = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *every])
