"""Page extraction, resampling and collocations against brute force. All pages and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm.collocations import collocations
from shelfwise.llm.pages import default_tree, extract_main_text, labelled_blocks, main_texts
from shelfwise.llm.resampling import highest_ranked, resample

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site name</h1><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav></header><div id="cookieNotice">We use cookies.</div>
<article><h2>A &eacute;t&eacute; title</h2><p>First   paragraph with <b>bold</b>\n<a href="x">link</a> &amp; more.<!-- not this --><div class="ad-slot">Buy now</div>
<p>{long}<br>Last line<form><label>Mail</label></form></article><aside>Read on</aside><section class="comments"><article><p>Great post, thanks!</article></section>
<footer>&copy; someone</footer></body></html>"""


def test_main_text_of_pages(spark):
    long = "word " * 50_000
    want = f"A été title First paragraph with bold link & more. {long}Last line"
    pages = [PAGE.format(long=long), None, "", "<p>", "plain text", "<article><p>cut off <b"]
    rows = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id int, html string, main_text string")
    got = extract_main_text(rows)
    assert got.columns == ["page_id", "html", "main_text"]
    assert [r["main_text"] for r in got.orderBy("page_id").collect()] == [want, "", "", "", "plain text", "cut off"]
    assert extract_main_text(rows.limit(0)).count() == 0


def test_pages_without_named_parts():
    links = "".join(f'<div><a href="/{i}">Topic {i}</a></div>' for i in range(6))
    story = "<div>A short heading</div><div>" + "Some words of the story. " * 12 + "</div><div>It ends here, in a few words.</div>"
    assert main_texts([f"<body>{links}{story}{links}"], default_tree())[0].startswith("A short heading Some words")
    assert "Topic" not in main_texts([f"<body>{links}{story}{links}"], default_tree())[0]


def test_tree_tells_labelled_blocks_apart():
    rows, labels = labelled_blocks("story 0 50 0.0 1\naside 0 50 0.0 0\n\n# a comment\nopen 0 2 1.0 0\nopen 0 80 0.0 1\n")
    assert rows.shape == (4, 9) and rows[0, 7] == 50 and labels.tolist() == [True, False, False, True]
    assert default_tree().predict(rows).tolist() == labels.tolist()


WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_draw_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma", "İst", "x1", "naïve", "delta", "of"]
    docs = {i: " ".join(rng.choices(vocabulary[i % 3:], k=rng.choice([0, 3, 19, 20, 60]))) for i in range(400)} | {900: None, 901: "", 902: "!? --"}
    target = ["alpha beta gamma. alpha", None, "of of of delta"]

    def features(text: str | None) -> Counter:
        words = re.findall(WORD, ascii_lower(text))
        return Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1))
    s, t = sum(map(features, docs.values()), Counter()), sum(map(features, target), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    want = {}
    for i, text in docs.items():
        found, h = features(text), int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in found.items())
        want[i] = (found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, text in docs.items() if len(re.findall(WORD, text or "")) >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(able[:len(able) * 5 // 100])}
    rows = spark.createDataFrame([(i, x, 0) for i, x in docs.items()], "doc_id long, text string, rank int").repartition(5)
    got = resample(rows, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in got} == {i: (*w, ranks.get(i)) for i, w in want.items()}
    assert resample(rows.limit(0), rows.limit(0)).count() == 0


def test_ranks_over_many_segments(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.resampling.SEGMENT", 100)
    rng = np.random.default_rng(2)
    rows = [(i, int(s), bool(i % 7)) for i, s in enumerate(rng.integers(0, 40, 3000))]  # many ties
    got = highest_ranked(spark.createDataFrame(rows, "k long, s long, able boolean").repartition(7), "s", "k", 30, "able").collect()
    able = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * 30 // 100])}
    assert len(got) == 3000 and {r["k"]: r["rank"] for r in got if r["rank"]} == want


def brute_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words_of = {}, Counter()
    for _, text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1000 * a * words_of[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, words_of[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_match_brute_force(spark, bits):
    """Fingerprints of 9 bits collide all the time, which must not show."""
    rng, rows = random.Random(3), []
    vocabulary = ["new", "york", "City", "in", "the", "öl", "and", "of", "x"]
    for i in range(300):
        text = "".join(rng.choice(["new york city", "in the", "At once\tupon a time", rng.choice(vocabulary)]) + rng.choice([" ", " ", "  ", ". ", "\n", ","]) for _ in range(rng.randrange(30)))
        rows.append((i, text, rng.choice(["en", "en", "de", None])))
    rows += [(900, None, "en"), (901, "", None), (902, "?!", "fr"), (903, "once more " * 3000, "en"), (903, "once more " * 3000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = collocations(docs, least=20, top=40, bits=bits).collect()
    assert sorted(tuple(r) for r in got) == brute_collocations(rows, 20, 40)
    if bits == 64:
        assert collocations(docs.limit(0)).count() == 0
