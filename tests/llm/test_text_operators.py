"""Personal data, licences, languages, web pages and vector search against brute force or held-out labels.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from fieldbook.llm import html_text, language_id, license_scan, personal_data, vector_search

BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(re.sub(r"\D", "", t)) <= 19 and personal_data.passes_luhn(re.sub(r"\D", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub(r"\D", "", t)) <= 15),
}


def test_anchored_parsers_find_what_plain_patterns_find():
    rng = random.Random(1)
    parts = ["@", ".", "a", "b-", "1", "25", "300", "+1", " ", "(", ")", "-", "_", "é", "4111111111111111", "x@y.z", "1.2.3.4", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 20)))
        plain = [(kind, *m.span()) for kind, (p, valid) in BASE.items() for m in re.finditer(p, text) if valid(m[0])]
        assert [s for s in personal_data.personal_spans(text) if s[0] in BASE] == plain, text


def test_personal_data_is_masked(documents):
    text = "IBAN: DE89 3704 0044 0532 0130 00, mail a.b@c.de, see https://joe@host.org/x and https://host.org/"
    docs = personal_data.mask_personal_data(documents((1, text), (2, None), (3, ""), (4, "nothing here 12")))
    assert {r.doc_id: r.text for r in docs.collect()} == {
        1: "IBAN: [ACCOUNT], mail [EMAIL], see https://[EMAIL]/x and https://host.org/", 2: None, 3: "", 4: "nothing here 12"}
    assert len(personal_data.personal_spans("1" * 200_000 + "@" * 1000)) == 0


@pytest.mark.parametrize("text, number", [
    ("Account Number: 12345678", "12345678"), ("Account No. 12345678", "12345678"), ("ACCOUNT NO: 12345678", "12345678"),
    ("account 12345678", "12345678"), ("account number 1234-5678.", "1234-5678"), ("accountant 12345678", None), ("account 12345", None),
    ("IBAN DE89 3704 0044 0532 0130 00 BIC: COBADEFF", "DE89 3704 0044 0532 0130 00"), ("IBAN: GB82WEST12345698765432 AND MORE", "GB82WEST12345698765432"),
    ("IBAN DE89 3704 0044 0532 0130 01 BIC", None)])
def test_accounts_are_found_as_people_write_them(text, number):
    # Made-up account numbers, and the IBANs that documentation uses as examples.
    assert [text[a:b] for kind, a, b in personal_data.personal_spans(text) if kind == "account"] == ([number] if number else [])


def test_licences_match_by_shared_bigrams(documents):
    text = "Some prose.\n\nPermission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,\nprovided that " \
           "the above copyright notice and this permission notice appear in all copies.\n\nMore"
    docs = documents((1, text), (2, "RELEASED under the (MIT) license"), (3, "the MIT people"), (4, None), (5, ""), (6, "All rights reserved.\nAll rights reserved."))
    got = {(r.doc_id, r.license): r.dice for r in license_scan.scan_licenses(docs).collect()}
    assert set(got) == {(1, "ISC"), (2, "MIT"), (6, "all-rights-reserved")}
    assert got[2, "MIT"] == 1 and 0.8 <= got[1, "ISC"] < 1


def test_licences_are_found_inside_lines(documents):
    prose = "the weather on the coast was fair and the harbour of the town lay open to the sea " * 20
    docs = documents((1, "Copyright 2024 Example Corp. All rights reserved."), (2, "This project is licensed under the MIT License."),
                     (3, f"{prose} and this work is licensed under the GNU General Public License, version 3, as {prose}"),
                     (4, f"{prose}\nit is released under\nthe MIT License as {prose}"), (5, prose), (6, "all the rights were reserved"))
    got = {(r.doc_id, r.license): (r.dice, r.passages) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {(1, "all-rights-reserved"): (1, 1), (2, "MIT"): (1, 1), (3, "GPL-3.0"): (1, 1), (4, "MIT"): (1, 1)}


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language_id.predict(docs.withColumn("held_out", language_id.is_held_out()), language_id.fit(docs))
    rows = found.where("held_out").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_texts_without_letters_have_no_language(documents):
    net = language_id.train([b"der die das und", b"the and of to"] * 20, ["de", "en"] * 20)
    docs = documents((1, None), (2, ""), (3, "123 !?"), (4, "the and of to " * 5000))
    got = {r.doc_id: (r.lang_pred, r.score > 0.5) for r in language_id.predict(docs, net).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True)}
    assert language_id.fit(docs.limit(0)).languages == ["und"]


def test_pages_are_read_where_their_host_writes(spark):
    def page(body, extra=""):
        return f'<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="c7">{extra}</div><div class="story-12">{body}</div></body>'

    long = "<h2>A &amp; B</h2><p>" + "Plain  running\ntext. " * 30 + "<p>Second<br>line.<script>var a='<p>no</p>'</script><!-- no -->"
    rows = [(i, "http://one.example/a", page(long)) for i in range(5)]
    rows += [(5, "http://one.example/b", page("<p>Short.", "An unmarked notice that is longer than the story itself.")), (6, None, None), (7, "?", "")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & B\n\n" + " ".join(["Plain running text."] * 30) + "\n\nSecond line."
    assert (got[5], got[6], got[7]) == ("Short.", "", "")


STORY = "<p>" + "Running text of the story. " * 20 + "</p>"


def blocks(html):
    return [b[:12] for b in html_text.main_text(html, [html_text.best_path(html)]).split("\n\n")]


@pytest.mark.parametrize("part", [
    '<section id="market-share"><p>Kept text.</p></section>', '<p class="related-work">Kept text.</p>', '<h2 id="notice">Kept text.</h2>',
    '<p id="social-history">Kept text.</p>', "<figure><figcaption>Kept text.</figcaption></figure>"])
def test_names_made_from_an_article_s_text_don_t_drop_it(part):
    assert "Kept text." in blocks(f"<body><article>{STORY}{part}</article></body>")


@pytest.mark.parametrize("part", [
    '<ol class="commentlist"><li>Lost text.</li></ol>', '<div id="comment-12"><p>Lost text.</p></div>', '<div class="ad">Lost text.</div>',
    '<div class="related-posts"><a href="x">Lost text.</a></div>'])
def test_comments_adverts_and_lists_of_links_in_an_article_go(part):
    found = blocks(f"<body><article>{STORY}{part}</article></body>")
    assert found and "Lost text." not in found


@pytest.mark.parametrize("wrapper", ["content-sidebar-wrap", "page has-sidebar"])
def test_wrappers_named_like_surroundings_are_read(wrapper):
    aside = "<div class=sidebar><p>Other things to read.</p></div>"
    assert blocks(f'<div class="{wrapper}"><article>{STORY}</article>{aside}</div>') == ["Running text"]
    assert blocks(f'<div class="{wrapper}"><div class=entry>{STORY}</div>{aside}</div>') == ["Running text"]
    assert blocks(f"<div class=entry>{STORY}</div><div class=comments>{STORY * 2}</div>") == ["Running text"]


def test_headings_and_text_beside_the_story_belong_to_it():
    assert blocks(f"<div class=post><h1>Title</h1><p>Lead.</p><div class=entry>{STORY}{STORY}</div></div>") == ["Title", "Lead.", "Running text", "Running text"]
    html = f"<div class=part><p>Short part.</p></div><div class=part>{STORY}</div>"
    assert html_text.main_text(html, ["body/div.part"]).startswith("Short part.\n\nRunning")


def test_attributes_of_any_length_are_markup():
    data = "x" * 100_000
    assert blocks(f"<article>{STORY}<img src=\"data:{data}\"><div data-a='{data}>'><p>More.</p></div><p>End.</p></article>") == ["Running text", "More.", "End."]
    assert blocks(f'<article>{STORY}<p title="open>Kept.</p></article>')[-1] == "Kept."
    html_text.Page('<a b="' * 100_000)


def test_search_recalls_the_true_neighbours(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 16))
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 60 = 0")).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 6000, 60))
    hits = 0
    for q, near in found.items():
        scores = (points * points[q]).sum(1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(6000), -scores))[:20]
        assert len(near) == 20 and all(abs(scores[i] - s) < 1e-12 for i, s in near)
        hits += len({i for i, _ in near} & set(best.tolist()))
    assert hits >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_search_without_vectors_finds_nothing(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert vector_search.nearest_neighbours(vectors, vectors).count() == 0


def test_a_filter_on_the_language_runs_the_network_once(documents):
    found = language_id.predict(documents((1, "some words")), language_id.train([b"some words"], ["en"], epochs=1)).where("score > 0")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.lang_pred for r in found.collect()] == ["en"]


def plain_dice(words: list[str], notice: list[str]) -> float:
    """The best coefficient of a whole passage, or of a stretch as long as the notice, by trying each."""
    def pairs(w):
        return list(zip(w, w[1:]))

    def common(a, b):
        return sum(min(a.count(x), b.count(x)) for x in set(b))

    own, all_pairs = pairs(notice), pairs(words)
    dice = [2 * common(all_pairs, own) / (len(all_pairs) + len(own))] if all_pairs else [0.0]
    if len(all_pairs) >= len(own):
        dice += [common(all_pairs[i:i + len(own)], own) / len(own) for i in range(len(all_pairs) - len(own) + 1)]
    return max(dice)


def test_licences_equal_a_trial_of_all_stretches(documents):
    """Passages made up of a notice's words in disorder, with a notice that repeats a bigram."""
    draw = random.Random(8)
    notices = [("A", "you may copy and you may share this work"), ("B", "all rights reserved"), ("C", "to be or not to be or to be free of charge")]
    texts = []
    for _ in range(150):
        words = draw.choice(notices)[1].split()
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = draw.choice(["you", "to", "be", "x"])
        before, after = (draw.choices(["to", "be", "or", "all", "you", "may", "y"], k=draw.randrange(12)) for _ in range(2))
        texts.append(" ".join(before + words + after))
    found = {(r.doc_id, r.license): r.dice for r in license_scan.scan_licenses(documents(*enumerate(texts)), templates=notices).collect()}
    want = {(i, name): plain_dice(t.split(), notice.split()) for i, t in enumerate(texts) for name, notice in notices}
    assert found == pytest.approx({key: dice for key, dice in want.items() if dice >= 0.8})
    assert license_scan.scan_licenses(documents((1, "All rights reserved.")).limit(0)).count() == 0


def test_a_very_long_line_of_notices(documents):
    assert [r.dice for r in license_scan.scan_licenses(documents((1, "all rights reserved " * 20_000))).collect()] == [1]
