"""Personal data, toxicity, main text and sentence pieces on small inputs."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from plotspark.llm import main_text, personal_data, pieces, toxicity

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": all(len(p) < 9 and int(p) <= 255 for p in value.split(".")) if kind == "ip" else 0,
            "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


# Made-up addresses and numbers.
ODD_DATA = ["a@b.c@d.e", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8", "999.1.1.1 001.002.003.004", "+1 2 3 4 5 6 7 8 9 +",
            "4111-1111-1111-1111 5", "\U0001f642 é me@host.org", "+49 (30) 123456-78", "9" * 3000, "a" * 3000 + "@b.c", "@@ + ."]


def test_spans(spark, corpus):
    more = spark.createDataFrame(list(enumerate(ODD_DATA, 1000)), "doc_id long, text string")
    docs = corpus.select("doc_id", "text").unionByName(more)
    expected = Counter()
    for r in docs.collect():
        expected[r.doc_id, tuple((k, m.start(), m.end()) for k, p in FORMATS.items()
                                 for m in re.finditer(p, r.text or "") if passes(k, m[0]))] += 1
    found = Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans if s.strict))
                    for r in personal_data.find_personal_data(docs).collect())
    assert found == expected


def test_redaction_keeps_rows_and_columns(corpus, no_documents):
    redacted = personal_data.redact_personal_data(corpus)
    assert redacted.columns == corpus.columns and redacted.count() == corpus.count()
    line = next(r.text for r in redacted.collect() if r.text and r.text.startswith("write to"))
    assert line == "write to [EMAIL] or [PHONE], [CARD], 10.0.0.256 and [IP]"
    assert personal_data.redact_personal_data(no_documents).count() == 0


def test_written_out_addresses_are_found(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"mail user{'abcdefgh'[i % 8]}@host{i}.example or see order {10 ** 20 + i * 7919} today") for i in range(300)]
    rows += [(1000 + i, f"mail {name} (at) host (dot) example today") for i, name in enumerate(["ann", "bob.lee", "cy"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert {redacted[1000 + i] for i in range(3)} == {"mail [EMAIL] today"}
    assert all(str(10 ** 20 + i * 7919) in redacted[i] for i in range(300))


def test_national_numbers_alone_are_no_examples(spark):
    # Made-up numbers.
    labels = {"(555) 010-2345": None, "030 1234567": None, "555-010-2345": None, "+1 (555) 010-2345": 1.0,
              "2021-04-15 12": 0.0, "12345678901234567890": 0.0, "ann [at] host.org": 1.0}
    values = spark.createDataFrame([(v,) for v in labels], "value string")
    found = values.select("value", personal_data._label(values["value"], F.lit("a word ")).alias("label")).collect()
    assert {r.value: r.label for r in found} == labels


def test_national_numbers_are_found_by_their_words(spark):
    # Made-up numbers.
    rng = random.Random(3)

    def number():
        return rng.choice(["({}) {}-{}", "{}-{}-{}", "0{} {}{}"]).format(*(rng.randint(100, 999) for _ in range(2)), rng.randint(1000, 9999))

    words = ["tel", "phone:", "call", "order", "invoice", "serial"]
    rows = [(i, f"text {i} {words[i % 6]} {number()} and so on") for i in range(3000)]
    held = [(5000 + i, f"write or {word} {number()} today") for i in range(50) for word in ("tel", "order no")]
    docs = spark.createDataFrame(rows + held, "doc_id long, text string")
    found = [(r.text, r.doc_id) for r in personal_data.redact_personal_data(docs).collect() if r.doc_id >= 5000]
    phones = [text for text, _ in found if " tel " in text]
    assert sum("[PHONE]" in text for text in phones) >= 0.9 * len(phones)
    assert sum("[" in text for text, _ in found if "order" in text) <= 0.02 * len(phones)


def test_toxicity_on_held_out_rows(spark):
    plain = ["the garden is green today", "we walk to the river", "rain falls on the hill", "bread and soup for all"]
    # "grumble" stands for an insult.
    rows = [(i, f"{plain[i % 4]} w{i % 97} " + (f"grumble{'sx'[i % 2]}" if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (900, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (y == 1) for i, _, y in rows]) > 0.99
    one_class = toxicity.fit_toxicity(docs, marks.where("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, one_class).collect())


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div>{open}<h1>A  title</h1><p>First &amp; <b>bold</b>
line with some words.<p title="a > b">Second one has<br>words too.</p><div class='ad'>Buy now</div><ul><li>A listed item
with words</li></ul>{close}<div id="comments"><p>Nice post, thanks for it</p></div><form>Name</form>
<footer>&copy; us</footer>"""
TEXT = "A title\nFirst & bold line with some words.\nSecond one has words too.\nA listed item with words"


def test_main_text(spark):
    rows = [(1, "u", PAGE.format(open="<article>", close="</article>")), (2, None, PAGE.format(open="<div>", close="</div>")),
            (3, "u", None), (4, "u", ""), (5, "u", "just  text"), (6, "u", "<p>cut off <b"), (7, "u", "<nav>x</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = main_text.extract_main_text(pages, main_text.learn_weights(pages))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: TEXT, 2: TEXT, 3: "", 4: "", 5: "just text", 6: "cut off", 7: ""}


def test_layout_names_keep_the_article():
    long = "<p>" + "some more words to read " * 20 + "</p>"
    for start, end in (("<body class='has-sidebar'><article class='post comments-open'>", "</article>"),
                       ("<body><form id='page'><div>", "</div></form>"),
                       ("<body><div class='no-sidebar'>", "</div>")):
        page = start + long + "<div class='ad'>Buy now</div>" + long + end + "<div id='comments'>Nice post</div>"
        assert main_text.main_text(page, main_text.Weights()).count("some more words") == 40
        assert "Buy" not in main_text.main_text(page, main_text.Weights())
    comments = "<div id='comments'>" + "<article class='comment'><p>I agree with all of it</p></article>" * 100 + "</div>"
    assert "agree" not in main_text.main_text("<body><article>" + long + "</article>" + comments, main_text.Weights())


def test_lists_at_the_ends_of_an_article(spark):
    menu = "<nav><ul>" + "<li><a href='/'>Go</a></li>" * 30 + "</ul></nav>"
    plain = menu + "<article><p>" + "words of an article " * 20 + "</p></article>"
    pages = spark.createDataFrame([(i, "u", f"{plain}<!-- {i} -->") for i in range(20)], "page_id long, url string, html string")
    weights = main_text.learn_weights(pages)
    items = "<ul>" + "".join(f"<li>item{i}</li>" for i in range(30)) + "</ul>"
    text = main_text.main_text(f"{menu}<div>{items}<p>{'a few words ' * 5}</p>{items}</div>", weights)
    assert text.split("\n") == [f"item{i}" for i in range(30)] + [("a few words " * 5).strip()] + [f"item{i}" for i in range(30)]


@pytest.mark.parametrize("part, text", [
    ("<h2 id='search-trees'>Search trees</h2>", "Search trees"),
    ("<section id='social-effects'><p>How it spreads</p></section>", "How it spreads"),
    ("<p title=it's>Don't stop reading here</p>", "Don't stop reading here"),
    ("<p title='a > b'>Compared</p>", "Compared"),
    ("<table>" + "<tr><td>7</td></tr>" * 20 + "</table>", "\n".join("7" * 20)),
    ("<ul>" + "<li><a href='/x'>word</a></li>" * 20 + "</ul>", "\n".join(["word"] * 20))])
def test_parts_of_an_article_stay(part, text):
    """With tag costs as learned from pages whose articles have headings, paragraphs and line breaks only."""
    weights = main_text.Weights(tags={"h1": 0.05, "p": 0.05, "article": 0.3, "body": 1.0, "html": 1.0})
    words = "<p>" + "words of an article " * 20 + "</p>"
    around = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>", "<div class='share-buttons'>Tell others</div>", \
        "<div id='comments'><p>Nice post, thank you for it</p></div><footer>All rights reserved</footer>"
    for article in (words + part, part + words, words + part + words):
        found = main_text.main_text(f"<body>{around[0]}<article>{article}{around[1]}</article>{around[2]}</body>", weights)
        expected = article.replace(part, f"\n{text}\n").replace("<p>", "\n").replace("</p>", "\n")
        assert found.split("\n") == [line.strip() for line in expected.split("\n") if line.strip()]


def test_best_stretch_equals_brute_force():
    rng = np.random.default_rng(6)
    for _ in range(300):
        scores = [(float(c), float(w)) for c, w in rng.integers(0, 12, (rng.integers(1, 12), 2))]

        def total(start, end):
            return sum(w for _, w in scores[start:end]) - sum(c for c, _ in scores[start + 1:end])

        start, end = main_text.best_stretch(scores)
        best = max(total(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))
        assert (total(start, end) if end else 0) == best


def test_pieces_match_the_library(corpus):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = {r.doc_id: r.text for r in corpus.collect()}
    for r in pieces.encode_documents(corpus).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "") and r.round_trip


def test_runs_of_spaces():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    coder = pieces.piece_coder(pieces.default_model())
    words = ["", "word", "7", "\u65e5", "\n", ".", "\U0001f642x", "x" * 300]
    for n in [*range(1, 40), 97, 1000]:
        for word in words:
            text = "a" + " " * n + word + " " * (n % 5)
            assert coder.encode(text).tolist() == library.encode(text), text
    start = time.monotonic()
    assert len(coder.encode(" " * 1_000_000)) == len(library.encode(" " * 1_000_000))
    assert time.monotonic() - start < 5


def test_unigram_scores_match_the_library():
    model = model_format.ModelProto()
    scored = {"▁": -3.0, "a": -2.5, "b": -2.6, "c": -4.0, "ab": -3.1, "abc": -6.5, "▁a": -3.3, "bc": -4.1, "ca": -5.0}
    model.pieces.add(piece="<unk>", score=0, type=pieces.UNKNOWN)
    for piece, score in scored.items():
        model.pieces.add(piece=piece, score=score, type=pieces.NORMAL)
    model.trainer_spec.model_type = pieces.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = True
    raw = model.SerializeToString()
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=raw), pieces.PieceCoder(raw)
    for text in ("abc", "abcab cab", "aabbcc abca", "a", "bca bc", "abxxc a"):
        assert coder.encode(text).tolist() == library.encode(text), text
