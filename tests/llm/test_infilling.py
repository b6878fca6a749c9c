"""Fill-in-the-middle texts against a plain regular expression and an exact round trip."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotspark.llm import infilling


@pytest.mark.parametrize("kind, places", [
    (infilling.ArrayContainer, np.array([0, 7, 9, 500, 65535])),
    (infilling.RunContainer, np.r_[3:900, 2000:2001, 60000:65536]),
    (infilling.BitmapContainer, np.flatnonzero(np.random.default_rng(1).random(65536) < 0.4)),
])
def test_every_container_selects_its_offsets(kind, places):
    found = infilling.container(places)
    assert type(found) is kind
    assert [found.select(k) for k in range(len(places))] == places.tolist()


@pytest.mark.parametrize("text", [
    "", "\n", "no line feed", "a\n\n\nb", "tail\n", "é\U0001f642\n" * 40000, "\n" * 200000, "x" * 140000 + "\ny",
    "".join("ab\n"[i] for i in np.random.default_rng(2).integers(0, 3, 150000))])
def test_line_ends(text):
    ends, offset = infilling.LineEnds(text), 0
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    assert len(ends) == len(units) and ends.offset_after(0) == 0
    for n, unit in enumerate(units, 1):
        offset += len(unit)
        if n % 97 == 1 or n == len(units):
            assert ends.offset_after(n) == offset


def expected(doc_id, text):
    """The transformation as one would write it for a single short text."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 24)]
    if not text or re.search("<[PSM]>", text):
        return text, "plain"
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[2] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm"
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm"


def test_texts_and_round_trip(corpus, no_documents, spark):
    marked = spark.createDataFrame([(900, "a <P> b\nc"), (901, "<P\n>S>\n<S\n<"), (None, "one\ntwo\nthree")], "doc_id long, text string")
    docs = corpus.unionByName(marked, allowMissingColumns=True)
    before = sorted((str(r.doc_id), r.text or "") for r in docs.collect())
    rows = (infilling.fill_in_middle(docs)
            .withColumn("restored", infilling.restored_text(F.col("text"), F.col("form"))).collect())
    assert sorted((str(r.doc_id), r.restored) for r in rows) == before
    for r in rows:
        assert (r.text, r.form) == expected("" if r.doc_id is None else r.doc_id, r.restored)
        if r.form == "plain":
            assert r.prefix_chars is None and r.middle_chars is None
        else:
            middle = r.text.split("<M>")[1]
            assert r.middle_chars == len(middle) and r.restored[r.prefix_chars:].startswith(middle)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(no_documents).count() == 0


def test_rate_leaves_the_rest_plain(corpus):
    forms = [r.form for r in infilling.fill_in_middle(corpus, rate=0).collect()]
    assert set(forms) == {"plain"}
