"""Quality rules and boilerplate lines against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from plotspark.llm import quality_rules, site_lines

WORD = re.compile("[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(inside))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_counts(spark, corpus):
    found = quality_rules.judge_documents(corpus, labels(spark, [(0, 1, 0), (None, 1, 0), (1, None, 0)])).collect()
    expected = Counter((r.doc_id, *counted(r.text)) for r in corpus.collect())
    assert Counter(tuple(r)[:6] for r in found) == expected
    for r in found:
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert r.base_failed == failed and not (failed and r.kept)


def test_empty_table(spark, no_documents):
    assert quality_rules.judge_documents(no_documents, labels(spark, [])).count() == 0
    assert site_lines.remove_boilerplate_lines(no_documents).columns == no_documents.columns


def test_suggestions_weigh_good_against_bad():
    useful = [("symbols_per_word", "en", 0, 5000, 0), ("symbols_per_word", "en", 100, 0, 20)]
    costly = [("symbols_per_word", "en", 0, 4000, 0), ("symbols_per_word", "en", 100, 1000, 20)]
    assert quality_rules.suggest_cutoffs(useful, 0.01, 20).bins == {"symbols_per_word": {"en": 100}}
    assert quality_rules.suggest_cutoffs(costly, 0.01, 20).bins == {}


def test_steps_need_proof():
    few, many = ([("en", quality_rules.STEPS + 1, good, 0), ("en", 3, 0, 20)] for good in (50, 5000))
    assert quality_rules.certified_steps(few, 0.01, 0.05, 20) == {}
    assert quality_rules.certified_steps(many, 0.01, 0.05, 20) == {"en": 3}


def test_false_rejections_stay_within_the_risk():
    """Labels drawn with known rates: seldom does a stratum end up above the risk."""
    rng, steps = np.random.default_rng(7), quality_rules.STEPS
    rates = np.full(steps, 0.04 / steps)
    broken, used = 0, 0
    for _ in range(400):
        good = rng.multinomial(4000, [*rates, 1 - rates.sum()])
        chosen = quality_rules.certified_steps([("en", i + 1, int(g), 500) for i, g in enumerate(good)], 0.01, 0.05, 20)
        used += bool(chosen)
        broken += rates[:chosen.get("en", 0)].sum() > 0.01 + 1e-9
    assert broken <= 0.05 * 400 and used > 350


def test_rules_that_each_reject_others_are_held_back(spark):
    """Five rules that each hit their own 0.8% of the good documents may not reject 4% together."""
    rules = list(quality_rules.RULES)
    rows = []
    for i in range(40000):
        hit = i % 125 if i % 125 < len(rules) else None
        bad = i % 20 == 19
        rows.append((i, "en", i, False, *[150 if bad or hit == r else 0 for r in range(len(rules))], int(not bad)))
    columns = ", ".join(["doc_id long, stratum string, text_key long, base_failed boolean", *(f"{r}_bin int" for r in rules), "quality int"])
    measured = spark.createDataFrame(rows, columns)
    cutoffs = quality_rules.fit_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    lost = sum(any(r[4 + n] >= cutoffs.bins.get(rule, {}).get("en", 1000) for n, rule in enumerate(rules)) for r in rows if r[-1])
    assert lost <= 0.01 * sum(r[-1] for r in rows)


def test_binomial_tail():
    assert abs(quality_rules._at_most(1, 3, 0.5) - 0.5) < 1e-12


def test_rejects_by_learned_cutoff(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{clean} id{i}" + (" ###" * 30 if i % 10 == 0 else ""), "en", "s") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    marks = labels(spark, [(i, int(i % 10 != 0), 0) for i in range(3000)])
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs, marks).collect()}
    assert kept == {i for i in range(3000) if i % 10}


def test_lines_on_many_sites_go(corpus):
    spread = {}
    for r in corpus.collect():
        for line in (r.text or "").split("\n"):
            if line.strip(BLANKS) and r.source is not None:
                spread.setdefault(line.strip(BLANKS), set()).add(r.source)
    common = {line for line, sites in spread.items() if len(sites) >= 10}
    assert common == {"shared line"}
    cleaned = site_lines.remove_boilerplate_lines(corpus)
    assert cleaned.columns == corpus.columns

    def expected(r):
        return None if r.text is None else "\n".join(x for x in r.text.split("\n") if x.strip(BLANKS) not in common)

    assert Counter((r.doc_id, r.text, r.key, r.document) for r in cleaned.collect()) == Counter(
        (r.doc_id, expected(r), r.key, r.document) for r in corpus.collect())


def test_copied_articles_keep_their_text(spark):
    # Made-up texts: one article on 20 sites, some copies slightly changed, and a notice under unlike texts.
    article = "\n".join(" ".join(f"word{i * k % 211}" for i in range(1, 41)) for k in range(1, 11))
    rows = [(i, article + (" end" if i % 4 == 0 else ""), f"site{i}") for i in range(20)]
    own = [" ".join(f"own{n}x{i}" for i in range(60)) for n in range(12)]
    rows += [(100 + n, f"{text}\nall rights reserved", f"site{n}") for n, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.remove_boilerplate_lines(docs).collect()}
    assert found == {i: text for i, text, _ in rows[:20]} | {100 + n: text for n, text in enumerate(own)}


def test_reprints_under_new_introductions_keep_their_text(spark):
    # Made-up texts: one article on 20 sites, each with an introduction of its own, and a notice on 50 sites.
    article = [" ".join(f"word{i * k % 211}" for i in range(1, 41)) for k in range(1, 11)]
    notice = "all rights reserved"
    rows = [(i, "\n".join([" ".join(f"intro{i}x{j}" for j in range(40)), *article, notice]), f"site{i}") for i in range(20)]
    rows += [(100 + i, " ".join(f"own{i}x{j}" for j in range(60)) + f"\n{notice}", f"site{i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.remove_boilerplate_lines(docs).collect()}
    assert found == {i: text[:-len(notice) - 1] for i, text, _ in rows}
