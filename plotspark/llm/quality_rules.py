"""Quality rules whose cut-offs carry a guarantee on wrongly rejected documents.

Each rule rejects a document when a measure (symbols per word, share of
capitals, ...) reaches a cut-off.  Cut-offs are chosen per stratum (language)
from labelled documents, equal texts once.

* One half of them suggests how strict each rule may become.
* The other half tests the rules together.  In a fixed number of steps all
  cut-offs move from the most extreme texts to what was suggested.  Step by step an
  exact binomial test asks whether the rules, taken together, could reject more
  than ``risk`` of the stratum's good documents, and testing stops at the first
  step where that can't be ruled out.  A fixed order needs no correction within
  a stratum; across strata the error level is divided by their number
  (Bonferroni).

So with probability ``1 - error`` no stratum loses more than ``risk`` of its good
documents to all rules together.  Strata with too few labels to prove that get
no cut-off and keep their documents.

Everything runs as column expressions; only histograms of labelled
documents (strata x rules x bins, strata x steps) reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import let, read_corpus_table, stored, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BINS = 200
STEPS = 20

# Measure name -> (numerator, denominator, width of a bin).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.02),
    "capitals_share": ("n_capitals", "word_chars", 0.005),
    "repeated_share": ("n_repeat_words", "n_words", 0.005),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.005),
    "mean_word_length": ("word_chars", "n_words", 0.25),
}


@dataclass
class Cutoffs:
    """Chosen cut-off bin per rule and stratum; a document at or above it is rejected."""

    bins: dict[str, dict[str, int]] = field(default_factory=dict)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def text_counts(text: Column) -> Column:
    """A struct of counts over the whole text; NULL counts as an empty text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike("[^ \\t-\\r]"))
    long = lambda c: c.cast("long")
    return let(words_of(text), lambda words: let(lines, lambda found: F.struct(
        long(F.size(words)).alias("n_words"),
        long(F.length(F.array_join(words, ""))).alias("word_chars"),
        long(F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", ""))).alias("n_symbols"),
        long(F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
        long(_repeated_words(words)).alias("n_repeat_words"),
        long(F.size(found)).alias("n_lines"),
        long(F.length(F.regexp_replace(whole, "[^\\p{Lu}]+", ""))).alias("n_capitals"))))


def _fails(counts: Column) -> Column:
    """The fixed rule: too few words, or too many in repeated windows."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))


def _bin(counts: Column, rule: str) -> Column:
    part, whole, width = RULES[rule]
    share = F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return F.least(F.lit(BINS), F.floor(share / width)).cast("int")


def _measured(docs: DataFrame) -> DataFrame:
    """The counts, the fixed rule's verdict and the bin of every measure, stored without the texts."""
    counts = F.col("counts")
    counted = docs.select("doc_id", _stratum().alias("stratum"), F.xxhash64("text").alias("text_key"),
                          text_counts(F.col("text")).alias("counts"))
    return stored(counted.select("doc_id", "stratum", "text_key", "counts.*", _fails(counts).alias("base_failed"),
                                 *[_bin(counts, rule).alias(f"{rule}_bin") for rule in RULES]), "quality-counts")


def _at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
           + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


def suggest_cutoffs(histogram: list[tuple[str, str, int, int, int]], risk: float, price: float) -> Cutoffs:
    """Cut-offs from ``(rule, stratum, bin, good documents, bad documents)`` rows, each rule on its own.

    A rule may reach as far as it rejects at most ``risk`` of the good documents;
    up to there it takes the bin with the most bad documents less ``price``
    times the good ones.  A rule that gains nothing gets none.
    """
    cells: dict[tuple[str, str], dict[int, tuple[int, int]]] = {}
    for rule, stratum, b, good, bad in histogram:
        cells.setdefault((rule, stratum), {})[b] = (good, bad)
    chosen = Cutoffs()
    for (rule, stratum), by_bin in cells.items():
        total = sum(good for good, _ in by_bin.values())
        lost = caught = 0
        best, gain = None, 0.0
        for b in sorted(by_bin, reverse=True):
            lost, caught = lost + by_bin[b][0], caught + by_bin[b][1]
            if lost > risk * total:
                break
            if caught - price * lost > gain:
                best, gain = b, caught - price * lost
        if best is not None:
            chosen.bins.setdefault(rule, {})[stratum] = best
    return chosen


def certified_steps(histogram: list[tuple[str, int, int, int]], risk: float, error: float, price: float) -> dict[str, int]:
    """The last step that each stratum may take, from ``(stratum, step, good documents, bad documents)`` rows.

    ``step`` is the one at which the rules together start to reject a document.
    Of the steps that pass the test, the one that gains most is taken; strata
    without any are left out.
    """
    strata: dict[str, dict[int, tuple[int, int]]] = {}
    for stratum, step, good, bad in histogram:
        strata.setdefault(stratum, {})[step] = (good, bad)
    chosen = {}
    for stratum, by_step in strata.items():
        total = sum(good for good, _ in by_step.values())
        lost = caught = 0
        gain = 0.0
        for step in range(1, STEPS + 1):
            good, bad = by_step.get(step, (0, 0))
            lost, caught = lost + good, caught + bad
            if not total or lost > risk * total or _at_most(lost, total, risk) > error / len(strata):
                break
            if caught - price * lost > gain:
                chosen[stratum], gain = step, caught - price * lost
    return chosen


def cutoff_at(suggested: int, step: int) -> int:
    """The cut-off bin of a rule at a step: the highest bin at the first, the suggested one at the last."""
    return suggested + (BINS - suggested) * (STEPS - step) // (STEPS - 1)


def _first_step(cutoffs: Cutoffs) -> Column:
    """The step at which some rule starts to reject a document; one past the last if none does."""
    steps = [F.lit(STEPS + 1)]
    for rule, by_stratum in sorted(cutoffs.bins.items()):
        limits = F.create_map(*[x for stratum, suggested in sorted(by_stratum.items()) for x in (
            F.lit(stratum), F.array(*[F.lit(cutoff_at(suggested, step)) for step in range(1, STEPS + 1)]))])
        own = F.coalesce(F.try_element_at(limits, F.col("stratum")), F.array().cast("array<int>"))
        steps.append(F.lit(STEPS + 1) - F.size(F.filter(own, lambda limit: F.col(f"{rule}_bin") >= limit)))
    return F.least(*steps) if len(steps) > 1 else steps[0]


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05, price: float = 20.0) -> Cutoffs:
    """Choose cut-offs from all labelled documents that pass the fixed rule.

    ``measured`` needs ``doc_id``, ``stratum``, ``text_key`` and the bins;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is no label).
    Of equal texts the one with the smallest id counts.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    bins = [f"{rule}_bin" for rule in RULES]
    rows = stored(measured.where(~F.col("base_failed")).join(known, "doc_id").groupBy("stratum", "text_key").agg(
        F.min(F.struct("doc_id", "quality", *bins)).alias("one")).select("stratum", "text_key", "one.*"), "labelled-counts")
    suggesting = F.pmod(F.xxhash64("text_key"), F.lit(2)) == 0
    sums = [F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad")]
    by_bin = rows.where(suggesting).select("stratum", "quality", F.explode(F.create_map(
        *[x for rule in RULES for x in (F.lit(rule), F.col(f"{rule}_bin"))])).alias("rule", "bin"))
    suggested = suggest_cutoffs([tuple(r) for r in by_bin.groupBy("rule", "stratum", "bin").agg(*sums).collect()], risk, price)
    by_step = rows.where(~suggesting).select("stratum", "quality", _first_step(suggested).alias("step"))
    steps = certified_steps([tuple(r) for r in by_step.groupBy("stratum", "step").agg(*sums).collect()], risk, error, price)
    return Cutoffs({rule: {stratum: cutoff_at(b, steps[stratum]) for stratum, b in by_stratum.items() if stratum in steps}
                    for rule, by_stratum in suggested.bins.items()})


def _passes(cutoffs: Cutoffs, bin_of: Callable[[str], Column], stratum: Column) -> Column:
    """Whether every measure stays below its stratum's cut-off."""
    verdict = F.lit(True)
    for rule, by_stratum in sorted(cutoffs.bins.items()):
        if not by_stratum:
            continue
        limits = F.create_map(*[F.lit(x) for item in sorted(by_stratum.items()) for x in item])
        verdict = verdict & F.coalesce(bin_of(rule) < F.try_element_at(limits, stratum), F.lit(True))
    return verdict


def _stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit(""))


def judge_documents(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Counts and verdict per document.

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``.  A NULL text
    is an empty one (no words, so it fails the fixed rule); a NULL language is
    a stratum of its own; other columns of ``docs`` are ignored; repeated rows
    are judged one by one; an empty table gives an empty result.
    """
    measured = _measured(docs)
    cutoffs = fit_cutoffs(measured, labels, **options)
    passes = _passes(cutoffs, lambda rule: F.col(f"{rule}_bin"), F.col("stratum"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", (~F.col("base_failed") & passes).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns as they came."""
    cutoffs = fit_cutoffs(_measured(docs), labels, **options)
    return docs.where(let(text_counts(F.col("text")), lambda counts: ~_fails(counts) & _passes(
        cutoffs, lambda rule: _bin(counts, rule), _stratum())))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return judge_documents(read_corpus_table(spark, tables, "documents"),
                           read_corpus_table(spark, tables, "labels"))
