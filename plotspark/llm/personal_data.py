"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Two sets of generators propose spans.  Strict ones follow fixed formats with
exact checks (octets, Luhn digits, digit counts); what they find is always
reported.  Loose ones propose anything that resembles such data, for example
numbers in national formats or addresses written with "(at)", and overlap the
strict spans.  Boosted trees decide about those from format and context.

The trees learn from the corpus itself: a loose candidate that passes a strict
check, once "(at)" and "(dot)" are written as signs, is a positive example.
No check tells numbers in national formats from others.  They are examples where
the word before them does, such as "tel" or "order"; half of them are shown
without that word, so that the trees learn the formats as well.  Any other
candidate is a negative example.  Positives are also shown with their tell-tale
plus sign hidden, so that the trees have to use the rest.  A held-out part of the
examples sets the score from which a candidate counts: the lowest one with the
wanted precision.  If no score reaches it, only the strict spans remain.

The trained trees are turned into column expressions, so that finding and
redacting run inside Spark SQL without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotspark.llm.common import let, read_corpus_table, stored, with_text

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers keep matching linear on very long runs; a match can
# only start where a run starts or where the match before it ended.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++"
               r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])++",
}
# Unsigned numbers grouped like national phone numbers.
NATIONAL = (r"^(?=(?:[^0-9]*[0-9]){7,12}[^0-9]*$)(?:\([0-9]{2,5}\)[ .-]?|0[0-9]{1,4}[ .-]|[0-9]{3}[ .-])"
            r"[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}$")
# Words right before a number that say what it is.
PHONE_WORDS = r"(?i)(?:phone|tel|call|fax|mobile|cell)[^A-Za-z0-9]*$"
OTHER_WORDS = r"(?i)(?:order|invoice|item|part|ref|reference|isbn|serial|account|version|page|id|no)[^A-Za-z0-9]*$"
# A cheap test that every match of a generator passes.
HINTS = {"email": "@", "address": "@|[(\\[]at[)\\]]", "ip": "[0-9]\\.[0-9]", "phone": "\\+[0-9]",
         "card": "[0-9][ -]?[0-9]", "number": "[0-9]"}

BEFORE, AFTER = 24, 12
MIN_LOOSE_DIGITS = 7


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum, doubling every second one from the right, ends in 0."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(
        d.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """The strict checks of each kind that its pattern can't express."""
    return let(_digits(value), lambda digits: let(F.length(digits), lambda n: F
        .when(kind == "email", F.lit(True))
        .when(kind == "ip", F.forall(F.split(value, "\\."), lambda part: F.coalesce(
            part.try_cast("decimal(38,0)") <= 255, F.lit(False))))
        .when(kind == "card", n.between(13, 19) & _luhn(digits))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(F.lit(False))))


def _looks_strict(value: Column) -> Column:
    """Whether a loose candidate as a whole is personal data by a strict kind."""
    found = F.lit(False)
    for kind, pattern in STRICT.items():
        found = found | (value.rlike(f"^{pattern}$") & is_valid(F.lit(kind), value))
    return found


def _label(value: Column, before: Column) -> Column:
    """1 for loose candidates that are personal data, 0 for others, NULL where neither a check nor a word can tell."""
    signs = F.regexp_replace(F.regexp_replace(value, r" ?(?:@|[(\[]at[)\]]) ?", "@"), r" ?[(\[]dot[)\]] ?", ".")
    return let(signs, lambda v: F.when(_looks_strict(v), 1.0).when(~v.rlike(NATIONAL), 0.0)
               .when(before.rlike(PHONE_WORDS), 1.0).when(before.rlike(OTHER_WORDS), 0.0))


def _features(value: Column, before: Column, after: Column) -> Column:
    """Format and context of a candidate as an array of numbers."""
    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{pattern}]+", ""))

    flags = [value.startswith("+"), value.startswith("("), value.contains("@"),
             before.rlike("[A-Za-z0-9=_\"]$"), after.rlike("^[A-Za-z0-9_\"]"),
             before.rlike(PHONE_WORDS), before.rlike(OTHER_WORDS),
             before.rlike("(?i)(card|visa|credit|pay)[^A-Za-z]*$"),
             before.rlike("(?i)(key|token|secret|password)[^A-Za-z]*$")]
    return F.transform(F.array(count("0-9"), count("."), count("\\x20"), count("()\\[\\]"), F.length(value),
                               F.size(F.split(value, "[^0-9]+")), *[f.cast("int") for f in flags]),
                       lambda x: x.cast("double"))


PLUS_FEATURE, DIGITS_FEATURE = 6, 0
WORD_FEATURES = [11, 12]


@dataclass
class Trees:
    """Boosted trees as nested ``(feature, threshold, left, right)`` tuples with numbers as leaves."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    threshold: float = float("inf")

    def score(self, features: Column) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, walk(left)).otherwise(walk(right))

        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            total = total + weight * walk(tree)
        return total


def _tree(node) -> object:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match with the length of the text since the match before it, and its surroundings."""
    def zipped(parts: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), lambda value, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(parts[i]).alias("gap"), value.alias("value"),
            F.right(parts[i], F.lit(BEFORE)).alias("before"), F.left(parts[i + 1], F.lit(AFTER)).alias("after")))

    return F.when(text.rlike(HINTS[kind]), let(F.split(text, pattern, -1), zipped))


def _candidates(text: Column) -> Column:
    """The matches of all generators; none for NULL texts."""
    found = [_matches(text, kind, pattern) for kind, pattern in (STRICT | LOOSE).items()]
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,value:string,before:string,after:string>>")
    return F.concat(*[F.coalesce(f, none) for f in found])


def _is_loose(kind: Column) -> Column:
    return kind.isin(list(LOOSE))


def fit_trees(found: DataFrame, max_examples: int = 20_000, precision: float = 0.99, rounds: int = 8) -> Trees:
    """Learn from loose candidates (``value``, ``before``, ``after``).

    At most ``max_examples`` candidates are used, taken in the order of a hash.
    Returns trees that accept nothing if the examples are all of one class or
    no score reaches ``precision`` on the held-out fifth.
    """
    order = F.xxhash64("value", "before", "after")
    sample = (found.where((F.col("kind") == "address") | (F.length(_digits(F.col("value"))) >= MIN_LOOSE_DIGITS))
              .select("value", "before", "after", _label(F.col("value"), F.col("before")).alias("label"))
              .where(F.col("label").isNotNull()).distinct().orderBy(order).limit(max_examples)
              .select(_features(F.col("value"), F.col("before"), F.col("after")).alias("x"), "label",
                      (F.pmod(order, F.lit(5)) == 0).alias("held"),
                      (F.col("value").rlike(NATIONAL) & (F.pmod(F.shiftright(order, 8), F.lit(2)) == 0)).alias("wordless")))
    sample = sample.withColumn("x", F.when(F.col("wordless"), F.transform(
        "x", lambda v, i: F.when(i.isin(WORD_FEATURES), 0.0).otherwise(v))).otherwise(F.col("x"))).drop("wordless")
    masked = sample.where((F.col("label") == 1) & (F.col("x")[PLUS_FEATURE] == 1)).withColumn(
        "x", F.transform("x", lambda v, i: F.when(i == PLUS_FEATURE, 0.0).when(
            i == DIGITS_FEATURE, v - 1).otherwise(v)))
    rows = stored(sample.unionByName(masked).withColumn("features", array_to_vector("x")), "span-examples")
    sizes = {(r["label"], r["held"]): r["count"] for r in rows.groupBy("label", "held").count().collect()}
    if len(sizes) < 4:
        return Trees()
    model = GBTClassifier(maxIter=rounds, maxDepth=4, seed=1).fit(rows.where(~F.col("held")))
    trees = Trees([_tree(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights))
    scored = (rows.where("held").groupBy(F.round(trees.score(F.col("x")), 2).alias("score"))
              .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("score")).collect())
    good = seen = 0
    for r in scored:
        good, seen = good + r["good"], seen + r["n"]
        if good >= precision * seen:
            trees.threshold = r["score"]
    return trees


def _accepted(trees: Trees, value: Column, before: Column, after: Column) -> Column:
    if trees.threshold == float("inf"):
        return F.lit(False)
    return ((value.rlike("[@\\[(]") | (F.length(_digits(value)) >= MIN_LOOSE_DIGITS))
            & let(_features(value, before, after), lambda x: F.round(trees.score(x), 2) >= trees.threshold))


def _loose_kind(value: Column) -> Column:
    return (F.when(value.rlike("[A-Za-z@]"), "email").when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(F.length(_digits(value)) >= 13, "card").otherwise("phone"))


def find_personal_data(docs: DataFrame, **options: float) -> DataFrame:
    """All spans of every document.

    Returns ``doc_id`` and ``spans``, an array of structs with ``kind``,
    ``start`` and ``end`` in code points (end exclusive) and ``strict`` (found by
    a fixed format), ordered by kind and start.  Loose spans that overlap
    another one are left out.  NULL and empty texts have no spans; repeated rows
    each get their own result; other columns are ignored.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                              _candidates(F.col("text")).alias("found")), "span-candidates")
    each = rows.where(F.size("found") > 0).select("row", F.explode("found").alias("c")).select("row", "c.*")
    trees = fit_trees(each.where(_is_loose(F.col("kind"))), **options)
    in_order = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    value = F.col("value")
    placed = (each.repartition("row").withColumn("end", F.sum(F.col("gap") + F.length("value")).over(in_order))
              .withColumn("strict", ~_is_loose(F.col("kind")))
              .where(F.when(F.col("strict"), is_valid(F.col("kind"), value))
                     .otherwise(_accepted(trees, value, F.col("before"), F.col("after"))))
              .select("row", F.when(F.col("strict"), F.col("kind")).otherwise(_loose_kind(value)).alias("kind"),
                      (F.col("end") - F.length("value")).alias("start"), "end", "strict"))
    near = Window.partitionBy("row").orderBy("start", F.desc("strict"), "end")
    strict_start = F.when(F.col("strict"), F.col("start"))
    clear = (placed
             .withColumn("last_end", F.max("end").over(near.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("next_start", F.min(strict_start).over(near.rowsBetween(1, Window.unboundedFollowing)))
             .where(F.col("strict") | (F.coalesce(F.col("last_end") <= F.col("start"), F.lit(True))
                                       & F.coalesce(F.col("next_start") >= F.col("end"), F.lit(True)))))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("order")
    spans = clear.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct(place, F.col("start"), F.col("end"), F.col("kind"), F.col("strict")))).alias("s"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>")
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce(F.transform(
        "s", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                s["strict"].alias("strict"))), none).alias("spans"))


def redact_personal_data(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    All rows and columns stay; ``n_chars``, where present, is brought up to date
    for texts that change.
    """
    loose = docs.select(F.explode(_candidates(F.col("text"))).alias("c")).select("c.*").where(
        _is_loose(F.col("kind")))
    trees = fit_trees(loose, **options)

    def replaced(text: Column, kind: str, pattern: str) -> Column:
        def mask(m: Column, i: Column, parts: Column) -> Column:
            if kind in STRICT:
                return F.when(is_valid(F.lit(kind), m), f"[{kind.upper()}]").otherwise(m)
            return F.when(_accepted(trees, m, F.right(parts[i], F.lit(BEFORE)), F.left(parts[i + 1], F.lit(AFTER))),
                          F.concat(F.lit("["), F.upper(_loose_kind(m)), F.lit("]"))).otherwise(m)

        joined = let(F.split(text, pattern, -1), lambda parts: F.concat(parts[0], F.array_join(F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            lambda m, i: F.concat(mask(m, i, parts), parts[i + 1])), "")))
        return F.when(text.rlike(HINTS[kind]), joined).otherwise(text)

    def redact(text: Column) -> Column:
        return let(text, lambda t: _chain(t, list((STRICT | LOOSE).items())))

    def _chain(text: Column, steps: list[tuple[str, str]]) -> Column:
        if not steps:
            return text
        return let(replaced(text, *steps[0]), lambda t: _chain(t, steps[1:]))

    return with_text(docs, redact(F.col("text")))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts per kind, a digest of the strict spans and the list of all spans of every document."""
    found = find_personal_data(read_corpus_table(spark, tables, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
