"""Ordered-rule classifier of lichen and bryophyte taxa into functional groups.

Rules are data (``vocabularies.FUNCTIONAL_GROUP_RULES``): each names a group
and lists of families, genera and accepted names.  When several rules match
a taxon the later rule wins, so the rules are folded into one ``CASE``
evaluated from the last rule back to the first.  A rule's test is the
three-valued OR of its list tests; a NULL column makes its test unknown, and
the first test that is not false decides: true gives the rule's group,
unknown gives NULL.  Long lists become hash-set lookups (``InSet``) inside
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotspark import vocabularies as V

_FIELDS = {"family": "family", "genus": "genus_accepted", "name": "name_accepted"}


def rule_test(rule: dict) -> Column:
    """Three-valued test of one rule: any of its list memberships."""
    test = None
    for key, column in _FIELDS.items():
        terms = rule.get(key) or []
        if not terms:
            continue
        member = F.col(column).isin(list(terms))
        test = member if test is None else (test | member)
    return test if test is not None else F.lit(False)


def functional_group(rules: list[dict] = V.FUNCTIONAL_GROUP_RULES,
                     default: str = V.DEFAULT_FUNCTIONAL_GROUP) -> Column:
    """The functional group of the current row: the last rule whose test is not false decides."""
    expr = None
    for rule in reversed(rules):
        test = rule_test(rule)
        if expr is None:
            expr = F.when(test, F.lit(rule["group"]))
        else:
            expr = expr.when(test, F.lit(rule["group"]))
        expr = expr.when(test.isNull(), F.lit(None).cast("string"))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def classify_taxa(taxa: DataFrame, rules: list[dict] = V.FUNCTIONAL_GROUP_RULES,
                  default: str = V.DEFAULT_FUNCTIONAL_GROUP) -> DataFrame:
    """Add ``functional_group`` to rows carrying family, genus_accepted and name_accepted."""
    return taxa.withColumn("functional_group", functional_group(rules, default))
