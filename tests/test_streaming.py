"""Rows that arrive and are withdrawn again."""

from __future__ import annotations

import os
from collections import Counter

from plotspark.streaming.audit import current_rows

SCHEMA = "site_code string, name_accepted string, cover_percent double, delta int"


def test_withdrawals_take_back_equal_rows_in_one_read(spark, tmp_path):
    # Made-up cover rows: repeated, withdrawn once, withdrawn more often than they came, and with missing values.
    rows = [("A", "moss", 1.0, 1)] * 3 + [("A", "moss", 1.0, -1), ("B", "moss", 2.0, 1), ("B", "moss", 2.0, -1), ("B", "moss", 2.0, -1),
            (None, "moss", None, 1), (None, "moss", None, 1), (None, "moss", None, -1), ("C", "moss", 3.0, -1), ("D", "moss", 4.0, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(str(tmp_path), "cover_observation", "rows"))
    left = current_rows(spark, "cover_observation", str(tmp_path))
    assert Counter(map(tuple, left.collect())) == Counter({("A", "moss", 1.0): 2, (None, "moss", None): 1})
    assert left._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
