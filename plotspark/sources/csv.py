"""UTF-8 CSV with a header, NULL written as NA.

Values holding the separator, quotes or line breaks are quoted, quotes are
doubled and surrounding spaces are kept, so every row reads back unchanged
with the same schema.  The one value that cannot survive is the text "NA",
which would read back as NULL; writing it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotspark.operators.sqltext import quote

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "NA",
    "quote": "\"",
    "escape": "\"",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV part files under ``path``, columns in their current order."""
    refused = F.raise_error(F.lit("this format cannot hold the text NA")).cast("string")
    texts = {f.name: F.when(F.col(quote(f.name)) == "NA", refused).otherwise(F.col(quote(f.name)))
             for f in df.schema.fields if f.dataType.typeName() == "string"}
    (df.withColumns(texts).write.mode(mode)
       .option("header", "true").option("encoding", "UTF-8").option("nullValue", "NA")
       .option("emptyValue", "\"\"").option("quote", "\"").option("escape", "\"")
       .option("quoteAll", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any header CSV) with a declared schema."""
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.option("mode", "FAILFAST").csv(path)
