"""Read CSV text in which some lines are broken, line by line.

Every line is a record, so a large file is read by many tasks.  Empty fields are null and
quoted empty fields are empty text.  A line is broken if it has too few or too many fields
or a quote without its partner, or if it is blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BROKEN = "broken_line"
# The null value is one that no file holds, so that quoted empty text stays apart from null.
OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN, "escape": '"', "nullValue": "\u0001",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The text columns of ``schema``, and ``broken_line``: the text of a broken line, whose columns are null.

    Every file starts with a header of the column names."""
    names = schema.fieldNames()
    fields = ", ".join(f"`{c}` string" for c in [*names, BROKEN])
    lines = spark.read.text(path).where(F.replace("value", F.lit('"'), F.lit("")) != ",".join(names))
    parsed = lines.select("value", F.from_csv("value", fields, OPTIONS).alias("row"))
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    broken = F.col(f"row.{BROKEN}").isNotNull() | odd | (F.col("value") == "")
    return parsed.select(*[F.when(~broken, F.col(f"row.`{c}`")).alias(c) for c in names],
                         F.when(broken, F.col("value")).alias(BROKEN))
