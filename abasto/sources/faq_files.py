"""Reader for hand-written two-column FAQ files.

The files are not valid CSV: some answers are quoted, while others contain unquoted commas at which a CSV reader would
truncate them. Each line is therefore split on its first comma only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, regexp_replace, split

_UNQUOTED_ANSWER = """
    CASE WHEN length(answer) >= 2 AND startswith(answer, '"') AND endswith(answer, '"')
         THEN replace(substring(answer, 2, length(answer) - 2), '""', '"')
         ELSE answer END AS answer
"""


def parse_faq_files(files_df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Parse each file into one row per valid line, with ``key_col``, ``line_no``, ``question`` and ``answer``.

    The header, blank lines and lines missing a question or answer are skipped but still count toward ``line_no``.
    """
    return (
        files_df.select(
            key_col, posexplode(split(text_col, r"\r?\n")).alias("index", "line")
        )
        .filter("index > 0")
        .selectExpr(key_col, "index + 1 AS line_no", "split(line, ',', 2) AS cells")
        .selectExpr(
            key_col,
            "line_no",
            "trim(get(cells, 0)) AS question",
            "trim(get(cells, 1)) AS answer",
        )
        .selectExpr(key_col, "line_no", "question", _UNQUOTED_ANSWER)
        .filter("question != '' AND answer != ''")
    )


def read_faq_folder(spark: SparkSession, path: str) -> DataFrame:
    """Parse the UTF-8 FAQ files in a directory, taking the tenant from each file name (``<tenant>.csv``)."""
    tenant = regexp_replace("_metadata.file_name", r"\.[^.]*\z", "").alias("tenant")
    return parse_faq_files(
        spark.read.text(str(path), wholetext=True).select(tenant, "value"),
        "tenant",
        "value",
    )
