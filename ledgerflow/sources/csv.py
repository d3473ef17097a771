"""CSV scan and sink for ledger exports.

The scan reads every column as text and binds by header name: a typed CSV
schema in Spark binds by position, which breaks on reordered exports.  Quoted
fields may hold commas, doubled quotes and line breaks.  The sink writes a
folder of part files with a header, ISO dates and empty fields for nulls,
into a folder that must not exist yet: the sink never deletes earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


# Session setting: whether fields may hold line breaks (default true).
MULTILINE_SETTING = "spark.ledgerflow.csv.multiLine"

# Most rows of a written part: a part that may hold line breaks is read back by one task.
MAX_ROWS_PER_PART = 250_000


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with a header; all columns are strings.

    A file whose fields may hold line breaks is read by one task.  For large exports
    without such fields, set ``MULTILINE_SETTING`` to false, and Spark splits them.
    A missing path fails with Spark's ``PATH_NOT_FOUND`` error naming it.
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", spark.conf.get(MULTILINE_SETTING, "true"))
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as a folder of UTF-8 CSV parts with a header at ``path`` (a new folder).

    Dates are written ``yyyy-MM-dd``; nulls become empty fields and fields with
    a comma, quote or line break are quoted with inner quotes doubled.
    ``compression`` may be ``gzip``; the reader tells by the file names.
    """
    (
        df.write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .option("maxRecordsPerFile", MAX_ROWS_PER_PART)
        .option("compression", compression)
        .option("dateFormat", "yyyy-MM-dd")
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
