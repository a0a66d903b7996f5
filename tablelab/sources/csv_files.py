"""CSV export and import that preserve whitespace and special characters.

Spark's defaults trim whitespace and escape with backslashes. These options follow RFC 4180
instead. Nulls and empty strings are both written as an empty field and read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so cap the file size to limit the input of each read task.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of UTF-8 CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).mode(mode).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by ``write_csv``, failing on a header mismatch or malformed row."""
    read_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **read_options).csv(path)
