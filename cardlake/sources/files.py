"""Format options that round-trip strings losslessly, and readers for external files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlake.schemas import RAW_FIELDS

# Quotes are escaped by doubling them. Backslashes and NUL characters have no special meaning.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

# CSV encodes null as an empty field and an empty string as "". Spark reads both as null unless
# `nullValue` is a string that never occurs, so this sentinel is wrapped in a Unicode noncharacter.
_NULL_SENTINEL = "\uffffnull\uffff"

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "lineSep": "\n",
        "multiLine": "true",
        "nullValue": _NULL_SENTINEL,
    },
}

# By default, a file stream skips files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def as_glob(path: str) -> str:
    """Return a glob matching only `path`, since file streams treat a plain path as a directory."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "{" + name + "}")


def read_transactions_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read the fifteen raw fields from a CSV export by header name. Missing columns are null.

    Names must match exactly; for duplicate names, the last column is used. All files under `path`
    must share a header, or the read fails to avoid misaligned columns. Values are preserved,
    except that in a file with CRLF line endings, a CRLF inside a quoted field is read as LF.

    Disable `multi_line` if no field contains a line break, so large files can be read in parallel.
    """
    options = {**_CSV_DIALECT, "multiLine": multi_line, "nullValue": _NULL_SENTINEL}
    raw_df = spark.read.options(**options).csv(path, header=False)
    header = list(raw_df.first() or [None])

    # Spark can only validate each file's header if the column names are non-empty and unique.
    has_valid_names = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    if not has_valid_names:
        _require_same_header(raw_df, header)
    aliases = [f"cell_{index}" for index in range(len(header))]
    fields = [
        StructField(name, StringType())
        for name in (header if has_valid_names else aliases)
    ]
    df = spark.read.options(**options, enforceSchema=not has_valid_names).csv(
        path, StructType(fields)
    )

    alias_map = dict(zip(header, aliases))
    return df.toDF(*aliases).selectExpr(
        *[
            f"string({alias_map.get(key, 'NULL')}) AS {name}"
            for name, key in RAW_FIELDS.items()
        ]
    )


def stream_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream a landing directory as one row per file, so each file can have its own header."""
    files = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS).text(
        path, wholetext=True
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name",
        "_metadata.file_modification_time AS landed_at",
        "value AS csv_text",
    )


def _require_same_header(raw_df: DataFrame, header: list[str | None]) -> None:
    if len(raw_df.inputFiles()) > 1 and raw_df.columns:
        is_header = F.array(*raw_df.columns).eqNullSafe(
            F.lit(header).cast("array<string>")
        )
        files = raw_df.groupBy("_metadata.file_path").agg(
            F.bool_or(is_header).alias("has_header")
        )
        if mismatched_file := files.filter(~F.col("has_header")).first():
            raise ValueError(
                f"{mismatched_file.file_path} does not have the header {header}."
            )
