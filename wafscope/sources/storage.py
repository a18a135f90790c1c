"""Result and request-day storage with write-if-absent semantics.

A stored output is a folder written by one Spark job.  It counts as stored
only when Spark's ``_SUCCESS`` marker and our ``_ROWS`` marker (the row count,
written last) are both present, so a failed or partial write is always
redone, and an existing complete output is kept unless ``force`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wafscope.config import Scope

ROWS_MARKER = "_ROWS"
SUCCESS_MARKER = "_SUCCESS"
OUTDATED = " outdated"

# CSV layout of stored results: header line, RFC 4180 quoting with doubled
# quotes, NULL as an empty unquoted field, the empty string as "", white space
# kept, and timestamps with their UTC offset so any reader's time zone parses
# them back to the same instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # An unquoted empty field reads as NULL, a quoted one as the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _marker(spark: SparkSession, path: str) -> str:
    """Text of an output's row marker, empty if it has none."""
    fs, base = hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    rows = jvm.org.apache.hadoop.fs.Path(base, ROWS_MARKER)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(base, SUCCESS_MARKER)) or not fs.exists(rows):
        return ""
    stream = fs.open(rows)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return (reader.readLine() or "").strip()
    finally:
        stream.close()


def stored_rows(spark: SparkSession, path: str) -> int | None:
    """Row count of a completely stored output, or None if it is not stored or outdated."""
    text = _marker(spark, path)
    return int(text) if text.isdigit() else None


def last_stored_rows(spark: SparkSession, path: str) -> int | None:
    """Row count of a completely stored output, outdated or not, or None if there is none."""
    text = _marker(spark, path).removesuffix(OUTDATED)
    return int(text) if text else None


def mark_outdated(spark: SparkSession, path: str) -> None:
    """Let a stored output count as not stored, so that the next write replaces it."""
    rows = stored_rows(spark, path)
    if rows is not None:
        _mark_rows(spark, path, f"{rows}{OUTDATED}")


def _mark_rows(spark: SparkSession, path: str, n: int | str) -> None:
    fs, base = hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(base, ROWS_MARKER), True)
    try:
        out.write(bytearray(f"{n}\n".encode()))
    finally:
        out.close()


def _write_once(df: DataFrame, path: str, force: bool, write, count_written=None) -> int:
    """Write ``df`` with ``write(df, path)`` unless already stored; return its rows.

    ``count_written(path)`` counts the rows from the written files when the
    format allows it exactly (Parquet footers); otherwise the frame is
    persisted, counted and written, so it is computed once.
    """
    spark = df.sparkSession
    if not force:
        existing = stored_rows(spark, path)
        if existing is not None:
            return existing
    if count_written is not None:
        write(df, path)
        n = count_written(path)
    else:
        kept = df.persist()
        try:
            n = kept.count()
            write(kept, path)
        finally:
            kept.unpersist()
    _mark_rows(spark, path, n)
    return n


def result_path(root: str, scope: Scope, report: str, name: str) -> str:
    """``<root>/<waf>/<report>/<yyyy-MM-dd>/<name>.csv``."""
    return f"{root.rstrip('/')}/{scope.waf}/{report}/{scope.iso_day}/{name}.csv"


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become text such as ``[a, b]``, since CSV holds only scalars."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            text = F.concat(F.lit("["), F.array_join(F.col(f.name), ", "), F.lit("]"))
            cols.append(text.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_result(
    df: DataFrame, root: str, scope: Scope, report: str, name: str, force: bool = False
) -> int:
    """Store a report result as one CSV file with a header; return its row count.

    Results are bounded by their report limits, so they are written from one
    partition into one file.  A one-column row holding only NULL is an empty
    line in CSV and does not survive reading back; its count does.
    """

    def write(frame: DataFrame, path: str) -> None:
        csv_ready(frame).coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)

    return _write_once(df, result_path(root, scope, report, name), force, write)


def request_day_path(root: str, scope: Scope) -> str:
    """``<root>/waf=<waf>/date=<yyyy-MM-dd>``: one folder per firewall and date."""
    return f"{root.rstrip('/')}/waf={scope.waf}/date={scope.iso_day}"


def store_table(df: DataFrame, path: str, force: bool = False) -> int:
    """Store a table as Snappy Parquet unless it is stored already; return its row count."""

    def write(frame: DataFrame, path: str) -> None:
        frame.write.mode("overwrite").option("compression", "snappy").parquet(path)

    # A row count of Parquet files reads only their footers.
    return _write_once(df, path, force, write, lambda path: df.sparkSession.read.parquet(path).count())


def store_request_day(df: DataFrame, root: str, scope: Scope, force: bool = False) -> int:
    """Store one normalised request day; return its row count."""
    return store_table(df, request_day_path(root, scope), force)


def read_request_day(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Read a stored request day back, with the declared request-table schema."""
    from wafscope.schema import REQUEST_TABLE

    return spark.read.schema(REQUEST_TABLE).parquet(request_day_path(root, scope))


def read_csv_result(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


_PATH_PARTS = r"/([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/([^/]+)\.csv(/[^/]*)?$"


def read_result_history(
    spark: SparkSession, root: str, report: str, name: str, schema
) -> DataFrame:
    """Rows of one result over all stored firewalls and days, in one scan.

    The firewall and day come from each file's path.  ``line_no`` is the
    1-based data line within the file: a multi-line CSV file is never split,
    so one task reads it front to back, and the increasing row id orders its
    lines.
    """
    from pyspark.sql import Window

    pattern = f"{root.rstrip('/')}/*/{report}/*/{name}.csv"
    df = read_csv_result(spark, pattern, schema).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    line = F.row_number().over(Window.partitionBy("_file").orderBy("_seq"))
    return df.select(
        F.regexp_extract("_file", _PATH_PARTS, 1).alias("waf"),
        F.regexp_extract("_file", _PATH_PARTS, 3).alias("day"),
        line.cast("int").alias("line_no"),
        *[F.col(f.name) for f in schema.fields],
    )


def read_column_history(spark: SparkSession, root: str, report: str, name: str, column: str) -> DataFrame:
    """Rows of a result with a single text column over all stored firewalls and days.

    A NULL is an empty line there, which CSV readers skip.  Each file, whose
    length the report limits, is therefore read whole and cut into its records.
    """
    pattern = f"{root.rstrip('/')}/*/{report}/*/{name}.csv"
    files = spark.read.text(pattern, wholetext=True).select(F.col("_metadata.file_path").alias("_file"), "value")
    text = F.regexp_replace("value", "\r\n", "\n")
    text = F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))
    # A record ends at a line break outside quotes.
    records = F.regexp_extract_all(text, F.lit(r'((?:"[^"]*+"|[^"\n]++)*+)\n'), F.lit(1))
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "multiLine")}
    value = F.when(F.col("record") != "", F.from_csv("record", f"{column} string", options)[column])
    return files.select("_file", F.posexplode(records).alias("line_no", "record")).where("line_no > 0").select(
        F.regexp_extract("_file", _PATH_PARTS, 1).alias("waf"), F.regexp_extract("_file", _PATH_PARTS, 3).alias("day"),
        "line_no", value.alias(column),
    )


def list_result_files(spark: SparkSession, root: str, report: str, name: str) -> DataFrame:
    """Every stored file of one result, header-only files included: waf, day, path.

    Only file names are listed; no file content is read.
    """
    pattern = f"{root.rstrip('/')}/*/{report}/*/{name}.csv"
    files = spark.read.format("binaryFile").load(pattern).select("path")
    return files.select(
        F.regexp_extract("path", _PATH_PARTS, 1).alias("waf"),
        F.regexp_extract("path", _PATH_PARTS, 3).alias("day"),
        "path",
    )


# Tables that grow: Parquet folders by firewall and day to which jobs only add
# files, so they can be read while they grow.


def append_rows(rows: DataFrame, path: str) -> None:
    """Add rows to a table by ``waf`` and ``day``, with as many files as each day's size asks for."""
    rows.hint("rebalance", "waf", "day").write.mode("append").partitionBy("waf", "day").parquet(path)


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that ``append_rows`` writes; empty if nothing has been added yet."""
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder) or not any(status.isDirectory() for status in fs.listStatus(folder)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
