"""Readers of the log, the rule catalogue and the result-file archive.

Tables live in one folder as ``<folder>/<table>.parquet`` (a file or a
partitioned dataset directory).  Every reader declares its schema, so a
missing or misspelt field fails loudly instead of being inferred.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from wafscope import schema as S
from wafscope.config import Scope

FIREWALL_LOG = "firewall_log"
WAF_RULES = "waf_rules"
RESULT_FILES = "result_files"
BOT_RATE_ROWS = "bot_rate_rows"
SCRAPED_PRODUCT_ROWS = "scraped_product_rows"

_SCHEMAS = {
    FIREWALL_LOG: S.RAW_LOG,
    WAF_RULES: S.WAF_RULES,
    RESULT_FILES: S.RESULT_FILES,
    BOT_RATE_ROWS: S.BOT_RATE_ROWS,
    SCRAPED_PRODUCT_ROWS: S.SCRAPED_PRODUCT_ROWS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


# Keys that the firewall writes with capitals.
JSON_KEYS = [
    "formatVersion", "terminatingRuleId", "terminatingRuleType", "httpRequest", "clientIp", "httpVersion",
    "httpMethod", "requestId",
]


def as_written(kind: DataType) -> DataType:
    """The type with its field names in the firewall's own spelling."""
    names = {key.lower(): key for key in JSON_KEYS}
    if isinstance(kind, ArrayType):
        return ArrayType(as_written(kind.elementType), kind.containsNull)
    if isinstance(kind, StructType):
        return StructType([StructField(names.get(f.name, f.name), as_written(f.dataType), f.nullable) for f in kind])
    return kind


def read_json_records(spark: SparkSession, source: str) -> DataFrame:
    """Log records of a folder of JSON lines, and what is ``broken`` as it stands there.

    Keys may be in the firewall's spelling or in lower case; ``broken`` holds
    the text of a line that is no whole record, and is NULL for all others.  A
    source without any record in either spelling is refused.
    """
    lines = spark.read.text(source).where(F.trim("value") != "")
    if not lines.where(F.col("value").contains('"httpRequest"')).isEmpty():
        kind = as_written(S.RAW_LOG)
    elif not lines.where(F.col("value").contains('"httprequest"')).isEmpty():
        kind = S.RAW_LOG
    else:
        raise ValueError(f"no firewall log records in {source}")
    record = F.from_json("value", StructType([*kind, StructField("broken", StringType())]), {"columnNameOfCorruptRecord": "broken"})
    # Firewall and day can also be given by the folders that a record lies in.
    placed = [name for name in ("waf", "day") if name in lines.columns]
    rows = lines.select(record.alias("record"), *placed).select(
        "record.*", *[F.col(name).cast("string").alias(f"_{name}") for name in placed]
    )
    fields = {f.name: F.col(f.name).cast(f.dataType) for f in S.RAW_LOG}
    fields |= {name: F.coalesce(f"_{name}", name) for name in placed}
    return rows.select(*[value.alias(name) for name, value in fields.items()], "broken")


def read_logs(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a raw firewall log with the declared nested schema.

    ``source`` is a path (Parquet file or dataset directory, or JSON lines
    when ``fmt="json"``) or, with ``fmt="table"``, a catalog table name.
    JSON keys may be spelt as the firewall writes them (``httpRequest``) or in
    lower case.  Directory datasets partitioned by ``waf`` and ``day`` get partition
    pruning from the scope filter.
    """
    if fmt == "table":
        return spark.table(source)
    if fmt == "json":
        return read_json_records(spark, source).drop("broken")
    return spark.read.schema(S.RAW_LOG).format(fmt).load(source)


def read_firewall_sources(
    spark: SparkSession, sources: Mapping[str, str], fmt: str = "parquet"
) -> DataFrame:
    """One raw log from separate per-firewall sources, e.g. ``{"BC": path, "ECP": path}``.

    Each source is read with the declared schema and its rows are stamped
    with the firewall name they came from; the union is lazy, so a scope
    filter on ``waf`` prunes whole sources before anything is read.
    """
    frames = [
        read_logs(spark, source, fmt).withColumn("waf", F.lit(waf)) for waf, source in sources.items()
    ]
    if not frames:
        raise ValueError("no firewall sources given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*[f.name for f in S.RAW_LOG.fields])


def firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIREWALL_LOG)


def in_scope(scope: Scope) -> Column:
    """Predicate selecting one firewall's day partition."""
    return (F.col("waf") == F.lit(scope.waf)) & (F.col("day") == F.lit(scope.day))


def scoped(raw: DataFrame, scope: Scope) -> DataFrame:
    """Rows of one firewall and day; pushed to the scan as a filter."""
    return raw.where(in_scope(scope))


def busiest_day(raw: DataFrame, waf: str) -> str:
    """The day partition of ``waf`` with the most records (latest on ties).

    Used when a report is asked for a firewall without naming a day.  Only
    the ``waf`` and ``day`` columns are scanned and a single row returns.
    """
    row = (
        raw.where(F.col("waf") == F.lit(waf))
        .groupBy("day")
        .count()
        .orderBy(F.desc("count"), F.desc("day"))
        .select("day")
        .first()
    )
    if row is None:
        raise ValueError(f"no log records for firewall {waf!r}")
    return row["day"]
