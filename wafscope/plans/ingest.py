"""Landing delivered log records, and merging them into the request table.

Both jobs only add files to what is stored, so their tables can be read
meanwhile, and running one twice over the same input adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from wafscope.operators import normalize as N
from wafscope.operators.quality import has_request_id
from wafscope.schema import RAW_LOG, REQUEST_COLUMNS, REQUEST_TABLE
from wafscope.session import checkpoint_dir
from wafscope.sources import storage as ST
from wafscope.sources.tables import read_json_records, read_logs

QUARANTINED_LOG = StructType([*RAW_LOG, StructField("reason", StringType())])

# Which of several deliveries of a request id is the first.
DELIVERY_ORDER = ("ingested_at", "waf", "day", "timestamp")


def _quarantine_reason() -> Column:
    return (
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(~has_request_id(), F.lit("no_request_id"))
    )


def _same(left: str, right: str) -> Column:
    """The two deliveries have the same place in the delivery order."""
    same = F.lit(True)
    for name in DELIVERY_ORDER:
        same = same & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return same


# A filter of ids has so many words of 64 bits at most: a few megabytes, however many ids it stands for.
FILTER_WORDS = 1 << 18


def id_filter(ids: DataFrame) -> DataFrame:
    """A small table that tells which request ids are certainly not among ``ids`` (one column)."""
    hashed = ids.select(F.xxhash64(ids.columns[0]).alias("_hash"))
    bit = F.expr("shiftleft(1L, CAST(pmod(shiftright(_hash, 32), 64) AS INT))")
    return hashed.groupBy(F.pmod("_hash", F.lit(FILTER_WORDS)).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def told_apart(rows: DataFrame, requestid: str, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose id is certainly not in the filter ``known``, and all others.

    The filter goes to every task, so no row is shuffled for this.  The second
    part also holds a few rows whose id only looks like one in the filter.
    """
    value = F.xxhash64(requestid)
    found = F.getbit("_bits", F.pmod(F.shiftright(value, 32), F.lit(64)).cast("int")) == 1
    marked = rows.join(F.broadcast(known), F.pmod(value, F.lit(FILTER_WORDS)) == F.col("_word"), "left")
    marked = marked.withColumn("_found", F.coalesce(found, F.lit(False)))
    return marked.where(~F.col("_found")).select(*rows.columns), marked.where("_found").select(*rows.columns)


def ids_met_again(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter of the ids that come twice in ``delivered``, or there and in ``stored``.

    Both have the id as their only column.  Of the stored ids, only those that
    may have been delivered now are shuffled.
    """
    _, candidates = told_apart(stored, stored.columns[0], id_filter(delivered))
    again = delivered.unionAll(candidates).groupBy(delivered.columns[0]).count().where("count > 1")
    return id_filter(again.select(delivered.columns[0])).checkpoint()


def first_deliveries(usable: DataFrame, landed: DataFrame) -> DataFrame:
    """The rows with their ``status``: the first delivery of a request id is ``new``,
    or ``landed`` if it is the one stored; all others are ``duplicate``.
    """
    rid = F.col("httprequest.requestid")
    stored = landed.select(rid.alias("_id"), F.struct(*DELIVERY_ORDER).alias("_stored"))
    rows = usable.withColumn("_id", rid).join(stored, "_id", "left")
    order = Window.partitionBy("_id").orderBy(*[F.asc_nulls_last(name) for name in DELIVERY_ORDER])
    first = F.col("_rank") == 1
    return (
        rows.withColumns({"_rank": F.row_number().over(order), "_this": F.struct(*DELIVERY_ORDER)})
        .withColumn(
            "status",
            F.when(first & F.col("_stored").isNull(), "new")
            .when(first & _same("_this", "_stored"), "landed")
            .otherwise("duplicate"),
        )
        .drop("_id", "_rank", "_this", "_stored")
    )


def ingest(raw: DataFrame, accepted_root: str, quarantine_root: str) -> DataFrame:
    """Land the usable records once each, and set the others aside with the reason.

    A record is a duplicate if its request id was delivered earlier in this
    input or has landed from another one.  Returns per firewall and day of the
    input: received = accepted + duplicates + quarantined.  A record that has
    landed before counts as accepted again, but is not written again.
    """
    spark = raw.sparkSession
    checkpoint_dir(spark)
    marked = raw.select(*RAW_LOG.names).withColumn("reason", _quarantine_reason())
    usable = marked.where(F.col("reason").isNull()).drop("reason")
    landed = ST.read_rows(spark, accepted_root, RAW_LOG)
    rid = "httprequest.requestid"
    again = ids_met_again(usable.select(rid), landed.select(rid))
    # Most requests are delivered once; only the others are compared, and shuffled for it.
    once, others = told_apart(usable, rid, again)
    compared = first_deliveries(others, told_apart(landed, rid, again)[1]).checkpoint()
    ST.append_rows(once.unionByName(compared.where("status = 'new'").drop("status")), accepted_root)
    set_aside(marked.where(F.col("reason").isNotNull()), quarantine_root, QUARANTINED_LOG)
    duplicates = compared.where("status = 'duplicate'").groupBy("waf", "day").agg(F.count(F.lit(1)).alias("_repeats"))
    repeats = F.coalesce("_repeats", F.lit(0))
    return (
        marked.groupBy("waf", "day")
        .agg(F.count(F.lit(1)).alias("received"), F.count("reason").alias("quarantined"))
        .join(duplicates, ["waf", "day"], "left")
        .select(
            "waf", "day", "received", (F.col("received") - F.col("quarantined") - repeats).alias("accepted"),
            repeats.alias("duplicates"), "quarantined",
        )
    )


def set_aside(unusable: DataFrame, root: str, schema: StructType) -> None:
    """Add unusable records to the quarantine, but for those that it holds already."""
    digest = F.sha2(F.to_json(F.struct(*schema.names)), 256)
    known = ST.read_rows(unusable.sparkSession, root, schema).select(digest.alias("_digest"))
    new = unusable.select(*schema.names).withColumn("_digest", digest).join(known, "_digest", "left_anti")
    ST.append_rows(new.drop("_digest"), root)


# A line that is no whole record, and its event time if that could be read.
BROKEN_RECORD = StructType(
    [*(StructField(name, StringType()) for name in ("waf", "day", "source", "text")), StructField("timestamp", LongType())]
)


def import_json_logs(spark: SparkSession, sources: Mapping[str, str], broken_root: str) -> DataFrame:
    """Request rows of logs delivered as JSON, from one source per firewall.

    A source is a folder of JSON lines, with the delivery day in its ``day=``
    subfolders, or the name of a catalog table.  Every whole record gives one
    row, repeated deliveries included.  Lines that are no whole record go to
    ``broken_root`` with their text and source.
    """
    rows, broken = [], []
    for waf, source in sources.items():
        if "/" not in source:
            rows.append(read_logs(spark, source, "table").withColumn("waf", F.lit(waf)).select(*RAW_LOG.names))
            continue
        records = read_json_records(spark, source).withColumn("waf", F.lit(waf))
        rows.append(records.where(F.col("broken").isNull()).select(*RAW_LOG.names))
        cut_off = records.where(F.col("broken").isNotNull())
        broken.append(cut_off.select("waf", "day", F.lit(source).alias("source"), F.col("broken").alias("text"), "timestamp"))
    if broken:
        set_aside(reduce(DataFrame.unionAll, broken), broken_root, BROKEN_RECORD)
    return N.normalize(reduce(DataFrame.unionAll, rows), extra=("requestid", "waf"))


# Merge ----------------------------------------------------------------------

MERGED_COLUMNS = ("requestid", "waf", *REQUEST_COLUMNS)
STORED_REQUESTS = StructType(
    [StructField("requestid", StringType()), StructField("waf", StringType()), *REQUEST_TABLE,
     StructField("ingested_at", TimestampType())]
)
# How many earlier rows of its request id a stored row has replaced.
REPLACED = "replaced"


def first_of_each_id(rows: DataFrame, *then: str) -> DataFrame:
    """The earliest delivery of every request id.

    Deliveries at the same time are told apart by firewall, day, event time and
    then all other columns, so the choice never depends on the order of rows.
    """
    order = ["ingested_at", "waf", "day", "unixtime", *MERGED_COLUMNS, *then]
    by_id = Window.partitionBy("requestid").orderBy(*[F.asc_nulls_last(c) for c in dict.fromkeys(order)])
    return rows.withColumn("_rank", F.row_number().over(by_id)).where("_rank = 1").drop("_rank")


def stored_requests(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored row of each request id that no later one has replaced.

    Few requests are ever replaced, so only rows that may be are compared.
    """
    rows = ST.read_rows(spark, table_root, StructType([*STORED_REQUESTS, StructField(REPLACED, LongType())]))
    gone = rows.where(F.col(REPLACED) > 0).select("requestid", F.explode(F.sequence(F.lit(0), F.col(REPLACED) - 1)).alias(REPLACED))
    kept, others = told_apart(rows, "requestid", id_filter(gone.select("requestid")))
    return kept.unionByName(others.join(gone, ["requestid", REPLACED], "left_anti"))


def merge_batch(batch: DataFrame, table_root: str) -> list[tuple[str, str]]:
    """Merge delivered records into the stored request table.

    A new request id is added; a known one is replaced if the batch holds an
    earlier delivery.  The new row says which row it replaces, so a merge only
    adds files, and a reader sees all of it or nothing.  Returns the firewalls
    and days that changed, whose reports are out of date.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    rows = N.normalize(batch.where(has_request_id()), extra=("requestid", "waf", "ingested_at")).select(*STORED_REQUESTS.names)
    stored = stored_requests(spark, table_root)
    again = ids_met_again(rows.select("requestid"), stored.select("requestid"))
    # Most ids are new and come once; only the others are compared, and shuffled for it.
    new, others = told_apart(rows, "requestid", again)
    incoming = first_of_each_id(others)
    known = told_apart(stored, "requestid", again)[1].join(incoming.select("requestid"), "requestid", "left_semi")
    # Of equal rows the stored one wins, so merging a batch again changes nothing.
    both = known.drop(REPLACED).withColumn("_new", F.lit(1)).unionByName(incoming.withColumn("_new", F.lit(2)))
    winners = first_of_each_id(both, "_new").where("_new = 2").drop("_new")
    losers = known.select("requestid", (F.col(REPLACED) + 1).alias(REPLACED), F.struct("waf", "day").alias("_from"))
    never = F.lit(0).cast("bigint")
    placed = winners.join(losers, "requestid", "left").withColumn(REPLACED, F.coalesce(REPLACED, never)).checkpoint()
    part = F.struct("waf", "day")
    parts = placed.select(F.explode(F.array("_from", part)).alias("part")).unionAll(new.select(part.alias("part")))
    changed = parts.where("part IS NOT NULL").distinct().collect()
    if changed:
        ST.append_rows(new.withColumn(REPLACED, never).unionByName(placed.drop("_from")), table_root)
    return sorted(tuple(r["part"]) for r in changed)


def request_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The merged request table: one row per request id."""
    return stored_requests(spark, table_root).select(*MERGED_COLUMNS)
