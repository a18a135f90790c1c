"""Requests by the listed network that contains the client's address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions.networks import address_bits, network_name


def network_matches(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Requests and blocks per firewall and listed network, the longest prefix first.

    ``networks`` has a column ``network`` such as ``10.1.0.0/16`` or
    ``2001:db8::/32``, of any prefix length; bits beyond it are ignored, and so
    are repeated or malformed entries.  Requests whose address is missing,
    malformed or in no listed network count under NULL.

    Requests are summed by address first.  An address then looks up its own
    prefix of each length that is listed, 162 at most, by an equi-join.
    """
    size = F.try_element_at(F.split("network", "/"), F.lit(2)).try_cast("int")
    listed = (
        networks.select(address_bits(F.substring_index("network", "/", 1)).alias("bits"), size.alias("size"))
        .where((F.col("size") >= 0) & (F.col("size") <= F.length("bits")))
        .select(F.length("bits").alias("width"), F.expr("substring(bits, 1, size)").alias("prefix")).distinct()
    )
    lengths = listed.select("width", F.length("prefix").alias("size")).distinct().collect()
    sizes = {width: F.array(*[F.lit(r["size"]) for r in lengths if r["width"] == width]).cast("array<int>") for width in (32, 128)}
    addresses = (
        requests.groupBy("waf", "client_ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("action") == F.lit(C.BLOCK_ACTION)).alias("blocks"))
        .withColumn("bits", address_bits(F.col("client_ip")))
    )
    width = F.length("bits")
    tried = addresses.select(
        "waf", "client_ip", "requests", "blocks", width.alias("width"),
        F.explode_outer(
            F.transform(F.when(width == 32, sizes[32]).when(width == 128, sizes[128]), lambda size: F.substr("bits", F.lit(1), size))
        ).alias("prefix"),
    )
    found = tried.join(listed.withColumn("listed", F.col("prefix")), ["width", "prefix"], "left")
    best = found.groupBy("waf", "client_ip").agg(
        F.first("width").alias("width"), F.max_by("listed", F.length("listed")).alias("prefix"),
        F.first("requests").alias("requests"), F.first("blocks").alias("blocks"),
    )
    return (
        best.groupBy("waf", F.when(F.col("prefix").isNotNull(), F.col("width")).alias("width"), "prefix")
        .agg(F.sum("requests").alias("num_requests"), F.sum("blocks").alias("blocked"))
        .select("waf", network_name(F.col("prefix"), F.col("width")).alias("network"), "num_requests", "blocked")
    )
