"""Client addresses that many scraper sessions depend on.

Sessions and the addresses they use form a graph.  A random walker follows its
links and at times starts anew anywhere; the share of time it spends at a node
is the node's score.  Scores are passed from addresses to sessions and back
until a bound on what further rounds can change is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.operators.campaigns import session_ip_edges
from wafscope.session import checkpoint_dir


def central_ips(
    requests: DataFrame, sessions_all_days: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Client addresses of scraper sessions with their number of sessions and their score.

    The scores of all sessions and addresses add up to 1, and each is within
    ``tolerance`` of the exact one, relative.  Stop rule: passing on a change
    of at most ``c`` for each link of a node changes every node by at most
    ``damping * c`` for each of its links, so all rounds to come together
    change it by at most ``c * damping / (1 - damping)`` for each link.
    """
    checkpoint_dir(requests.sparkSession)
    edges = session_ip_edges(requests, sessions_all_days).checkpoint()
    ips = edges.groupBy("client_ip").agg(F.count(F.lit(1)).alias("links")).checkpoint()
    sizes = edges.groupBy("c_session").agg(F.count(F.lit(1)).alias("links")).checkpoint()
    nodes = ips.count() + sizes.count()
    start = (1 - damping) / max(nodes, 1)
    # The share that each link of an address carries, and that of the round before.
    scores = ips.select("client_ip", "links", F.lit(1 / max(nodes, 1)).alias("score"), F.lit(None).cast("double").alias("change"))
    while nodes:
        share = (F.col("score") / F.col("links")).alias("share")
        to_sessions = (
            edges.join(scores.select("client_ip", share), "client_ip").groupBy("c_session").agg(F.sum("share").alias("got"))
            .join(sizes, "c_session")
            .select("c_session", ((F.lit(start) + F.lit(damping) * F.col("got")) / F.col("links")).alias("share"))
        )
        got = edges.join(to_sessions, "c_session").groupBy("client_ip").agg(F.sum("share").alias("got"))
        score = F.lit(start) + F.lit(damping) * F.col("got")
        scores = scores.drop("change").join(got, "client_ip").select(
            "client_ip", "links", score.alias("score"), (F.abs(score - F.col("score")) / F.col("links")).alias("change")
        ).checkpoint()
        left = scores.agg(F.max("change") * F.max(F.col("links") / F.col("score"))).first()[0]
        if left * damping / (1 - damping) <= tolerance:
            break
    return scores.select("client_ip", F.col("links").alias("sessions"), "score")
