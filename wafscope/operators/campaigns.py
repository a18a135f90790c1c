"""Scraper campaigns: scraper sessions linked, directly or transitively, by IPs.

The graph is bipartite, sessions on one side and client IPs on the other, so
no session-to-session pair list is ever built: a proxy IP shared by a
thousand sessions is one IP node with a thousand edges, not a million pairs.
Connected components come from min-label propagation: every session starts
with its own id as label, each IP takes the smallest label of its sessions,
each session the smallest label of its IPs, and then the label of its label
(pointer jumping, which shortens long chains by about half per round), until
no label changes.  Labels only ever move to smaller session ids of the same
component, so the fixed point is the smallest id of each component.  Each
round is a few aggregations and joins over the edges and labels, and the
labels are checkpointed to the shared checkpoint folder so the lineage stays
one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.operators.scrapers import has_session
from wafscope.session import checkpoint_dir


def session_ip_edges(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct (c_session, client_ip) of every row carrying a listed session."""
    nodes = sessions.select("c_session").distinct()
    # The pairs are few beside the requests of a busy session.
    pairs = requests.where(has_session() & F.col("client_ip").isNotNull()).select("c_session", "client_ip").distinct()
    return pairs.join(nodes, "c_session", "left_semi")


def connected_sessions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest session id) of every node session."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    labels = nodes.select("c_session", F.col("c_session").alias("label")).distinct().checkpoint()
    while True:
        ip_labels = (
            edges.join(labels, "c_session")
            .groupBy("client_ip")
            .agg(F.min("label").alias("ip_label"))
        )
        proposed = (
            edges.join(ip_labels, "client_ip")
            .groupBy("c_session")
            .agg(F.min("ip_label").alias("proposed"))
        )
        hooked = labels.join(proposed, "c_session", "left").select(
            "c_session",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("hooked"),
        )
        parents = hooked.select(
            F.col("c_session").alias("hooked"), F.col("hooked").alias("grand")
        )
        updated = (
            hooked.join(parents, "hooked", "left")
            .select(
                "c_session",
                F.least(F.col("hooked"), F.coalesce(F.col("grand"), F.col("hooked"))).alias(
                    "new_label"
                ),
                "label",
            )
            .select(
                "c_session",
                F.col("new_label").alias("label"),
                (F.col("new_label") < F.col("label")).alias("_changed"),
            )
            .checkpoint()
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def scraper_campaigns(requests: DataFrame, sessions_all_days: DataFrame) -> DataFrame:
    """One row per scraper session: its campaign and the campaign's size."""
    nodes = sessions_all_days.select("c_session").distinct()
    labels = connected_sessions(session_ip_edges(requests, nodes), nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("campaign_sessions"))
    return labels.join(sizes, "label").select(
        "c_session", F.col("label").alias("campaign"), "campaign_sessions"
    )


def campaign_timeline(requests: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Span and traffic of each campaign over all firewalls and days.

    Every request carrying one of the campaign's sessions counts, on any
    firewall or day.  The campaign table has one row per scraper session, so
    the join attaches a campaign to a request without repeating it.
    """
    members = campaigns.select("c_session", "campaign", "campaign_sessions")
    return (
        requests.join(members, "c_session")
        .groupBy("campaign")
        .agg(
            F.first("campaign_sessions").alias("sessions"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("active_days"),
            F.count(F.lit(1)).alias("num_requests"),
            F.count_distinct("client_ip").alias("client_ips"),
        )
    )
