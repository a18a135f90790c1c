"""Score sessions by how scraper-like they behave.

The fixed rule flags a session with more than nine user agents.  Small or
slow scrapers stay under it, so this model learns what flagged sessions look
like from their behaviour alone: request volume, client IPs, share of product
pages, distinct products fetched, requests per active five minutes, blocks
and automation signals.  The number of user agents is deliberately not a
feature, so a session can score high without rotating agents.  A logistic
regression on these aggregates, weighted to balance the rare flagged class,
gives every session a score in [0, 1].
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope import config as C
from wafscope.functions import count_distinct_keep_null
from wafscope.operators.scrapers import has_session
from wafscope.session import checkpoint_dir


FEATURES = (
    "log_requests",
    "log_ips",
    "product_share",
    "product_spread",
    "log_peak_rate",
    "log_windows",
    "blocked_share",
    "automated_share",
    "datacenter_share",
)


def session_features(requests: DataFrame) -> DataFrame:
    """One row per (waf, day, c_session) with behaviour features."""
    product_page = F.col("uri") == F.lit(C.PRODUCT_URI)
    per_window = (
        requests.where(has_session())
        .groupBy("waf", "day", "c_session", "time_window")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_distinct_keep_null(F.col("user_agent")).alias("_ua_w"),
        )
        .groupBy("waf", "day", "c_session")
        .agg(F.max("n").alias("peak_rate"), F.count(F.lit(1)).alias("windows"))
    )
    totals = (
        requests.where(has_session())
        .groupBy("waf", "day", "c_session")
        .agg(
            F.count(F.lit(1)).alias("num_requests"),
            count_distinct_keep_null(F.col("user_agent")).alias("user_agents"),
            F.count_distinct("client_ip").alias("ips"),
            F.count_if(product_page).alias("product_pages"),
            F.count_distinct(F.when(product_page, F.col("product"))).alias("products"),
            F.count_if(F.col("action") == F.lit(C.BLOCK_ACTION)).alias("blocked"),
            F.count_if(F.col("signal_automatedbrowser")).alias("automated"),
            F.count_if(F.col("signal_botdatacenter")).alias("datacenter"),
        )
    )
    n = F.col("num_requests").cast("double")
    return totals.join(per_window, ["waf", "day", "c_session"]).select(
        "waf",
        "day",
        "c_session",
        "num_requests",
        "user_agents",
        "ips",
        F.log1p(n).alias("log_requests"),
        F.log1p(F.col("ips")).alias("log_ips"),
        (F.col("product_pages") / n).alias("product_share"),
        (F.col("products") / n).alias("product_spread"),
        F.log1p(F.col("peak_rate")).alias("log_peak_rate"),
        F.log1p(F.col("windows")).alias("log_windows"),
        (F.col("blocked") / n).alias("blocked_share"),
        (F.col("automated") / n).alias("automated_share"),
        (F.col("datacenter") / n).alias("datacenter_share"),
    )


def score_sessions(requests: DataFrame, flagged: DataFrame) -> DataFrame:
    """Every session with its behaviour score and whether the fixed rule flags it.

    ``flagged`` holds the rule's sessions as (waf, day, c_session).
    """
    marks = flagged.select("waf", "day", "c_session").withColumn("_flag", F.lit(1.0))
    data = (
        session_features(requests)
        .join(marks, ["waf", "day", "c_session"], "left")
        .withColumn("label", F.coalesce(F.col("_flag"), F.lit(0.0)))
        .drop("_flag")
    )
    # Read by the class counts, every optimiser iteration and the scoring.
    checkpoint_dir(requests.sparkSession)
    data = data.checkpoint()
    positives = data.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    pos, total = float(positives["p"] or 0.0), float(positives["n"] or 0.0)
    rule_flag = F.col("label") == F.lit(1.0)
    if pos == 0.0 or pos == total:
        return data.select(
            "waf", "day", "c_session", "num_requests", "user_agents", "ips",
            F.col("label").alias("score"), rule_flag.alias("rule_flagged"),
        )
    # Balance the classes: each class carries half of the total weight.
    weight = F.when(rule_flag, F.lit(total / (2 * pos))).otherwise(F.lit(total / (2 * (total - pos))))
    data = data.withColumn("weight", weight)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(data)
    scored = model.transform(data)
    out = scored.select(
        "waf",
        "day",
        "c_session",
        "num_requests",
        "user_agents",
        "ips",
        vector_to_array(F.col("probability"))[1].alias("score"),
        rule_flag.alias("rule_flagged"),
    )
    return out
