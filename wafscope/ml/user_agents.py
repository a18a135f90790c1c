"""Predict the firewall's non-browser signal from the user-agent text alone.

Training rows are collapsed to one row per (user agent, label) with its
request count as the weight, so the model trains on the agent vocabulary, not
on every request, and identical agents always score identically.  Features
are hashed word and word-pair tokens of the agent text; the classifier is a
logistic regression.  The fitted pipeline is saved, so scoring a new day only
loads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.sources.storage import hadoop_path

# Hashed token space per token kind; agent texts are short, so collisions are rare.
NUM_FEATURES = 1 << 14


def labelled_agents(requests: DataFrame, days: Sequence[str]) -> DataFrame:
    """(user_agent, label, weight) over the given day partitions."""
    return (
        requests.where(
            F.col("day").isin(list(days))
            & F.col("user_agent").isNotNull()
            & F.col("signal_nobrowser").isNotNull()
        )
        .groupBy("user_agent", F.col("signal_nobrowser").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def agent_pipeline() -> Pipeline:
    tokens = RegexTokenizer(
        inputCol="user_agent", outputCol="words", pattern="[^A-Za-z0-9]+", toLowercase=True
    )
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(numFeatures=NUM_FEATURES, inputCol="words", outputCol="tf_words", binary=True)
    tf_pairs = HashingTF(numFeatures=NUM_FEATURES, inputCol="pairs", outputCol="tf_pairs", binary=True)
    features = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features")
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1e-3,
        maxIter=100,
    )
    return Pipeline(stages=[tokens, pairs, tf_words, tf_pairs, features, model])


def train(requests: DataFrame, days: Sequence[str]) -> PipelineModel:
    """Fit on the agent vocabulary of ``days``.

    The vocabulary is cached, since every optimiser iteration reads it.
    """
    agents = labelled_agents(requests, days).persist()
    try:
        return agent_pipeline().fit(agents)
    finally:
        agents.unpersist()


def _saved_mark(spark: SparkSession, path: str):
    return hadoop_path(spark, f"{path}/_SAVED")


def save(model: PipelineModel, path: str) -> None:
    """Save the model; the mark written last tells a finished one from a partial one."""
    spark = SparkSession.active()
    model.write().overwrite().save(path)
    fs, mark = _saved_mark(spark, path)
    fs.create(mark, True).close()


def is_saved(spark: SparkSession, path: str) -> bool:
    fs, mark = _saved_mark(spark, path)
    return fs.exists(mark)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, agents: DataFrame) -> DataFrame:
    """``user_agent, probability, predicted`` for each distinct agent given."""
    scored = model.transform(agents.select("user_agent").distinct())
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "user_agent", p.alias("probability"), (p >= F.lit(0.5)).alias("predicted")
    )
