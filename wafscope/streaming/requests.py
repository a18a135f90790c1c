"""Streaming normalisation into the request table, dropping re-deliveries.

A delivery is a repeat when an earlier delivery of the same request id
arrived at most an hour before it.  Whether two deliveries share a micro-batch
or not must not matter, so the decision is made with explicit state: the
latest arrival time of every request id seen in the last hour of arrival
time.  Rows are normalised in the JVM first; the state is kept per hash bucket
of the request id, so one call of the vectorised state function handles all
the ids of a bucket in a micro-batch instead of one call per id.  No watermark
is set, because it would drop rows that arrive out of order or in a tie with
the latest.  A bucket forgets ids that arrived over an hour before its latest
arrival: nothing that arrives later can be their repeat.

A task holds the rows of one bucket at a time, so there are many more buckets
than tasks.  Their number must stay the same for the lifetime of a checkpoint:
a request id hashed to another bucket would not find its state.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wafscope.operators import normalize as N
from wafscope.schema import REQUEST_COLUMNS

# The state function runs in Python workers on the executors; shipping this
# module's functions by value spares executors from installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPEAT_WINDOW_MS = 3_600_000
BUCKETS = 1024
STREAM_COLUMNS = ("requestid", "waf", "ingested_at", *REQUEST_COLUMNS)
ARRIVAL = ["requestid", "_at_ms"]
# Order of deliveries that arrived at the same time, NULL last.
TIE_ORDER = ["waf", "day", "unixtime", *(c for c in REQUEST_COLUMNS if c not in ("day", "unixtime"))]


def _in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows by request id and arrival; only ties are compared in full."""
    rows = rows.sort_values(ARRIVAL, kind="stable", ignore_index=True)
    tied = rows.duplicated(ARRIVAL, keep=False).to_numpy()
    if not tied.any():
        return rows
    order = np.arange(len(rows))
    order[tied] = rows[tied].sort_values([*ARRIVAL, *TIE_ORDER], kind="stable", na_position="last").index
    return rows.iloc[order].reset_index(drop=True)


def _first_deliveries(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    rows = _in_order(pd.concat(list(batches), ignore_index=True))
    prev = rows.groupby("requestid", sort=False)["_at_ms"].shift(1)
    if state.exists:
        ids, last = state.get
        seen = pd.Series(np.asarray(last, dtype="int64"), index=list(ids))
        first = prev.isna()
        prev = prev.where(~first, rows["requestid"].map(seen))
    keep = prev.isna() | (rows["_at_ms"] - prev > REPEAT_WINDOW_MS)

    latest = rows.groupby("requestid", sort=False)["_at_ms"].max()
    if state.exists:
        latest = pd.concat([seen, latest]).groupby(level=0).max()
    latest = latest[latest + REPEAT_WINDOW_MS >= latest.max()]
    state.update((latest.index.tolist(), latest.astype("int64").tolist()))
    kept = rows[keep.to_numpy()]
    if len(kept):
        yield kept[list(STREAM_COLUMNS)]


def request_table_stream(raw: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Normalised request rows without re-deliveries; rows without an id all pass."""
    rows = N.normalize(raw, extra=("requestid", "waf", "ingested_at"))
    with_id = F.col("requestid").isNotNull() & (F.col("requestid") != F.lit(""))
    out_schema = rows.select(*STREAM_COLUMNS).schema
    first = (
        rows.where(with_id)
        .withColumn("_at_ms", F.unix_millis("ingested_at"))
        .withColumn("_bucket", F.pmod(F.xxhash64("requestid"), F.lit(buckets)))
        .groupBy("_bucket")
        .applyInPandasWithState(
            _first_deliveries,
            outputStructType=out_schema,
            stateStructType="ids array<string>, last_ms array<long>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return first.unionByName(rows.where(~with_id).select(*STREAM_COLUMNS))
