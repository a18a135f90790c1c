"""Landing and merging add to what is stored, whatever the order of deliveries."""

from tests.rawlog import T0, frame, row
from wafscope.plans import ingest as landing
from wafscope.plans.ingest import (
    BROKEN_RECORD, QUARANTINED_LOG, ids_met_again, import_json_logs, ingest, merge_batch, request_table, told_apart,
)
from wafscope.schema import RAW_LOG
from wafscope.sources.storage import read_rows


def ids(df):
    return sorted(r[0] for r in df.select("httprequest.requestid").collect())


def counts(df):
    return {r["day"]: (r["received"], r["accepted"], r["duplicates"], r["quarantined"]) for r in df.collect()}


def test_second_landing_keeps_the_first(spark, scratch):
    roots = f"{scratch}/accepted", f"{scratch}/quarantined"
    bad = row(ts=None, requestid="x", ingested_ms=T0)
    first = frame(spark, [row(requestid="a"), row(requestid="b"), row(requestid="b"), bad])
    assert counts(ingest(first, *roots)) == {"2024/01/01": (4, 2, 1, 1)}
    # "a" comes again under another day: it has landed, so it is a duplicate there.
    second = frame(spark, [row(requestid="c"), row(requestid="a", day="2024/01/02", ingested_ms=T0 + 90_000)])
    assert counts(ingest(second, *roots)) == {"2024/01/01": (1, 1, 0, 0), "2024/01/02": (1, 0, 1, 0)}
    for again in (first, second):
        ingest(again, *roots)
    assert ids(read_rows(spark, roots[0], RAW_LOG)) == ["a", "b", "c"]
    held = read_rows(spark, roots[1], QUARANTINED_LOG).collect()
    assert [r["reason"] for r in held] == ["null_timestamp"]


def test_merging_late_then_early_moves_the_row(spark, scratch):
    late = frame(spark, [row(requestid="a", day="2024/01/02", ingested_ms=T0 + 90_000)])
    early = frame(spark, [row(requestid="a", ingested_ms=T0 + 10), row(requestid="b", ingested_ms=T0 + 10)])
    assert merge_batch(late, scratch) == [("BC", "2024/01/02")]
    before = request_table(spark, scratch)
    assert merge_batch(early, scratch) == [("BC", "2024/01/01"), ("BC", "2024/01/02")]
    assert merge_batch(late, scratch) == []
    found = sorted((r["requestid"], r["day"]) for r in request_table(spark, scratch).collect())
    assert found == [("a", "2024/01/01"), ("b", "2024/01/01")]
    # A reader that began before the merge still finds its rows.
    assert [r["day"] for r in before.collect()] == ["2024/01/02"]


def test_equal_delivery_times_have_one_outcome(spark, scratch):
    one, two = row(requestid="a", uri="/1", ingested_ms=T0), row(requestid="a", uri="/2", ingested_ms=T0)
    for name, order in (("x", [one, two]), ("y", [two, one])):
        for record in order:
            merge_batch(frame(spark, [record]), f"{scratch}/{name}")
        assert [r["uri"] for r in request_table(spark, f"{scratch}/{name}").collect()] == ["/1"]


def test_large_days_are_written_to_several_files(spark, scratch):
    rows = frame(spark, [row(requestid=f"r{i}", args=str(i) * 50) for i in range(3000)]).repartition(8)
    # Small enough that the day is split, as a large one is under the usual setting.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    try:
        ingest(rows, f"{scratch}/accepted", f"{scratch}/quarantined")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(read_rows(spark, f"{scratch}/accepted", RAW_LOG).inputFiles()) > 1


def test_json_import_sets_broken_lines_aside(spark, scratch):
    # Made-up records: fields in another order, an unknown field, and one line that was cut off.
    whole = (
        '{"httpRequest": {"requestId": "r1", "uri": "/\\u00fc\\n\\"", "clientIp": "10.0.0.1", "new": 1}, "more": [1], '
        '"terminatingRuleId": "rate-limit", "timestamp": 1704103200000}'
    )
    cut = whole[:60]
    lines = spark.createDataFrame([("2024/01/01", whole), ("2024/01/01", cut)], "day string, value string")
    lines.write.partitionBy("day").text(f"{scratch}/bc")
    for _ in range(2):
        found = import_json_logs(spark, {"BC": f"{scratch}/bc"}, f"{scratch}/broken").collect()
        assert [(r["requestid"], r["waf"], r["day"], r["uri"], r["terminating_rule"]) for r in found] == [
            ("r1", "BC", "2024/01/01", '/ü\n"', "rate-limit")
        ]
    aside = read_rows(spark, f"{scratch}/broken", BROKEN_RECORD).collect()
    assert [(r["text"], r["source"]) for r in aside] == [(cut, f"{scratch}/bc")]


def test_only_ids_met_again_are_compared(spark):
    delivered = spark.createDataFrame([(str(i),) for i in [*range(2000), 7]], "requestid string")
    stored = spark.createDataFrame([("8",), ("other",)], "requestid string")
    once, others = told_apart(delivered, "requestid", ids_met_again(delivered, stored))
    found = [r[0] for r in others.collect()]
    assert {"7", "8"} <= set(found) and len(found) < 20
    assert once.count() + len(found) == 2001


def test_a_merge_compares_only_repeated_requests(spark, scratch, monkeypatch):
    compared, choose = [], landing.first_of_each_id

    def counted(rows, *then):
        compared.append(rows.count())
        return choose(rows, *then)

    monkeypatch.setattr(landing, "first_of_each_id", counted)
    for start in (0, 299):
        merge_batch(frame(spark, [row(requestid=f"r{i}") for i in range(start, start + 300)]), scratch)
    assert request_table(spark, scratch).count() == 599
    assert max(compared) < 20
