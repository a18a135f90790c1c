"""Chat transcripts with linked, ordered and checked tool calls.

Messages carry tool calls and tool results as JSON.  Calls and results are
joined by their identifier, calls are ordered so that one which uses another's
result comes after it, arguments are checked against the tools' schemas, and
every message is written as canonical JSON: sorted keys, no spare blanks, one
form for equal numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.session import checkpoint_dir

MOST_NESTING = 100
JSON_TYPES = {"string": str, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def has_type(value: object, kind: str) -> bool:
    """Whether a JSON value is of a schema's type; unknown types fit everything."""
    if isinstance(value, bool):
        return kind == "boolean" or kind not in (*JSON_TYPES, "integer")
    if kind == "integer":
        return isinstance(value, int) or isinstance(value, float) and value.is_integer()
    return isinstance(value, JSON_TYPES.get(kind, object))


def canonical_json(value: object) -> str:
    """One text for equal values; half of a split character becomes a replacement mark."""

    def plain(item: object) -> object:
        if isinstance(item, float) and item.is_integer():
            return int(item)
        if isinstance(item, dict):
            return {key: plain(inner) for key, inner in item.items()}
        return [plain(inner) for inner in item] if isinstance(item, list) else item

    text = json.dumps(plain(value), ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def nesting(value: object) -> int:
    """How deep lists and objects lie in each other."""
    depth, level = 0, [value]
    while level := [inner for item in level if isinstance(item, (dict, list)) for inner in (item.values() if isinstance(item, dict) else item)]:
        depth += 1
    return depth


def read_json(text: str) -> object:
    """The value of a JSON text.  NaN, infinities and very deep nesting are a ``ValueError`` like broken JSON."""
    try:
        value = json.loads(text)
    except RecursionError:
        value = None
    if value is None and text.strip() != "null" or nesting(value) > MOST_NESTING:
        raise ValueError("nested too deeply")
    return json.loads(canonical_json(value))


def schema_faults(value: object, schema: dict, path: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema of types, properties, required keys, items and enums."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    faults = [f"{path}: not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        faults += [f"{path}.{key}: missing" for key in schema.get("required", []) if key not in value]
        for key in sorted(value):
            if key in known:
                faults += schema_faults(value[key], known[key], f"{path}.{key}")
            elif schema.get("additionalProperties") is False:
                faults.append(f"{path}.{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        faults += [fault for i, item in enumerate(value) for fault in schema_faults(item, schema["items"], f"{path}[{i}]")]
    return faults


def used_results(arguments: object) -> list[str]:
    """Identifiers of the calls whose results ``arguments`` refers to, as {"$result": id}."""
    if isinstance(arguments, dict):
        own = arguments.get("$result")
        return ([own] if isinstance(own, str) else []) + [x for inner in arguments.values() for x in used_results(inner)]
    return [x for inner in arguments for x in used_results(inner)] if isinstance(arguments, list) else []


def read_messages(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """A row for each plain message, each tool call in a message, and each tool result."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                base = {"conv_id": row["conv_id"], "turn": row["turn"], "role": row["role"], "part": 0}
                try:
                    body = read_json(row["text"]) if (row["text"] or "").lstrip().startswith("{") else None
                except ValueError:
                    body = None
                calls = body.get("tool_calls") if isinstance(body, dict) else None
                if isinstance(calls, list) and row["role"] == "assistant":
                    if body.get("content") or not calls:
                        found.append(base | {"kind": "text", "body": canonical_json(body.get("content"))})
                    for part, call in enumerate(calls, 1):
                        call = call if isinstance(call, dict) else {"arguments": call}
                        arguments, name = call.get("arguments"), call.get("name")
                        if isinstance(arguments, str):
                            try:
                                arguments = read_json(arguments)
                            except ValueError:
                                pass
                        known = schemas.get(name) if isinstance(name, str) else None
                        faults = ["unknown tool"] if known is None else schema_faults(arguments, known)
                        ident = call.get("id")
                        found.append(base | {
                            "kind": "call", "part": part, "call_id": ident if isinstance(ident, str) else None,
                            "uses": sorted(set(used_results(arguments))), "faults": faults,
                            "body": canonical_json({"arguments": arguments, "name": name}),
                        })
                elif row["role"] == "tool" and isinstance(body, dict) and isinstance(body.get("tool_call_id"), str):
                    found.append(base | {"kind": "result", "call_id": body["tool_call_id"], "body": canonical_json(body.get("content"))})
                else:
                    found.append(base | {"kind": "text", "body": canonical_json(row["text"] or "")})
            yield pa.RecordBatch.from_pylist(found, schema=fields)

    strings = pa.list_(pa.string())
    fields = pa.schema([
        ("conv_id", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("part", pa.int32()), ("kind", pa.string()),
        ("call_id", pa.string()), ("uses", strings), ("faults", strings), ("body", pa.string()),
    ])
    return messages.mapInArrow(
        split, "conv_id string, turn bigint, role string, part int, kind string, call_id string, "
               "uses array<string>, faults array<string>, body string"
    )


def call_order(calls: DataFrame) -> DataFrame:
    """``level`` and ``at`` of each call (``conv_id``, ``call_id``, ``turn``, ``uses``).

    A call's level is above that of all calls it uses, and its turn ``at`` is
    never before theirs.  Calls in or behind a circle of uses have neither.
    """
    key = ["conv_id", "call_id"]
    turns = calls.groupBy(*key).agg(F.min("turn").alias("turn"))
    known = turns.select("conv_id", F.col("call_id").alias("used"))
    uses = (
        calls.select(*key, F.explode("uses").alias("used")).distinct()
        .join(known, ["conv_id", "used"], "left_semi").checkpoint()
    )
    placed = turns.join(uses, key, "left_anti").select(*key, F.lit(0).alias("level"), F.col("turn").alias("at")).checkpoint()
    order, waiting, level = placed, uses, 0
    while not placed.isEmpty() and not waiting.isEmpty():
        level += 1
        done = order.select("conv_id", F.col("call_id").alias("used"), "at")
        still = waiting.join(done, ["conv_id", "used"], "left_anti").checkpoint()
        ready = waiting.select(*key).distinct().join(still, key, "left_anti")
        latest = uses.join(ready, key).join(done, ["conv_id", "used"]).groupBy(*key).agg(F.max("at").alias("latest"))
        placed = latest.join(turns, key).select(*key, F.lit(level).alias("level"), F.greatest("turn", "latest").alias("at")).checkpoint()
        order = order.unionAll(placed)
        # Uses that are done keep a call waiting until all of its uses are.
        waiting = waiting.join(placed, key, "left_anti").checkpoint()
    return order


def tangled_chats(calls: DataFrame) -> DataFrame:
    """``conv_id`` of chats in which a call uses one that does not stand before it.

    In all others the calls are in order as they are, and free of circles.
    """
    places = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "part")).alias("used_place"))
    uses = calls.select("conv_id", F.struct("turn", "part").alias("place"), F.explode("uses").alias("call_id"))
    return uses.join(places, ["conv_id", "call_id"]).where("used_place >= place").select("conv_id").distinct()


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Messages in training order, as canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``schemas``
    maps tool names to JSON schemas of their arguments.  An assistant's text may
    be JSON with ``tool_calls`` (``id``, ``name``, ``arguments``), a tool's text
    JSON with ``tool_call_id`` and ``content``; any other text is a plain message.

    The result has a row for each plain message, each call with its result, and
    each result without a call: ``conv_id``, ``turn``, ``level``, ``part`` (sort
    by these), ``kind``, ``call_id``, ``json`` and ``faults``.  A call that stands
    before one whose result it uses moves to that one's turn, on a higher level.  ``faults`` lists breaches of the
    schema and ``no result``, ``no call``, ``repeated id`` or ``circular use``.
    Of several results for a call the first counts, the others have no call.
    Repeated messages count once; NULL texts are empty messages, and NULL
    conversations and turns are kept as such.
    """
    checkpoint_dir(messages.sparkSession)
    source = messages.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    ).distinct()
    rows = read_messages(source, schemas).withColumn(
        "conv_id", F.coalesce(F.concat(F.lit("c"), "conv_id"), F.lit("n"))  # so that NULL joins NULL
    ).checkpoint()
    key = ["conv_id", "call_id"]
    place = F.struct("turn", "part", "body")
    calls = rows.where("kind = 'call'")
    named = calls.where("call_id IS NOT NULL")
    first_calls = named.groupBy(*key).agg(F.min(place).alias("first_call"))
    tangled = tangled_chats(named).checkpoint()
    order = call_order(named.join(tangled, "conv_id", "left_semi"))
    results = rows.where("kind = 'result'")
    first_results = results.groupBy(*key).agg(F.min(place).alias("first_result"))
    linked = (
        calls.join(first_calls, key, "left").join(first_results, key, "left").join(order, key, "left")
        .join(tangled.withColumn("tangled", F.lit(True)), "conv_id", "left")
        .withColumn("own", F.coalesce(place == F.col("first_call"), F.lit(False)))
        .withColumn("result", F.when(F.col("own"), F.col("first_result.body")))
    )
    fault = lambda test, text: F.when(test, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    quoted = lambda name: F.regexp_extract(F.to_json(F.struct(F.col(name).alias("x"))), r'^\{"x":(.*)\}$', 1)
    done_calls = linked.select(
        "conv_id", F.coalesce("at", "turn").alias("turn"), F.coalesce("level", F.lit(0)).alias("level"), "part", "kind", "call_id",
        F.concat(
            F.lit('{"call":'), "body", F.lit(',"id":'), F.when(F.col("call_id").isNull(), "null").otherwise(quoted("call_id")),
            F.lit(',"result":'), F.coalesce("result", F.lit("null")), F.lit(',"role":"assistant"}'),
        ).alias("json"),
        F.concat(
            "faults", fault(F.col("result").isNull(), "no result"),
            fault(F.col("call_id").isNotNull() & ~F.col("own"), "repeated id"),
            fault(F.col("call_id").isNotNull() & F.col("tangled").isNotNull() & F.col("level").isNull(), "circular use"),
        ).alias("faults"),
    )
    spare = (
        results.join(first_calls, key, "left").join(first_results, key)
        .where(F.col("first_call").isNull() | (place != F.col("first_result")))
    )
    message = F.concat(
        F.lit('{"content":'), "body", F.lit(',"role":'), F.when(F.col("role").isNull(), "null").otherwise(quoted("role")), F.lit("}")
    )
    columns = ["conv_id", "turn", F.lit(0).alias("level"), "part", "kind", "call_id", message.alias("json")]
    plain = rows.where("kind = 'text'").select(*columns, F.array().cast("array<string>").alias("faults"))
    lost = spare.select(*columns, F.array(F.lit("no call")).alias("faults"))
    return done_calls.unionAll(plain).unionAll(lost).withColumn(
        "conv_id", F.when(F.col("conv_id") != "n", F.substring("conv_id", 2, 1 << 30))
    )
