"""Linking tool calls with their results in chat logs, in a valid order and as canonical JSON."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.operators.lookups import broadcast_if_small
from fuelgauge.operators.ordering import global_row_number
from fuelgauge.session import shared_dir, work_path

#: The types that a JSON value's variant type may have to count as each schema type.
VARIANT_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
                 "object": "OBJECT<.*", "array": "ARRAY<.*", "null": "VOID"}


#: Stand for an escaped backslash and an escaped quote; JSON texts hold neither character.
BACKSLASH, QUOTE = "\x01", "\x02"


def canonical_numbers(text: Column) -> Column:
    """JSON text with each number in one form: ``100.0`` and ``1e2`` become ``100``, ``1.50`` becomes ``1.5``.

    Whole numbers keep all their digits; others are taken as doubles, as far as these reach.
    """
    def one_form(token: Column) -> Column:
        number = token.try_cast("double")
        whole = (F.abs(number) < 1e15) & (number == F.floor(number))
        finite = number.isNotNull() & (F.abs(number) < float("inf"))
        return (F.when(~token.rlike("^-?[0-9]"), token).when(token == "-0", "0").when(token.rlike("^-?[0-9]+$"), token)
                .when(finite & whole, number.try_cast("bigint").cast("string")).when(finite, number.cast("string")).otherwise(token))

    # Cut at the quotes, every second piece lies outside of strings.
    pieces = F.split(F.replace(F.replace(text, F.lit("\\\\"), F.lit(BACKSLASH)), F.lit('\\"'), F.lit(QUOTE)), '"', -1)
    tokens = lambda piece: F.array_join(F.transform(F.regexp_extract_all(piece, F.lit("-?[0-9][0-9.eE+-]*|[^0-9-]+|-"), F.lit(0)), one_form), "")
    joined = F.array_join(F.transform(pieces, lambda piece, i: F.when((i % 2 == 0) & piece.rlike("[0-9]"), tokens(piece)).otherwise(piece)), '"')
    clean = F.replace(F.replace(joined, F.lit(QUOTE), F.lit('\\"')), F.lit(BACKSLASH), F.lit("\\\\"))
    # Only these forms have more than one spelling.
    return F.when(text.rlike("[0-9][.eE]|-0") & ~text.rlike(f"[{BACKSLASH}{QUOTE}]"), clean).otherwise(text)


def argument_faults(name: Column, arguments: Column, text: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call, as sorted texts: ``json``, ``tool``, ``missing x``, ``type x``, ``value x``, ``unknown x``.

    ``schemas`` maps a tool to its JSON schema, of which ``properties`` (``type``, ``enum``),
    ``required`` and ``additionalProperties`` are read.  ``arguments`` is the parsed variant,
    null where ``text`` is not a JSON document.
    """
    known = F.lit(None).cast("array<string>")
    for tool, schema in schemas.items():
        found = []
        for key, rule in schema.get("properties", {}).items():
            value = F.try_variant_get(arguments, f"$['{key}']", "variant")
            types = "|".join(VARIANT_TYPES[t] for t in ([rule["type"]] if isinstance(rule["type"], str) else rule["type"]))
            found.append(F.when(~F.schema_of_variant(value).rlike(f"^({types})$"), F.lit(f"type {key}")))
            if "enum" in rule:
                listed = F.try_variant_get(arguments, f"$['{key}']", "string").isin([str(x) for x in rule["enum"]])
                found.append(F.when(~listed, F.lit(f"value {key}")))
        for key in schema.get("required", ()):
            found.append(F.when(F.try_variant_get(arguments, f"$['{key}']", "variant").isNull(), F.lit(f"missing {key}")))
        faults = F.filter(F.array(*found, F.lit(None).cast("string")), lambda x: x.isNotNull())
        if schema.get("additionalProperties") is False:
            allowed = F.array(*[F.lit(k) for k in schema.get("properties", {})]).cast("array<string>")
            extra = F.array_except(F.coalesce(F.json_object_keys(text), F.array().cast("array<string>")), allowed)
            faults = F.concat(faults, F.transform(extra, lambda k: F.concat(F.lit("unknown "), k)))
        known = F.when(name == tool, F.sort_array(faults)).otherwise(known)
    no_object = arguments.isNull() | ~F.schema_of_variant(arguments).startswith("OBJECT<")
    return F.when(no_object, F.array(F.lit("json"))).otherwise(F.coalesce(known, F.array(F.lit("tool"))))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written below the session's shared folder and read back, which cuts its plan."""
    path = work_path(df.sparkSession, "tool_calls", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _waits(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, due, depth)`` for ``calls(conv_id, call_id, place, after)``: when each call can run.

    ``due`` is the latest place in the log among the call and all that it needs, and ``depth`` how many
    calls, one after the other, lie between the one at that place and this.  In order of (due, depth)
    every call follows what it needs.  Both are null at and behind a circle.

    A call logged after all that it needs is due at its own place, so an ordinary log takes one round;
    otherwise there are as many rounds as calls in the longest line logged before what they need.
    Each round looks only at calls that wait for one whose time has changed, once for every ``after``.
    """
    sizes = calls.groupBy("conv_id").agg(F.count("*").alias("size"))
    needs = _stored(calls.select("conv_id", "call_id", F.explode("after").alias("before")).distinct())
    time = F.struct(F.lit(False).alias("endless"), F.col("place").alias("due"), F.lit(0).cast("bigint").alias("depth"))
    state = _stored(calls.join(sizes.hint("shuffle_hash"), "conv_id").select(
        "conv_id", "call_id", "place", "size", time.alias("time"), F.lit(True).alias("moved")))
    never = F.struct(F.lit(True).alias("endless"), F.lit(None).cast(state.schema["place"].dataType).alias("due"),
                     F.lit(0).cast("bigint").alias("depth"))
    while not (moved := state.where("moved")).isEmpty():
        later = F.when(F.col("time.endless"), never).otherwise(
            F.struct(F.lit(False).alias("endless"), F.col("time.due").alias("due"), (F.col("time.depth") + 1).alias("depth")))
        offers = (needs.join(moved.select("conv_id", F.col("call_id").alias("before"), later.alias("offer")).hint("shuffle_hash"),
                             ["conv_id", "before"]).groupBy("conv_id", "call_id").agg(F.max("offer").alias("offer")))
        latest = F.greatest("time", "offer")
        # A call that waits for itself, or for a longer line than there are calls, never runs.
        circle = ~latest["endless"] & (latest["depth"] > 0) & ((latest["due"] == F.col("place")) | (latest["depth"] >= F.col("size")))
        state = _stored(state.join(offers.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
                        .withColumn("new", F.when(circle, never).otherwise(latest))
                        .select("conv_id", "call_id", "place", "size", F.col("new").alias("time"),
                                (~F.col("new").eqNullSafe(F.col("time"))).alias("moved")))
    return state.select("conv_id", "call_id", "time.due", F.when(~F.col("time.endless"), F.col("time.depth")).alias("depth"))


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each tool call, with its result, in an order where each call follows those it needs.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``tool_calls`` (an array of
    ``(id, name, arguments, after)``, where ``arguments`` is JSON text and ``after`` an array of the
    ids of calls whose results this one needs, or null) and ``tool_call_id`` (set on a result).
    Other columns are not read.

    Returned are ``conv_id``, ``position`` (from 1 in its conversation), ``call_id``, ``name``,
    ``call_turn``, ``result_turn``, ``depth`` (0 for a call logged after all that it needs, else how many
    calls, one after the other, lead to it from the latest-logged one that it waits for),
    ``faults`` and ``record``: the linked call as canonical JSON, with sorted keys, numbers in one
    form and no white space.  Arguments that are no JSON stand there as a string.

    ``faults`` are those of :func:`argument_faults` and ``repeated id`` (only the first call
    of an id gets the result), ``repeated result`` (a further result, in a row of its own),
    ``no result``, ``no call`` (a result alone), ``no id``, and ``circle`` (calls that wait for each
    other, or for such calls; they come last).  An ``after`` that names no call is ignored.  Rows
    with a null conversation are left out; repeated rows count as repeated calls and results.

    Calls and results are linked, ordered and numbered by ids and hashes alone.  Their texts are
    shuffled once, when the first call and result of each id are brought together.
    """
    shared_dir(messages.sparkSession)
    messages = messages.where("conv_id is not null")
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("nth", "call")).select(
        "conv_id", F.col("call.id").alias("call_id"), F.lit(0).alias("kind"), "turn", "nth", "call.name",
        F.col("call.arguments").alias("text"), "call.after")
    results = messages.where("tool_call_id is not null").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), F.lit(1).alias("kind"), "turn", F.lit(None).cast("int").alias("nth"),
        F.lit(None).cast("string").alias("name"), "text", F.lit(None).cast("array<string>").alias("after"))
    said = ["conv_id", "call_id", "kind", "turn", "nth", "name", "text"]
    missing = [F.col(c).isNull() for c in said[3:]]
    events = calls.union(results).withColumns({"h": F.xxhash64(*missing, *said, "after"), "g": F.xxhash64("after", *said[::-1], *missing)})
    slim = events.drop("name", "text")
    at = F.struct("turn", "nth", "h", "g")
    is_call, is_result = F.col("kind") == 0, F.col("kind") == 1
    pairs = (slim.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.when(is_call, F.struct("turn", "nth", "h", "g", "after"))).alias("call"), F.min(F.when(is_result, at)).alias("result"),
        F.greatest(F.count_if(is_call), F.count_if(is_result)).alias("most")).checkpoint())
    place = F.struct("call.turn", "call.nth", "call.h", "call.g").alias("place")
    depths = _waits(pairs.where("call is not null").select("conv_id", "call_id", place, "call.after"))

    # Further calls and results of an id, and calls without one.  Equal ones are counted.
    several = pairs.where("most > 1").select("conv_id", "call_id", F.col("call.h").alias("h1"), F.col("result.h").alias("h2"))
    same = ["conv_id", "call_id", "kind", "turn", "nth", "h", "g"]
    further = (slim.join(broadcast_if_small(several), ["conv_id", "call_id"]).groupBy(*same, "h1", "h2").agg(F.count("*").alias("n"))
               .withColumn("n", F.col("n") - F.coalesce((F.col("h") == F.when(is_call, F.col("h1")).otherwise(F.col("h2"))).cast("int"), F.lit(0)))
               .where("n > 0").select(*same, "n")
               .union(slim.where("call_id is null").groupBy(*same).agg(F.count("*").alias("n")).select(*same, "n"))
               .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).drop("n"))
    first = pairs.select("conv_id", "call_id", F.lit(-1).alias("kind"), F.coalesce("call.turn", "result.turn").alias("turn"), "call.nth",
                         F.lit(0).cast("bigint").alias("h"), F.lit(0).cast("bigint").alias("g"), F.lit(0).cast("bigint").alias("copy"))
    rows = first.union(further).join(depths.withColumn("called", F.lit(True)).hint("shuffle_hash"), ["conv_id", "call_id"], "left").withColumn(
        "lone", F.col("called").isNull()).drop("called")
    # Results alone and calls without an id keep their own place.
    alone = F.when(F.col("call_id").isNull() | F.col("due").isNotNull() | F.col("lone"), 0).otherwise(1)
    due = F.coalesce("due", F.struct("turn", "nth", "h", "g"))
    order = [F.col("conv_id"), alone, due, F.col("depth").asc_nulls_first(), *map(F.col, ("turn", "nth", "call_id", "kind", "h", "g", "copy"))]
    numbered = global_row_number(rows, order, "__at")
    starts = numbered.groupBy("conv_id").agg(F.min("__at").alias("__start"))
    placed = numbered.join(starts, "conv_id").withColumn("position", F.col("__at") - F.col("__start") + 1).drop("__at", "__start", "due", "lone").checkpoint()

    call_said, result_said = F.struct("turn", "name", "text"), F.struct("turn", "text")
    texts = events.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min_by(call_said, F.when(is_call, at)).alias("call"), F.min_by(result_said, F.when(is_result, at)).alias("result"))
    linked = texts.join(placed.where("kind = -1").hint("shuffle_hash"), ["conv_id", "call_id"]).select(
        "conv_id", "call_id", "kind", "position", "depth", "call", "result")
    others = placed.where("kind >= 0").select("h", "g", "call_id", "kind", "position", "depth")
    apart = (events.select("conv_id", "turn", "name", "text", "h", "g").join(
        broadcast_if_small(others.select("h", "g").distinct()), ["h", "g"]).dropDuplicates(["h", "g"]).join(others, ["h", "g"]).select(
        "conv_id", "call_id", "kind", "position", "depth", F.when(is_call, call_said).alias("call"), F.when(is_result, result_said).alias("result")))

    has_call, main = F.col("call").isNotNull(), F.col("kind") == -1
    state = F.filter(F.array(
        F.when(main & ~has_call, "no call"), F.when(is_call & F.col("call_id").isNull(), "no id"),
        F.when(is_call & F.col("call_id").isNotNull(), "repeated id"), F.when(is_result, "repeated result"),
        F.when(main & has_call & F.col("result").isNull(), "no result"),
        F.when(has_call & F.col("call_id").isNotNull() & F.col("depth").isNull(), "circle")), lambda x: x.isNotNull())
    found = linked.union(apart).withColumn("arguments", canonical_numbers(F.col("call.text")))
    found = found.withColumn("parsed", F.try_parse_json("arguments"))
    faults = F.when(has_call, argument_faults(F.col("call.name"), F.col("parsed"), F.col("arguments"), schemas)).otherwise(
        F.array().cast("array<string>"))
    # Fields stand in the order of their names, and a variant writes its keys sorted.
    record = F.to_json(F.struct(F.coalesce("parsed", F.col("call.text").cast("variant")).alias("arguments"), F.col("call_id").alias("id"),
                                F.col("call.name").alias("name"), F.col("result.text").alias("result")))
    return found.select("conv_id", "position", "call_id", "call.name", F.col("call.turn").alias("call_turn"),
                        F.col("result.turn").alias("result_turn"), "depth", F.concat(state, faults).alias("faults"), record.alias("record"))
