"""Chat messages with tool calls: linked to their results, ordered, validated and written as canonical JSON.

All steps are joins, aggregations and built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import stored

# Argument type of a schema: the type that Spark gives to a JSON value.
JSON_TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "boolean": ("BOOLEAN",),
              "number": ("BIGINT", "DOUBLE", "DECIMAL")}

# Turns of calls and results without a number: calls come first, results last.
FIRST, LAST = -2 ** 63, 2 ** 63 - 1

Schemas = dict[str, dict[str, tuple[str, bool]]]


def _argument_error(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """The first fault of a call's arguments under its tool's schema, or null."""
    error = F.when(arguments.isNull(), "arguments are not JSON")
    for tool, fields in schemas.items():
        own = name == tool
        keys = F.json_object_keys(F.to_json(arguments))
        error = error.when(own & keys.isNull(), "arguments are not an object")
        for field, (kind, required) in fields.items():
            value = F.try_variant_get(arguments, f"$.{field}", "variant")
            of_kind = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0).isin(*JSON_TYPES[kind])
            if required:
                error = error.when(own & ~F.array_contains(keys, field), f"{field} is missing")
            error = error.when(own & F.array_contains(keys, field) & ~F.coalesce(of_kind, F.lit(False)), f"{field} is not a {kind}")
        error = error.when(own & (F.size(F.array_except(keys, F.array(*map(F.lit, fields)))) > 0), "an argument is unknown")
    return error.when(~F.coalesce(name.isin(*schemas), F.lit(False)), "tool is unknown")


def _paired(made: DataFrame, results: DataFrame) -> DataFrame:
    """Calls with the next result of their id, and results without a call.

    A result belongs to the latest turn before it that makes a call of its id.
    If that turn makes several, they get the results in their order.
    """
    called = F.struct("turn", "call.name", "call.arguments", "call.uses")
    calls = made.select("conv_id", F.col("call.id").alias("call_id"), F.coalesce("turn", F.lit(FIRST)).alias("at"),
                        F.lit(False).alias("answers"), "place", called.alias("made"))
    answers = results.select("conv_id", F.col("tool_call_id").alias("call_id"), F.coalesce("turn", F.lit(LAST)).alias("at"),
                             F.lit(True).alias("answers"), F.struct("turn", "text").alias("result"))
    own = Window.partitionBy("conv_id", "call_id").orderBy("at", "answers")
    rows = calls.unionByName(answers, allowMissingColumns=True) \
        .withColumn("since", F.last(F.when(~F.col("answers"), F.col("at")), ignorenulls=True).over(own))
    order = Window.partitionBy("conv_id", "call_id", "since", "answers").orderBy("at", "place", "made", "result")
    return rows.withColumn("nth", F.row_number().over(order)).groupBy("conv_id", "call_id", "since", "nth") \
        .agg(F.max("made").alias("made"), F.max("result").alias("result")).where("made is not null or since is null") \
        .select("conv_id", "call_id", F.struct("call_id", "since", "nth").alias("call"), "made.*",
                F.col("made").isNotNull().alias("called"), "result")


def _used_calls(calls: DataFrame) -> DataFrame:
    """The calls whose results a call uses (conv_id, call, turn, used): the latest of each id so far, or else the next."""
    uses = calls.select("conv_id", "turn", F.col("call").alias("user"), F.explode(F.array_distinct("uses")).alias("call_id")) \
        .where("call_id is not null")
    rows = calls.select("conv_id", "turn", "call_id", F.col("call").alias("made")).unionByName(uses, allowMissingColumns=True)
    # A call that uses its own id means an earlier call, any other may use calls of its own turn.
    rank = F.when(F.col("user").isNull(), 1).when(F.col("user.call_id") == F.col("call_id"), 0).otherwise(2)
    rows, own = rows.withColumn("rank", rank), Window.partitionBy("conv_id", "call_id")
    before = F.last("made", ignorenulls=True).over(own.orderBy("turn", "rank", "made"))
    after = F.last("made", ignorenulls=True).over(own.orderBy(F.desc("turn"), F.desc("rank"), F.desc("made")))
    return rows.select("conv_id", "turn", "user", F.coalesce(before, after).alias("used")).where("user is not null") \
        .withColumnRenamed("user", "call")


def _ordered(calls: DataFrame) -> DataFrame:
    """Calls with the step at which each can run: its turn, or later if it uses the result of a later step.

    Every round settles the calls whose used calls are settled. Calls that use
    a missing call, or each other, get no step.
    """
    settled = stored(calls.where(F.coalesce(F.size("uses"), F.lit(0)) <= 0)
                     .select("conv_id", "call", F.col("turn").alias("step")), "steps")
    waiting = stored(_used_calls(calls), "waiting")
    while not waiting.isEmpty():
        known = settled.select("conv_id", F.col("call").alias("used"), F.col("step").alias("used_step"))
        ready = stored(waiting.join(known, ["conv_id", "used"], "left").groupBy("conv_id", "call", "turn").agg(
            F.count(F.when(F.col("used_step").isNull(), 1)).alias("open"), F.max("used_step").alias("last"))
            .where("open = 0").select("conv_id", "call", F.greatest(F.col("turn"), F.col("last") + 1).alias("step")), "steps")
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        waiting = stored(waiting.join(ready, ["conv_id", "call"], "left_anti"), "waiting")
    return calls.join(settled, ["conv_id", "call"], "left")


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row of canonical JSON for each message and each tool call with its result.

    Reads conv_id, turn, role, text, tool_calls (array of structs with id, name,
    arguments as JSON text and uses, the ids of calls whose results it needs)
    and tool_call_id, which a tool's result carries. Returns conv_id, step, turn,
    call_id (null for plain messages), error (null if the call is valid) and
    json. Sorting a conversation by step, turn and call_id puts every call after
    what it uses.

    JSON has sorted names, no spaces and no null members. Ids may recur within
    a conversation: each call gets the next result with its id. Of repeated
    results of a call the earliest counts. Results without a call are returned
    with an error, as are calls without a result and calls without an id, whose
    call_id is null.
    Messages without a conv_id or with a null text are kept; calls without a conv_id get an error.
    """
    tool = F.coalesce(F.col("role") == "tool", F.lit(False)) & F.col("tool_call_id").isNotNull()
    texts = messages.where(~tool).select(
        "conv_id", F.col("turn").alias("step"), "turn", F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("string").alias("error"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"))
    made = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    pairs = stored(_paired(made.where("call.id is not null"), messages.where(tool)), "calls")
    linked = _ordered(pairs.where("called")).unionByName(pairs.where("not called"), allowMissingColumns=True) \
        .unionByName(made.where("call.id is null").select("conv_id", "turn", "call.name", "call.arguments", F.lit(True).alias("called")),
                     allowMissingColumns=True) \
        .withColumn("turn", F.coalesce("turn", F.when(~F.col("called"), F.col("result.turn")))) \
        .withColumn("arguments", F.try_parse_json("arguments"))
    error = F.when(~F.col("called"), "result without a call").when(F.col("call_id").isNull(), "call without an id") \
        .when(F.col("step").isNull(), "uses a missing or later call") \
        .when(F.col("result").isNull(), "call without a result") \
        .otherwise(_argument_error(F.col("name"), F.col("arguments"), schemas))
    exchange = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("result.text").alias("result")))
    return texts.unionByName(linked.select(
        "conv_id", F.coalesce("step", "turn").alias("step"), "turn", "call_id", error.alias("error"), exchange.alias("json")))
