"""Linking the tool calls of conversations to their results.

Calls and results meet by conversation and call id, in the order of turns.  Arguments
are validated against the tools' schemas, calls are ordered so that each
follows those whose results it uses, and every linked call is written as
canonical JSON: keys in order, no spaces.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tables import numbered, stored

#: JSON Schema types, and how Spark names the types of parsed values.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL\(.*", "boolean": "BOOLEAN",
          "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID"}
#: An argument of this form stands for the result of an earlier call.
REFERENCE = r'"\$result:([^"]+)"'


def _value_errors(value: Column, schema: dict | bool, path: Column) -> Column:
    """What is wrong with a parsed value, as an array of messages that begin with ``path``.

    The expression follows the schema: type (one or several), enum,
    properties, required, additionalProperties and items, at any depth.
    """
    none = F.array().cast("array<string>")
    if isinstance(schema, bool):
        return none if schema else F.array(F.concat(F.lit("unexpected "), path))
    message = lambda text: F.array(F.concat(path, F.lit(text)))
    errors = none
    types = schema.get("type", [])
    types = [types] if isinstance(types, str) else types
    if types:
        fits = F.schema_of_variant(value).rlike("^(" + "|".join(_TYPES[t] for t in types) + ")$")
        errors = F.when(~fits, message(f" is not of type {' or '.join(types)}")).otherwise(errors)
    if "enum" in schema:
        allowed = [json.dumps(v, ensure_ascii=False, separators=(",", ":")) for v in schema["enum"]]
        errors = F.concat(errors, F.when(~F.to_json(value).isin(allowed), message(" is not one of the allowed values")).otherwise(none))
    if {"properties", "required", "additionalProperties"} & schema.keys():
        inner = F.try_variant_get(value, "$", "map<string,variant>")
        found = _object_errors(inner, schema, lambda key: F.concat(path, F.lit("."), key))
        errors = F.concat(errors, F.when(F.schema_of_variant(value).startswith("OBJECT"), found).otherwise(none))
    if "items" in schema:
        each = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda item, i: _value_errors(
            item, schema["items"], F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))))
        errors = F.concat(errors, F.coalesce(F.flatten(each), none))
    is_reference = F.coalesce(F.to_json(value).rlike(f"^{REFERENCE}$"), F.lit(False))
    return F.when(is_reference, none).otherwise(errors)


def _object_errors(given: Column, schema: dict, place: Callable[[Column], Column]) -> Column:
    """What is wrong with the keys and values of an object, given as a map."""
    none = F.array().cast("array<string>")
    kinds = schema.get("properties", {})
    missing = [F.when(~F.map_contains_key(given, key), F.concat(F.lit("missing "), place(F.lit(key))))
               for key in schema.get("required", [])]
    errors = [F.array_compact(F.array(*missing)) if missing else none]
    for key, rule in kinds.items():
        errors.append(F.when(F.map_contains_key(given, key), _value_errors(F.element_at(given, key), rule, place(F.lit(key))))
                      .otherwise(none))
    others = schema.get("additionalProperties", True)
    if others is not True:
        known = F.array(*map(F.lit, kinds)) if kinds else none
        extra = F.array_sort(F.array_except(F.map_keys(given), known))
        errors.append(F.flatten(F.transform(extra, lambda key: _value_errors(F.element_at(given, key), others, place(key)))))
    return F.concat(*errors)


def argument_errors(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments (JSON text), as an array of messages.

    ``schemas`` maps a tool's name to the JSON Schema of its arguments.  As
    there, keys that a schema doesn't name are allowed unless its
    additionalProperties says otherwise.  A reference to another call's result
    may stand for any value.
    """
    given = F.from_json(arguments, "map<string,variant>")
    errors = F.when(name.isNull(), F.array(F.lit("no tool named"))).otherwise(F.array(F.concat(F.lit("unknown tool "), name)))
    for tool, schema in schemas.items():
        errors = F.when(name == tool, F.when(given.isNull(), F.array(F.lit("arguments are not an object")))
                        .otherwise(_object_errors(given, schema, lambda key: key))).otherwise(errors)
    return errors


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for every tool call of ``messages``, linked to its result.

    Takes conv_id, turn, role, text, calls (an array of id, name, arguments)
    and call_id (of the call that a message with role "tool" answers).
    Returns conv_id, round, turn, place, call_id, errors, result_turn and
    json.  Ordering a conversation's rows by round, turn and place puts every
    call after those whose results its arguments use; round is null for calls
    that wait for each other in a circle.  Repeated rows count once.  A call
    without an id can't be answered and has an error that says so.  If an id is
    used again, a result belongs to the turn that used it last, and several
    calls of one turn take their results in order; a reference means the last
    call before it.  Results without a call are left out.
    """
    asking = messages.where("calls is not null").select("conv_id", "turn", "role", "text", "calls").distinct()
    calls = numbered(asking.select("conv_id", "turn", F.posexplode("calls").alias("place", "call")).where("call is not null")
                     .select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), "call.name", "call.arguments"),
                     "number")
    results = (messages.where("role = 'tool' and call_id is not null and conv_id is not null")
               .select("conv_id", "call_id", "turn", F.col("text").alias("result")).distinct())
    calls = stored(calls.join(_answers(calls, results), "number", "left"), "calls")
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    unnamed = F.when(F.col("call_id").isNull(), F.array(F.lit("no call id"))).otherwise(F.array().cast("array<string>"))
    return (calls.join(_rounds(calls), "number", "left")
            .select("conv_id", F.when(F.col("late"), F.col("round")).otherwise(0).alias("round"), "turn", "place", "call_id",
                    F.concat(unnamed, argument_errors(F.col("name"), F.col("arguments"), schemas)).alias("errors"), "result_turn",
                    F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", "result")).alias("json")))


def _answers(calls: DataFrame, results: DataFrame) -> DataFrame:
    """(number, result_turn, result) of the calls that have a result."""
    ident = ["conv_id", "call_id"]
    events = (calls.where("conv_id is not null and call_id is not null")
              .select(*ident, "turn", F.lit(0).alias("kind"), "place", F.col("arguments").alias("said"), "number")
              .unionByName(results.select(*ident, "turn", F.lit(1).alias("kind"), F.col("result").alias("said")), True))
    asked = F.when(F.col("kind") == 0, F.struct("turn"))
    events = (events.withColumn("last", F.last(asked, True).over(Window.partitionBy(*ident).orderBy("turn", "kind")))
              .withColumn("asked", F.coalesce("last", F.min(asked).over(Window.partitionBy(*ident)))))
    order = Window.partitionBy(*ident, "asked", "kind").orderBy(F.col("last").isNull(), "turn", "place", "said")
    answer = F.when(F.col("kind") == 1, F.struct(F.col("turn").alias("result_turn"), F.col("said").alias("result")))
    return (events.withColumn("nth", F.row_number().over(order)).groupBy(*ident, "asked", "nth")
            .agg(F.max("number").alias("number"), F.max(answer).alias("answer"))
            .where("number is not null and answer is not null").select("number", "answer.*"))


def _rounds(calls: DataFrame) -> DataFrame:
    """(number, late, round) for conversations in which a call uses the result of a later one.

    In all others the order of turns is right as it is.  A round holds the
    calls that need only results of the rounds before.  Ways along the calls
    double in length with every step, so a chain of a thousand takes ten.
    """
    uses = (calls.where("conv_id is not null").select("conv_id", "turn", "place", "number", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("call_id")))
    made = (calls.where("conv_id is not null and call_id is not null")
            .select("conv_id", "turn", "place", F.col("number").alias("made"), "call_id"))
    same_id = Window.partitionBy("conv_id", "call_id")
    # At the same place a use comes first, since no call can use its own result.
    before = F.last("made", True).over(same_id.orderBy("turn", "place", F.col("made").isNotNull()))
    first = F.min(F.when(F.col("made").isNotNull(), F.struct("turn", "place", "made"))).over(same_id)
    uses = stored(uses.unionByName(made, True).withColumn("before", before).withColumn("first", first)
                  .where("number is not null and first is not null")
                  .select("conv_id", "number", F.coalesce("before", "first.made").alias("needs"),
                          F.col("before").isNull().alias("late")), "uses")
    late = uses.where("late").select("conv_id").distinct()
    waiting = stored(uses.join(late, "conv_id", "left_semi").select("number", "needs"), "waiting")
    open_calls = calls.join(late, "conv_id", "left_semi")
    most = open_calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    # steps is the length of the longest way to a call that needs nothing, as far as
    # ways shorter than ``reach`` tell; ahead holds what is exactly ``reach`` steps away.
    steps = stored(open_calls.select("number").join(waiting, "number", "left_anti").select("number", F.lit(0).alias("steps")), "steps")
    ahead, reach = waiting.distinct(), 1
    while reach <= most and not ahead.isEmpty():
        further = ahead.join(steps.withColumnRenamed("number", "needs"), "needs").select("number", (F.col("steps") + reach).alias("steps"))
        steps = stored(steps.unionByName(further).groupBy("number").agg(F.max("steps").alias("steps")), "steps")
        onward = ahead.select(F.col("number").alias("needs"), F.col("needs").alias("beyond"))
        ahead = stored(ahead.join(onward, "needs").select("number", F.col("beyond").alias("needs")).distinct(), "ahead")
        reach *= 2
    # A way with more steps than its conversation has calls leads around in a circle.
    ordered = steps.join(ahead, "number", "left_anti")
    return (open_calls.select("number").join(ordered, "number", "left")
            .select("number", F.lit(True).alias("late"), F.col("steps").alias("round")))
