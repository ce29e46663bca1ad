"""Chat transcripts with linked tool calls, as one canonical JSON line per message.

Tool results are joined to their calls by conversation and call identifier, put after
the call they answer, and call arguments are checked against the tools' parameters. No
step gathers a conversation: messages keep a sortable place, so one of any length is
formatted in parallel.

Everything here is built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of parameter types in tool descriptions, and what a parsed JSON value calls them.
JSON_TYPES = {
    "string": "^STRING$",
    "integer": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY.*$",
    "object": "^OBJECT.*$",
}


def _argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a JSON object of arguments, in alphabetical order.

    ``parameters`` is a map from name to (type, required), null for an unknown tool.
    """
    parsed = F.from_json(arguments, "map<string, variant>")
    given = F.coalesce(F.map_keys(parsed), F.array().cast("array<string>"))
    expected = F.coalesce(F.map_keys(parameters), F.array().cast("array<string>"))

    def wrong(name: Column) -> Column:
        value = F.element_at(parsed, name)
        kind = F.call_function("schema_of_variant", value)
        # Whole numbers may be written with a point or an exponent.
        whole = (F.element_at(parameters, name)["type"] != "integer") | F.when(
            kind == "DOUBLE", F.try_variant_get(value, "$", "double") == F.floor(F.try_variant_get(value, "$", "double")).cast("double")
        ).otherwise(F.try_variant_get(value, "$", "string").rlike(r"^-?[0-9]+([.]0*)?$"))
        pattern = F.lit(None).cast("string")
        for word, found in JSON_TYPES.items():
            pattern = F.when(F.element_at(parameters, name)["type"] == word, found).otherwise(pattern)
        return ~F.coalesce(F.call_function("rlike", kind, pattern) & whole, F.lit(False))

    missing = F.filter(F.array_except(expected, given), lambda n: F.element_at(parameters, n)["required"])
    unknown = F.array_except(given, expected)
    mistyped = F.filter(F.array_intersect(given, expected), wrong)
    found = F.concat(F.transform(missing, lambda n: F.concat(F.lit("missing "), n)),
                     F.transform(mistyped, lambda n: F.concat(F.lit("type of "), n)),
                     F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(parsed.isNull() | F.call_function("try_parse_json", arguments).isNull(), F.array(F.lit("malformed arguments")))
            .otherwise(F.array_sort(found)))


def format_conversations(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Format every message: conv_id, place, role, call_id, status, errors, line.

    ``messages`` has conv_id, turn, role, text, call_id, tool and arguments (a JSON
    object as text); a call has a tool, and its result has the role ``tool`` and the same
    call_id. ``tools`` has tool, parameter, type and required, one row per parameter, and
    a null parameter for a tool without any. Other columns are dropped.

    Sorting by ``place`` gives each conversation in turn order, with a result after its
    call even where it arrived before. ``status`` is ``message``, ``call``,
    ``invalid call``, ``result``, or ``orphan`` for a result whose call is missing. If an
    identifier was used for several calls, its results belong to the first. Repeated
    messages stay. ``line`` has sorted keys, no blanks, and no null fields; arguments that
    are not valid JSON are kept in it as a string.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    is_call = ~is_result & F.col("tool").isNotNull()
    described = F.collect_list(F.when(F.col("parameter").isNotNull(), F.struct(
        "parameter", F.struct("type", F.coalesce("required", F.lit(False)).alias("required")))))
    catalogue = (tools.where("tool is not null").dropDuplicates(["tool", "parameter"]).groupBy("tool")
                 .agg(F.map_from_entries(described).alias("parameters")))

    calls = messages.where(is_call).join(catalogue, "tool", "left")
    calls = calls.withColumn("errors", _argument_errors(F.col("arguments"), F.col("parameters"))).select(
        *messages.columns, F.col("turn").alias("after"), "errors",
        F.when(F.size("errors") == 0, "call").otherwise("invalid call").alias("status"))

    first = (messages.where(is_call & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id")
             .agg(F.min("turn").alias("call_turn"), F.lit(True).alias("linked")))
    results = messages.where(is_result).join(first, ["conv_id", "call_id"], "left").select(
        *messages.columns, F.greatest("turn", "call_turn").alias("after"),
        F.array().cast("array<string>").alias("errors"), F.when(F.col("linked"), "result").otherwise("orphan").alias("status"))

    plain = messages.where(~is_result & ~is_call).select(
        *messages.columns, F.col("turn").alias("after"), F.array().cast("array<string>").alias("errors"),
        F.lit("message").alias("status"))

    step = F.when(F.col("status") == "message", 0).when(is_call, 1).otherwise(2)
    parsed = F.coalesce(F.call_function("try_parse_json", F.col("arguments")), F.col("arguments").cast("variant"))
    line = F.to_json(F.struct(parsed.alias("arguments"), "call_id",
                              F.col("text").alias("content"), "role", "tool"))
    return plain.union(calls).union(results).select(
        "conv_id", F.struct(F.col("after").alias("turn"), step.alias("step"), F.col("turn").alias("arrived")).alias("place"),
        "role", "call_id", "status", "errors", line.alias("line"))
