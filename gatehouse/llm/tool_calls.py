"""Chat transcripts with linked tool calls, as canonical JSON.

Calls meet their results in a join on the call's identifier. A call may depend on another call's result; calls are put in an
order in which each stands after the one it depends on. Arguments are checked against the tool's declared parameters. Everything
is DataFrame operations, so a transcript of any number of calls is spread over the cluster until its lines are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.tables import materialised
from gatehouse.sources.requests import parsed_body

# JSON types by the names that Spark gives variant values.
JSON_TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "DOUBLE": "number", "VOID": "null"}

# The parts of a JSON text: strings, numbers, and what stands between them.
TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
NUMBER = r"^-?([0-9]+)(?:\.([0-9]*?)0*)?(?:E(-?[0-9]+))?$"


def _plain_number(token: Column) -> Column:
    """A JSON number in plain digits, without an exponent or zeros at its end, so equal numbers are written alike."""
    whole, part = F.regexp_extract(token, NUMBER, 1), F.regexp_extract(token, NUMBER, 2)
    power = F.coalesce(F.regexp_extract(token, NUMBER, 3).try_cast("int"), F.lit(0))
    point = F.length(whole) + power
    digits = F.concat(F.repeat(F.lit("0"), 1 - point), whole, part, F.repeat(F.lit("0"), point - F.length(whole) - F.length(part)))
    point = F.greatest(point, F.lit(1))
    rest = F.substr(digits, point + 1)
    size = F.concat(F.substr(digits, F.lit(1), point), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.concat(F.when(token.startswith("-") & digits.rlike("[1-9]"), "-").otherwise(""), size)


def _plain_numbers(json: Column) -> Column:
    """The JSON text with every number in plain digits; only texts that may hold another form are taken apart."""
    tokens = F.transform(F.regexp_extract_all(json, F.lit(TOKEN), F.lit(0)), lambda t: F.when(t.rlike("^-?[0-9].*[.E]"), _plain_number(t)).otherwise(t))
    return F.when(json.rlike(r"[0-9]\.[0-9]"), F.array_join(tokens, "")).otherwise(json)


def _key(identifier: str) -> Column:
    """A call's identifier within its conversation. As parts of a struct, null conversations are equal."""
    return F.when(F.col(identifier).isNotNull(), F.struct("conv_id", F.col(identifier).alias("call_id")))


def call_depths(calls: DataFrame) -> DataFrame:
    """`key` (`conv_id` and `call_id`) and `depth`: how many calls a call waits for, one after the other; null in a cycle.

    Every round doubles the distance that a call looks back, so long chains take few rounds. Different calls may share a key;
    the key then waits for all that they depend on, and its depth is that of the longest chain.
    """
    ups = calls.select(_key("call_id").alias("key"), _key("depends_on").alias("up")).distinct()
    known = ups.select(F.col("key").alias("up"), F.lit(1).alias("more")).distinct()
    longest = lambda df: materialised(df.groupBy("key", "up").agg(F.max("depth").alias("depth")))
    back = longest(
        ups.join(known, "up", "left").select("key", F.when(F.col("more").isNotNull(), F.col("up")).alias("up"), F.coalesce("more", F.lit(0)).cast("long").alias("depth"))
    )
    waiting, total = back.filter("up is not null").count(), known.count()
    seen = 1
    # Only a cycle keeps a call waiting for as many others as there are calls.
    while waiting and seen < total:
        further = back.select(F.col("key").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        back = longest(back.join(further, "up", "left").select("key", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        waiting, seen = back.filter("up is not null").count(), seen * 2
    return back.groupBy("key").agg(F.when(F.count("up") == 0, F.max("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Each call with its result, place and problems, and both as one line of canonical JSON.

    `calls`: `conv_id`, `turn`, `call_id`, `depends_on` (another call or null), `name` and `arguments` (JSON text). `results`:
    `conv_id`, `call_id` and `content`; of several for one call the least counts. `tools`: `name`, `parameter`, `type` (string, integer,
    number or boolean) and `required`. Returns `conv_id`, `call_id`, `position` in the conversation from 1, `problem` (null, or the
    first of: no_call_id, cycle, unknown_tool, malformed_arguments, missing_parameter, unknown_parameter, wrong_type, no_result)
    and `json`: keys in alphabetical order, no spaces, numbers in plain digits, absent values left out.

    Arguments are malformed unless they are one JSON object and nothing else; malformed ones stay in `json` as they were sent. Of
    a key that an object repeats, the last value counts.

    Identifiers hold within a conversation; rows without a `conv_id` are one conversation. Calls in a cycle come last. Calls that
    are equal in every column count once; different calls of one identifier all stay and share its result. Calls without an
    identifier stay, each with its problem, and have no result.
    """
    calls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = calls.select("conv_id", "turn", "call_id", "depends_on", "name", "arguments")
    named = rows.filter("call_id is not null").distinct()
    one = named.unionByName(rows.filter("call_id is null")).withColumn("key", _key("call_id"))
    answers = results.filter("call_id is not null").groupBy(_key("call_id").alias("key")).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    declared = tools.filter("name is not null").groupBy("name").agg(
        F.collect_set(F.struct("parameter", "type")).alias("declared"), F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("needed")
    )
    value = parsed_body(F.col("arguments"))
    linked = (
        one.join(answers, "key", "left")
        .join(call_depths(named), "key", "left")
        .join(declared, "name", "left")
        .withColumns({"value": value, "given": F.when(F.schema_of_variant(value).startswith("OBJECT"), F.from_json(F.to_json(value), "map<string,variant>"))})
    )
    kinds = F.transform(F.map_entries("given"), lambda e: F.struct(e["key"].alias("parameter"), F.schema_of_variant(e["value"]).alias("type")))
    typed = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    fits = lambda g: F.exists(
        "declared",
        lambda d: (d["parameter"] == g["parameter"])
        & ((d["type"] == F.coalesce(typed[g["type"]], F.lit("number"))) | ((d["type"] == "number") & g["type"].rlike("^(BIGINT|DOUBLE|DECIMAL.*)$"))),
    )
    names = F.transform("declared", lambda d: d["parameter"])
    problem = F.coalesce(
        F.when(F.col("call_id").isNull(), "no_call_id"),
        F.when(F.col("depth").isNull(), "cycle"),
        F.when(F.col("declared").isNull(), "unknown_tool"),
        F.when(F.col("given").isNull(), "malformed_arguments"),
        F.when(F.size(F.array_except("needed", F.map_keys("given"))) > 0, "missing_parameter"),
        F.when(F.size(F.array_except(F.map_keys("given"), names)) > 0, "unknown_parameter"),
        F.when(~F.forall(kinds, fits), "wrong_type"),
        F.when(F.col("answered").isNull(), "no_result"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("depth").asc_nulls_last(), "turn", "call_id", "name", "arguments", "depends_on")
    line = F.to_json(F.struct(F.coalesce("value", F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"), F.col("content").alias("content"), F.col("call_id").alias("id"), "name"))
    return linked.select("conv_id", "call_id", F.row_number().over(order).alias("position"), problem.alias("problem"), _plain_numbers(line).alias("json"))
