"""Turn logged tool calls and their results into ordered, validated, canonical training messages.

Calls and results meet in a hash join on conversation and call id. A call may use results of other calls;
calls are put in topological order by repeatedly releasing those whose needs are met. Arguments are
checked against the tools' schemas, and each call is written as canonical JSON. All steps are built-in
Spark SQL, and a conversation is never gathered, so one that holds much of the log is no special case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed


def dependency_depths(calls: DataFrame) -> DataFrame:
    """Topological depth of each call: ``conv_id``, ``call_id`` and ``depth``; calls on or behind a cycle are left out.

    ``calls`` has conv_id, call_id and ``needs``, an array of call ids. A need without a call is ignored.
    There are as many rounds as the longest chain has calls, each on what is still waiting.
    """
    ids = checkpointed(calls.select("conv_id", "call_id").distinct())
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    known = ids.select("conv_id", F.col("call_id").alias("need"))
    waiting = checkpointed(needs.join(known, ["conv_id", "need"], "left_semi"))
    left, done, depth = ids, [], 0
    while True:
        blocked = waiting.select("conv_id", "call_id").distinct()
        ready = checkpointed(left.join(blocked, ["conv_id", "call_id"], "left_anti"))
        if depth and ready.isEmpty():
            break
        done.append(ready.withColumn("depth", F.lit(depth)))
        left = checkpointed(left.join(ready, ["conv_id", "call_id"], "left_anti"))
        met = ready.select("conv_id", F.col("call_id").alias("need"))
        waiting = checkpointed(waiting.join(met, ["conv_id", "need"], "left_anti"))
        depth += 1
        if left.isEmpty():
            break
    return reduce(DataFrame.unionAll, done)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Link ``calls`` to ``results``, order them, check arguments against ``tools``, and write canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text) and needs (call ids). ``results``: conv_id,
    turn, call_id and content. ``tools``: name, parameter, type (STRING, BIGINT, DOUBLE, BOOLEAN, ARRAY or
    OBJECT; whole numbers fit both numeric types) and required; a tool without parameters has one row with a NULL parameter.

    Returns one row per distinct call: ``conv_id``, ``depth`` and ``turn`` (their order gives every call after
    those it needs; depth is NULL on a cycle), ``call_id``, ``problems`` (sorted: ``arguments`` are no JSON object,
    ``cycle``, ``missing p``, ``no result``, ``type p``, ``unexpected p``, ``unknown tool``) and ``message``, JSON with
    keys in order and no white space. Of calls that share an id the one with the earliest turn counts, and the
    earliest result; ties go to the smallest text. Rows with a NULL conv_id or call_id cannot be linked and are
    left out; other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    needs = F.array_sort(F.coalesce("needs", F.array().cast("array<string>")))
    calls = checkpointed(
        calls.filter(linked).groupBy(*key).agg(F.min(F.struct("turn", "name", "arguments", needs.alias("needs"))).alias("c")).select(*key, "c.*")
    )
    results = results.filter(linked).groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"))
    schemas = tools.groupBy("name").agg(
        F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required"))).alias("parameters")
    )
    joined = (
        calls.join(results, key, "left")
        .join(dependency_depths(calls), key, "left")
        .join(schemas, "name", "left")
        .withColumn("parsed", F.expr("try_parse_json(arguments)"))
        .withColumn("parsed", F.expr("CASE WHEN schema_of_variant(parsed) LIKE 'OBJECT<%' THEN parsed END"))
        .withColumn("given", F.expr("CAST(parsed AS map<string, variant>)"))
    )
    problems = F.expr(
        """array_sort(filter(concat(
          array(CASE WHEN parsed IS NULL THEN 'arguments' END, CASE WHEN depth IS NULL THEN 'cycle' END,
                CASE WHEN result IS NULL THEN 'no result' END, CASE WHEN parameters IS NULL THEN 'unknown tool' END),
          coalesce(transform(parameters, p -> CASE
            WHEN given IS NULL THEN NULL
            WHEN NOT map_contains_key(given, p.parameter) THEN CASE WHEN p.required THEN 'missing ' || p.parameter END
            WHEN NOT schema_of_variant(given[p.parameter]) RLIKE CASE p.type
                WHEN 'BIGINT' THEN '^(BIGINT|DECIMAL[(][0-9]+,0[)])$'
                WHEN 'DOUBLE' THEN '^(BIGINT|DOUBLE|DECIMAL)' ELSE '^' || p.type END
              THEN 'type ' || p.parameter END), array()),
          coalesce(transform(filter(map_keys(given), k -> NOT exists(parameters, p -> p.parameter = k)), k -> 'unexpected ' || k), array())
        ), x -> x IS NOT NULL))"""
    )
    # Variants keep the keys of objects in order, at every level.
    message = F.expr(
        """'{"arguments":' || coalesce(to_json(parsed), to_json(to_variant_object(array(arguments))), 'null')
        || ',"id":' || substring(to_json(array(CAST(call_id AS string))), 2, length(to_json(array(CAST(call_id AS string)))) - 2)
        || ',"name":' || coalesce(substring(to_json(array(name)), 2, length(to_json(array(name))) - 2), 'null')
        || ',"result":' || coalesce(substring(to_json(array(result.content)), 2, length(to_json(array(result.content))) - 2), 'null') || '}'"""
    )
    return joined.select("conv_id", "depth", "turn", "call_id", problems.alias("problems"), message.alias("message"))
