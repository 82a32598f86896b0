"""Link tool calls with their results and write them as canonical JSON.

Built from DataFrame operations only: calls and results meet by identifier,
calls are ordered so that each follows those whose results it uses, arguments
are checked against the tools' schemas, and every call becomes one JSON text
with sorted keys and no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.texts import stored
from crease.session import scratch_folder

SCHEMA = "struct<properties: map<string, struct<type: string>>, required: array<string>, additionalProperties: boolean>"
ID = ["conv_id", "call_id"]


def json_type(value: Column) -> Column:
    """The JSON Schema type of a variant: string, integer, number, boolean, array, object or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when((kind == "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$"), "integer").when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object").otherwise("number")
    )


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with a JSON text of arguments, as sorted messages; empty if it fits the schema.

    Checked are required, unknown and wrongly typed top-level fields. ``schema`` is a parsed ``SCHEMA``, null for an unknown tool.
    """
    values = F.from_json(F.when(F.try_parse_json(arguments).isNotNull(), arguments), "map<string, variant>")
    none = F.array().cast("array<string>")
    missing = F.transform(F.array_except(F.coalesce(schema["required"], none), F.map_keys(values)), lambda k: F.concat(F.lit("missing "), k))

    def wrong(entry: Column) -> Column:
        wanted, is_ = F.try_element_at(schema["properties"], entry["key"])["type"], json_type(entry["value"])
        unknown = wanted.isNull() & (schema["additionalProperties"] == F.lit(False))
        fits = wanted.isNull() | (wanted == is_) | ((wanted == "number") & (is_ == "integer"))
        return F.when(unknown, F.concat(F.lit("unknown "), entry["key"])).when(~fits, F.concat(entry["key"], F.lit(" is "), is_, F.lit(", not "), wanted))

    typed = F.filter(F.transform(F.map_entries(values), wrong), lambda e: e.isNotNull())
    found = F.array_sort(F.concat(missing, typed))
    return F.when(schema.isNull(), F.array(F.lit("unknown tool"))).when(values.isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(found)


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 for calls that need none, else one more than the highest level needed.

    Chains of calls that need one other each are followed by doubling, so a
    chain takes steps in the logarithm of its length. Calls that need several
    then get their levels step by step, all conversations at once: as many steps
    as such calls are nested deep. Calls in a circle, and those that need them, get
    no row. A needed call that does not exist is ignored, as are needs where ``conv_id`` is null.
    """
    ids = calls.select(*ID)
    needs = calls.select(*ID, F.explode(F.array_distinct("needs")).alias("need"))
    needs = stored(needs.join(ids.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_semi"), "call-needs")
    counts = needs.groupBy(*ID).agg(F.count("*").alias("n"), F.min("need").alias("top"))
    chains = stored(chain_tops(counts.filter("n = 1").select(*ID, "top")), "call-chains")

    merges = needs.join(counts.filter("n > 1").select(*ID), ID, "left_semi")
    free = ids.join(needs.select(*ID).distinct(), ID, "left_anti").withColumn("level", F.lit(0).cast("long"))
    tops = stored_levels(free, _through_chains(merges, chains))
    ends = tops.select("conv_id", F.col("call_id").alias("top"), "level")
    return tops.unionByName(chains.join(ends, ["conv_id", "top"]).select(*ID, (F.col("level") + F.col("steps")).alias("level")))


def chain_tops(links: DataFrame) -> DataFrame:
    """Follow each call's one need (``top``) up to a call that is not in ``links``: adds the number of ``steps`` to it.

    Every round doubles the distance covered. While a chain has an open end some
    call reaches it each round, so once none does, those still moving are in or behind circles; they are left out.
    """
    now, moving, before = links.select(*ID, "top", F.lit(1).cast("long").alias("steps")), None, None
    while moving is None or 0 < moving != before:
        before = moving
        further = now.select("conv_id", F.col("call_id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"))
        now = stored(now.drop("moved").join(further, ["conv_id", "top"], "left").select(
            *ID, F.coalesce("next", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved")
        ), "call-chains")
        moving = now.filter("moved").count()
    return now.filter("NOT moved").drop("moved")


def _through_chains(merges: DataFrame, chains: DataFrame) -> DataFrame:
    """Point every need at the top of its chain, ``steps`` away; the top itself is 0 away."""
    up = chains.select("conv_id", F.col("call_id").alias("need"), "top", "steps")
    return merges.join(up, ["conv_id", "need"], "left").select(*ID, F.coalesce("top", "need").alias("top"), F.coalesce("steps", F.lit(0)).alias("steps"))


def stored_levels(free: DataFrame, merges: DataFrame) -> DataFrame:
    """Levels of ``free`` and of the calls in ``merges`` (one row a need), which come after all their ``top`` calls.

    Each step writes a folder of its own, and one scan reads them all, so the plan does not grow with the steps.
    """
    spark, folder, written = free.sparkSession, scratch_folder(free.sparkSession, "call-levels"), []
    waiting = stored(merges.withColumn("after", F.lit(None).cast("long")), "call-merges")
    while True:
        written.append(f"{folder}/{len(written)}")
        free.write.parquet(written[-1])
        latest = spark.read.schema(free.schema).parquet(written[-1])
        if waiting.isEmpty() or latest.isEmpty():
            return spark.read.schema(free.schema).parquet(*written)
        found = latest.select("conv_id", F.col("call_id").alias("top"), "level")
        waiting = waiting.join(found, ["conv_id", "top"], "left").select(*ID, "top", "steps", F.coalesce("after", F.col("level") + F.col("steps")).alias("after"))
        waiting = stored(waiting, "call-merges")
        ready = waiting.groupBy(*ID).agg((F.max("after") + 1).alias("level"), F.every(F.col("after").isNotNull()).alias("ready"))
        free = ready.filter("ready").select(*ID, "level")
        waiting = waiting.join(ready.filter("NOT ready").select(*ID), ID, "left_semi")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``level``, ``status``, ``errors`` and ``record``.

    ``calls`` has conv_id, call_id, name, arguments (JSON text) and needs (ids of
    calls whose results it uses), ``results`` conv_id, call_id and content, ``tools`` name
    and parameters (a JSON Schema text). Other columns are not read. Within a
    conversation, (level, call_id) is an order in which every call follows those it needs.

    Status, first that holds: ``no id``, ``conflict`` (different calls or results
    share the id; the smallest is used), ``circular``, ``invalid`` (see ``errors``), ``no result``,
    ``ok``. Equal repeats count once, except calls without an id, which all stay.
    """
    needs = F.array_sort(F.coalesce("needs", F.array().cast("array<string>"))).alias("needs")
    call, columns = F.struct("name", "arguments", needs), [*ID, "name", "arguments", "needs"]
    # min() of structs picks one definite row; a smallest unlike the largest shows a conflict.
    one = calls.filter("call_id IS NOT NULL").groupBy(*ID).agg(F.min(call).alias("call"), (F.min(call) != F.max(call)).alias("differs"))
    one = stored(one.select(*ID, "call.*", "differs"), "calls")
    answers = results.filter("call_id IS NOT NULL").groupBy(*ID).agg(F.min("content").alias("result"), (F.min("content") != F.max("content")).alias("results_differ"))
    schemas = tools.groupBy("name").agg(F.from_json(F.min("parameters"), SCHEMA).alias("schema"))

    linked = _left_join(_left_join(one, call_levels(one), ID), answers, ID)
    linked = linked.unionByName(calls.filter("call_id IS NULL").select(*columns), allowMissingColumns=True)
    checked = _left_join(linked, schemas, ["name"]).withColumn("errors", argument_errors(F.col("arguments"), F.col("schema")))
    status = (
        F.when(F.col("call_id").isNull(), "no id")
        .when(F.coalesce("differs", F.lit(False)) | F.coalesce("results_differ", F.lit(False)), "conflict")
        .when(F.col("level").isNull(), "circular").when(F.size("errors") > 0, "invalid").when(F.col("result").isNull(), "no result").otherwise("ok")
    )
    return checked.select(*ID, "level", status.alias("status"), "errors", canonical_record().alias("record"))


def _left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys are equal."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(renamed, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").drop(*(f"_{k}" for k in keys))


def canonical_record() -> Column:
    """Canonical JSON of a call: keys sorted at every depth, no white space, nulls left out; arguments that are no JSON stay a text."""
    parsed = F.try_parse_json("arguments")
    as_text = F.when(parsed.isNull(), F.col("arguments"))
    return F.to_json(F.struct(parsed.alias("arguments"), as_text.alias("arguments_text"), F.col("call_id").alias("id"), "name", "result"))
