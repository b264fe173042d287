"""Turn tool calls and their results from conversations into ordered, checked records.

Calls and results are joined by conversation and call id. A call may use the
result of another (``after``); calls are ordered so that each comes after the
one it uses, whatever order the log has them in. Arguments are checked
against the tool's parameters, and each call becomes one canonical JSON text:
keys in order, no blanks, numbers in one form.

Everything is built from DataFrame functions. No step gathers a conversation:
the depth of a call in its chain comes from rounds of joins that double the
distance covered, so a conversation of any length spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns of Spark's variant type names for the JSON types of parameters.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}
KEY = ["conv_id", "call_id"]


def argument_problem(name: Column, arguments: Column, tools: Mapping[str, Mapping[str, tuple[str, bool]]]) -> Column:
    """The first reason why ``arguments`` (a variant) do not fit the tool, or null.

    ``tools`` gives each tool's parameters with their JSON type and if they are required.
    """
    checks = F.when(arguments.isNull(), "arguments_not_json").when(
        ~F.schema_of_variant(arguments).rlike("^OBJECT"), "arguments_not_object"
    )
    for tool, parameters in tools.items():
        for parameter, (kind, required) in parameters.items():
            value = F.schema_of_variant(F.variant_get(arguments, f"$['{parameter}']", "variant"))
            if required:
                checks = checks.when((name == tool) & value.isNull(), f"missing_{parameter}")
            checks = checks.when((name == tool) & ~value.rlike(f"^({TYPES[kind]})$"), f"wrong_type_{parameter}")
        known = F.array(*map(F.lit, parameters)).cast("array<string>")
        extra = F.size(F.array_except(F.json_object_keys(F.to_json(arguments)), known)) > 0
        checks = checks.when((name == tool) & extra, "unknown_argument")
    return checks.when(name.isNull() | ~name.isin(*tools), "unknown_tool")


def chain_depths(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth)``: how many calls each call builds on; null for those in or behind a circle.

    ``calls`` has one row per ``conv_id`` and ``call_id``, and ``after``, the id of the
    call whose result it uses. An ``after`` that names no call counts as none.
    """
    there = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("there"))
    reach = (
        calls.join(there, ["conv_id", "after"], "left")
        .select(*KEY, F.when(F.col("there"), F.col("after")).alias("after"))
        .withColumn("depth", F.col("after").isNotNull().cast("long"))
        .checkpoint()
    )
    rounds = reach.count().bit_length() + 1  # a longer chain than all calls is a circle
    for _ in range(rounds):
        if reach.where("after is not null").isEmpty():
            break
        further = reach.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("depth").alias("more"))
        reach = (
            reach.join(further, ["conv_id", "after"], "left")
            .select(*KEY, F.col("next").alias("after"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
            .checkpoint()
        )
    return reach.select(*KEY, F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def _first(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per key, the earliest; the others are counted in ``copies``."""
    first = F.min(F.struct("turn", *columns)).alias("first")
    return rows.groupBy(*KEY).agg(first, F.count("*").alias("copies")).select(*KEY, "copies", "first.*")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping[str, tuple[str, bool]]]) -> DataFrame:
    """One row per call: its place, what is wrong with it, and its canonical JSON.

    ``calls``: ``conv_id, call_id, turn, name, arguments`` (JSON text), ``after``.
    ``results``: ``conv_id, call_id, turn, content``. Within a conversation,
    ``depth`` then ``turn`` then ``call_id`` is an order in which every call
    follows the one it uses. ``problem`` is null for a sound call, else the
    first of: ``no_call`` (a result without one), what its arguments lack,
    ``circular``, ``no_result``. Of rows that repeat an id the earliest counts,
    ``copies`` says how many there were. Rows with a null conversation or call id
    cannot be linked and come out as ``no_id``. Other columns are ignored.
    """
    has_id = reduce(Column.__and__, (F.col(k).isNotNull() for k in KEY))
    known = _first(calls.where(has_id), "name", "arguments", "after")
    answers = _first(results.where(has_id), "content").select(*KEY, F.col("content").alias("result"), F.lit(True).alias("answered"))
    linked = (
        known.withColumn("called", F.lit(True))
        .join(chain_depths(known), KEY)
        .join(answers, KEY, "full")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    problem = F.coalesce(
        F.when(F.col("called").isNull(), "no_call"),
        argument_problem(F.col("name"), F.col("parsed"), tools),
        F.when(F.col("depth").isNull(), "circular"),
        F.when(F.col("answered").isNull(), "no_result"),
    )
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    lost = calls.where(~has_id).select(
        *KEY, "turn", F.lit(None).cast("long").alias("depth"), F.lit(1).cast("long").alias("copies"), F.lit("no_id").alias("problem"),
        F.lit(None).cast("string").alias("record"),
    )
    return linked.select(
        *KEY, "turn", "depth", "copies", problem.alias("problem"), F.when(F.col("called"), record).alias("record")
    ).unionByName(lost)
