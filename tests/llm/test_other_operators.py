"""URL rules, vector search, tool calls, components and the pipeline on small made-up tables."""

from __future__ import annotations

import json
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quiver.llm import components, tool_calls, url_rules, vector_tree

RULES = [
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/x"),
    url_rules.Rule("allow", "a.org", "/"),
    url_rules.Rule("block", "a.org", "/"),
]


def test_url_rules(spark):
    urls = {
        "http://EXAMPLE.net/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://m.example.net/enx": ("m.example.net", "/enx", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "x://example.com/de/xyz#a": ("example.com", "/de/xyz", "example.com/de/x", "block"),
        "http://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
        "http://a.org/": ("a.org", "/", "a.org/", "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, i, "x") for i, u in enumerate(urls)], "url string, page_id long, host string")
    for per_trie in (500_000, 2):
        got = url_rules.judge_urls(pages, RULES, rules_per_trie=per_trie).orderBy("page_id").collect()
        assert [tuple(r)[1:] for r in got] == list(urls.values())


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(8)
    parts = ["a", "b", "com", "net"]

    def host():
        return ".".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))

    def path():
        return "".join("/" + rng.choice(["", "x", "xy", "y"]) for _ in range(rng.randint(1, 3)))

    rules = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = {f"http://{host()}{path()}" for _ in range(600)}

    def verdict(url):
        name, _, rest = url.removeprefix("http://").partition("/")
        fits = [r for r in rules if ("." + name).endswith("." + r[0]) and ("/" + rest).startswith(r[1])]
        # the longest rule decides; of equally long ones, that with the longer host
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        return ("".join(best), rules[best]) if best else (None, "allow")

    pages = spark.createDataFrame(list(enumerate(sorted(urls))), "page_id long, url string")
    expected = {i: verdict(url) for i, url in enumerate(sorted(urls))}
    for per_trie in (1000, 17):
        found = url_rules.judge_urls(pages, [url_rules.Rule(v, *r) for r, v in rules.items()], rules_per_trie=per_trie)
        assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == expected


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "FIT_VECTORS", 300)  # most vectors are then found through the tree alone
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    data = np.concatenate([centres[rng.integers(0, 12, 3000)] + 0.3 * rng.normal(size=(3000, 16)), np.ones((500, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    found = vector_tree.nearest_neighbours(table, lambda i: i % 20 == 0, leaf_vectors=100).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = data @ data[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(data)), -np.round(scores, 9)))[:20]
        hits += len(set(best) & set(part["vec_id"]))
        assert part.sort_values("rank")["score"].is_monotonic_decreasing
        assert np.allclose(part["score"], scores[part["vec_id"]])
    assert hits >= 0.9 * 20 * 175
    few = vector_tree.nearest_neighbours(table.where("vec_id in (0, 1, 2)"), lambda i: i % 20 == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert vector_tree.nearest_neighbours(table.limit(0), lambda i: i % 20 == 0).count() == 0


def test_tool_calls(spark):
    tools = {"add": {"a": ("integer", True), "note": ("string", False)}}
    calls = [
        # made-up calls: in order, out of order, circular, faulty
        (1, "c1", 5, "add", '{"note": "x", "a": 1}', "c2"),
        (1, "c2", 1, "add", '{"a":2}', "gone"),
        (1, "c2", 9, "add", '{"a":3}', None),
        (1, "c3", 3, "add", '{"a": 1.5}', "c1"),
        (1, "c4", 3, "add", "{", None),
        (1, "c5", 3, "add", "{}", None),
        (1, "c6", 3, "add", '{"a":1,"b":2}', None),
        (1, "c7", 3, "sub", "{}", None),
        (1, "c8", 3, "add", '{"a":1}', "c9"),
        (1, "c9", 3, "add", '{"a":1}', "c8"),
        (2, "c1", 1, "add", '{"a":1}', "c2"),
        (None, "c1", 1, "add", '{"a":1}', None),
    ]
    results = [(1, f"c{i}", 10, "ok") for i in range(1, 11)]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        tools,
    ).collect()
    found = {(r.conv_id, r.call_id): r for r in got}
    assert {k: (r.depth, r.problem) for k, r in found.items()} == {
        (1, "c1"): (1, None), (1, "c2"): (0, None), (1, "c3"): (2, "wrong_type_a"), (1, "c4"): (0, "arguments_not_json"),
        (1, "c5"): (0, "missing_a"), (1, "c6"): (0, "unknown_argument"), (1, "c7"): (0, "unknown_tool"),
        (1, "c8"): (None, "circular"), (1, "c9"): (None, "circular"), (1, "c10"): (None, "no_call"),
        (2, "c1"): (0, "no_result"), (None, "c1"): (None, "no_id"),
    }
    record = {"arguments": {"a": 1, "note": "x"}, "id": "c1", "name": "add", "result": "ok"}
    assert found[1, "c1"].record == json.dumps(record, separators=(",", ":"))
    assert found[1, "c2"].copies == 2


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 60), (7, 7), (200, 200)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50, 100: 50}


def test_pipeline_on_odd_documents(spark, odd, sf0001):
    for folder in (odd, sf0001):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns, name
            assert kept.join(docs, "doc_id", "left_anti").where("doc_id is not null").isEmpty()
            docs = kept.checkpoint()
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.agg(F.count_distinct("doc_id")).first()[0] == docs.select("doc_id").distinct().count()
