"""Allow and block URLs by host and path, the longest matching rule deciding.

The rules form a trie: first the host's labels from the last to the first,
then the path's segments. One walk along a URL meets every rule that fits it,
however many rules there are. The trie is broadcast; a list too long for one
is cut into several, applied one after the other with the longest match kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules per trie: at about 500 bytes a rule, at most 250 MB in a worker.
RULES_PER_TRIE = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def build_trie(rules: Sequence[Rule]) -> dict:
    """Nested dicts: host labels lead down from the root, path segments from the key ``"/"``.

    The last part of a rule's path may be the beginning of a segment. It is
    kept in its node's ``""`` entry, by length. Of two rules for one place,
    block wins.
    """
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.translate(str.maketrans(_UPPER, _LOWER)).split(".")):
            node = node.setdefault(label, {})
        *segments, rest = rule.path.split("/")
        node = node.setdefault("/", {})
        for segment in segments:
            node = node.setdefault("/" + segment, {})
        ends = node.setdefault("", {}).setdefault(len(rest), {})
        if rest not in ends or rule.verdict == "block":
            ends[rest] = (rule.name, rule.verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Name and verdict of the rule with the longest host and path together that fits; of equally long ones, the longer host."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        place = node.get("/")
        segments = path.split("/") if place else ()
        for segment in segments:
            for size, ends in place.get("", {}).items():
                rule = ends.get(segment[:size]) if len(segment) >= size else None
                if rule and (best is None or len(rule[0]) >= len(best[0])):
                    best = rule
            place = place.get("/" + segment)
            if place is None:
                break
    return best


def _precedence(name: str, verdict: str) -> tuple[int, int, bool]:
    """The longest rule goes first, then the longer host; of two rules for one place, block."""
    return len(name), len(name.partition("/")[0]), verdict == "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matched(spark: SparkSession, urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` with the longest of ``rules`` and the match they had before."""
    trie = spark.sparkContext.broadcast(build_trie([Rule(*r) for r in rules]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, verdicts = [], []
            for host, path, name, verdict in zip(*(batch[c].to_pylist() for c in ("host", "path", "rule", "verdict")), strict=True):
                rule = longest_match(trie.value, host, path)
                better = rule is not None and (name is None or _precedence(*rule) > _precedence(name, verdict))
                names.append(rule[0] if better else name)
                verdicts.append(rule[1] if better else verdict)
            columns = [batch["id"], batch["host"], batch["path"], pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return urls.mapInArrow(match, urls.schema)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    rules_per_trie: int = RULES_PER_TRIE,
) -> DataFrame:
    """Per row of ``pages``: its id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    A URL that no rule fits gets a null ``rule`` and the ``default`` verdict;
    so does a null URL or one without ``://``, whose host and path are empty.
    Repeated rows are judged each for itself; other columns are ignored.
    """
    spark = pages.sparkSession
    missing = F.lit(None).cast("string")
    urls = pages.select(
        F.col(id_col).alias("id"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        missing.alias("rule"),
        missing.alias("verdict"),
    )
    for i, part in enumerate(batched(rules, rules_per_trie)):
        # a checkpoint between two tries, so that a worker holds one at a time
        urls = _matched(spark, urls.checkpoint() if i else urls, part)
    return urls.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
