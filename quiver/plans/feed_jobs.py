"""Jobs over raw line feeds (``feed_lines``) and their labels (``feed_labels``).

The batch jobs number lines with the same rule the streaming jobs keep in
checkpointed state: a line's ``seq`` is the rank of its offset among the
feed's distinct offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiver.operators import feeds
from quiver.sources.tables import read_table


def number_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line of every feed with its 0-based position in the feed."""
    lines = read_table(spark, data_dir, "feed_lines").select("feed", "offset", "line")
    return feeds.number_lines(lines).select("feed", "offset", "seq", "line")


def feed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not readable numbers, with the position they were numbered at."""
    lines = read_table(spark, data_dir, "feed_lines").select("feed", "offset", "line")
    return feeds.line_rejects(feeds.number_lines(lines))


_NUMBERED = """
WITH d AS (SELECT DISTINCT ON (feed, "offset") feed, "offset", line, received FROM feed_lines),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY feed ORDER BY "offset") - 1 AS BIGINT) AS seq FROM d)
"""

NUMBER_SAMPLES_SQL = _NUMBERED + 'SELECT feed, "offset", seq, line FROM n'

FEED_LINE_REJECTS_SQL = _NUMBERED + """
SELECT feed, "offset", seq, line FROM n
WHERE NOT ((regexp_full_match(line, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(line AS DOUBLE))) OR line IN ('NaN', 'Infinity', '-Infinity'))
"""
