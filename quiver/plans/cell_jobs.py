"""Jobs over the cell mutation log: reads, scans, upserts, versions and deletes.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds
``cell_mutations.parquet``, and returns a DataFrame. The ``*_SQL`` constants
state the same results in DuckDB SQL over a view named ``cell_mutations``;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.text import CELL_KEY
from quiver.operators import cells as C
from quiver.operators.mutations import apply_mutations
from quiver.plans.storage import save_and_read
from quiver.sources.tables import read_table

# Parameters of the stock reads.
FAMILY_SCAN = ("family1", "age")
REGEX_PATTERN = "rowkey2"
MULTI_GET = ("rowkey", 1, 50)
VALUE_FILTER = ("family2", "name1", "cm")
PURGE = ("^00001", "outer", "M2_mic_25600")
SIGNAL_COLUMN = ("outer", "M2_mic_25600")
MAX_VERSIONS = 3


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_mutations").select(
        "mutation_id", "row_key", "family", "qualifier", "value", "version", "kind"
    )


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells: newest put of every cell (deletes ignored)."""
    return C.current_cells(C.puts(_log(spark, data_dir)))


def versions(spark: SparkSession, data_dir: str, max_versions: int = MAX_VERSIONS) -> DataFrame:
    return C.stored_versions(C.puts(_log(spark, data_dir)), max_versions)


def _targets(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return _log(spark, data_dir).where(F.col("kind") == kind)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current cell in row key, family and qualifier order."""
    return current(spark, data_dir).orderBy(*CELL_KEY)


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the put log as cell writes and store the merged table as a new version."""
    merged = C.current_cells(C.puts(_log(spark, data_dir)))
    return save_and_read(spark, merged, "cells-upserted")


def apply_cell_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay puts and all delete kinds; store and return the resulting current cells."""
    return save_and_read(spark, apply_mutations(_log(spark, data_dir)), "cells-replayed")


def cell_versions(spark: SparkSession, data_dir: str, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Up to ``max_versions`` (3) versions of every cell, newest first."""
    return versions(spark, data_dir, max_versions).select(*CELL_KEY, "version", "value", "rank")


def scan_family(
    spark: SparkSession, data_dir: str, family: str = FAMILY_SCAN[0], qualifier: str = FAMILY_SCAN[1]
) -> DataFrame:
    """Per row with any cell in ``family``: its ``qualifier`` value, or null."""
    return C.scan_family(current(spark, data_dir), family, qualifier)


def key_regex_scan(spark: SparkSession, data_dir: str, pattern: str = REGEX_PATTERN) -> DataFrame:
    """Current cells of rows whose key matches ``pattern`` anywhere in it."""
    return C.key_regex_scan(current(spark, data_dir), pattern).select(*CELL_KEY, "value")


def multi_get(
    spark: SparkSession, data_dir: str, prefix: str = MULTI_GET[0], first: int = MULTI_GET[1], count: int = MULTI_GET[2]
) -> DataFrame:
    """Cells of the keys ``prefix + (first + i)`` for ``i < count``, in request order."""
    keys = C.request_keys(spark, prefix, first, count)
    asked = C.puts(_log(spark, data_dir)).join(keys.select("row_key"), "row_key", "left_semi")
    return C.multi_get(C.current_cells(asked), keys)


def column_value_filter(
    spark: SparkSession,
    data_dir: str,
    family: str = VALUE_FILTER[0],
    qualifier: str = VALUE_FILTER[1],
    value: str = VALUE_FILTER[2],
    keep_missing: bool = True,
) -> DataFrame:
    """Whole rows whose ``family:qualifier`` equals ``value`` (and, by default, rows lacking it)."""
    filtered = C.column_value_filter(current(spark, data_dir), family, qualifier, value, keep_missing)
    return filtered.select(*CELL_KEY, "value")


def _remaining(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(*CELL_KEY, "version", "value")


def delete_latest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions after removing the newest version of every cell named by a delete_cell."""
    return _remaining(C.delete_latest(versions(spark, data_dir), _targets(spark, data_dir, "delete_cell")))


def delete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions after removing every version of the cells named by delete_columns."""
    return _remaining(C.delete_columns(versions(spark, data_dir), _targets(spark, data_dir, "delete_columns")))


def delete_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions after removing the (row, family) pairs named by delete_family."""
    return _remaining(C.delete_family(versions(spark, data_dir), _targets(spark, data_dir, "delete_family")))


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions after removing the rows named by delete_row (exact keys)."""
    return _remaining(C.delete_rows(versions(spark, data_dir), _targets(spark, data_dir, "delete_row")))


def purge_matching_rows(
    spark: SparkSession, data_dir: str, pattern: str = PURGE[0], family: str = PURGE[1], qualifier: str = PURGE[2]
) -> DataFrame:
    """Matched samples (sorted by position) and the stored remaining table, as one result."""
    matched, remaining = C.purge_matching_rows(current(spark, data_dir), pattern, family, qualifier)
    kept = save_and_read(spark, remaining.select(*CELL_KEY, "value"), "cells-purged")
    return matched.select(F.lit("matched").alias("part"), *CELL_KEY, "value", "seq").unionByName(
        kept.select(F.lit("remaining").alias("part"), *CELL_KEY, "value", F.lit(None).cast("bigint").alias("seq"))
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row keys and cells of the current table."""
    return C.count_rows(current(spark, data_dir))


def assemble_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per row key with its cells in family and qualifier order."""
    return C.assemble_rows(current(spark, data_dir))


def cells_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, labelled samples recovered from the current signal cells."""
    return C.signal_cells_to_samples(current(spark, data_dir))


def scan_column_cells(
    spark: SparkSession, data_dir: str, family: str = SIGNAL_COLUMN[0], qualifier: str = SIGNAL_COLUMN[1]
) -> DataFrame:
    """One status family and channel qualifier over all signal rows, as samples by position."""
    return C.scan_column_cells(current(spark, data_dir), family, qualifier)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the view ``cell_mutations``.

_CURRENT = """
WITH cur AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, mutation_id DESC) AS rn
    FROM cell_mutations WHERE kind = 'put') t
  WHERE rn = 1)
"""

_VERSIONS = """
WITH dedup AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version
                                 ORDER BY mutation_id DESC) AS rn
    FROM cell_mutations WHERE kind = 'put') t WHERE rn = 1),
ver AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier
                                      ORDER BY version DESC) AS INTEGER) AS rank
    FROM dedup) t WHERE rank <= 3)
"""

TABLE_SCAN_SQL = _CURRENT + "SELECT * FROM cur ORDER BY row_key, family, qualifier"

UPSERT_CELLS_SQL = _CURRENT + "SELECT * FROM cur"

CELL_VERSIONS_SQL = _VERSIONS + "SELECT row_key, family, qualifier, version, value, rank FROM ver"

SCAN_FAMILY_SQL = _CURRENT + """
SELECT row_key, max(CASE WHEN qualifier = 'age' THEN value END) AS value
FROM cur WHERE family = 'family1' GROUP BY row_key
"""

KEY_REGEX_SCAN_SQL = _CURRENT + """
SELECT row_key, family, qualifier, value FROM cur WHERE regexp_matches(row_key, 'rowkey2')
"""

MULTI_GET_SQL = _CURRENT + """
SELECT CAST(i AS INTEGER) AS request_idx, cur.row_key, family, qualifier, value
FROM range(50) r(i) JOIN cur ON cur.row_key = 'rowkey' || CAST(i + 1 AS VARCHAR)
ORDER BY request_idx, family, qualifier
"""

COLUMN_VALUE_FILTER_SQL = _CURRENT + """
SELECT row_key, family, qualifier, value FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM cur o WHERE o.row_key = c.row_key AND o.family = 'family2'
                  AND o.qualifier = 'name1' AND o.value IS DISTINCT FROM 'cm')
"""

DELETE_LATEST_CELL_SQL = _VERSIONS + """
SELECT row_key, family, qualifier, version, value FROM ver v
WHERE NOT (rank = 1 AND EXISTS (SELECT 1 FROM cell_mutations d WHERE d.kind = 'delete_cell'
  AND d.row_key = v.row_key AND d.family = v.family AND d.qualifier = v.qualifier))
"""

DELETE_COLUMNS_SQL = _VERSIONS + """
SELECT row_key, family, qualifier, version, value FROM ver v
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.kind = 'delete_columns'
  AND d.row_key = v.row_key AND d.family = v.family AND d.qualifier = v.qualifier)
"""

DELETE_FAMILY_SQL = _VERSIONS + """
SELECT row_key, family, qualifier, version, value FROM ver v
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.kind = 'delete_family'
  AND d.row_key = v.row_key AND d.family = v.family)
"""

DELETE_ROWS_SQL = _VERSIONS + """
SELECT row_key, family, qualifier, version, value FROM ver v
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.kind = 'delete_row' AND d.row_key = v.row_key)
"""

PURGE_MATCHING_ROWS_SQL = _CURRENT + """
, hit AS (SELECT * FROM cur WHERE regexp_matches(row_key, '^00001')
          AND family = 'outer' AND qualifier = 'M2_mic_25600')
SELECT 'matched' AS part, row_key, family, qualifier, value,
       TRY_CAST(NULLIF(regexp_extract(row_key, '^([0-9]+)_', 1), '') AS BIGINT) AS seq FROM hit
UNION ALL
SELECT 'remaining', row_key, family, qualifier, value, CAST(NULL AS BIGINT) FROM cur
WHERE row_key NOT IN (SELECT row_key FROM hit)
"""

COUNT_ROWS_SQL = _CURRENT + """
SELECT CAST(count(DISTINCT row_key) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_cells FROM cur
"""

_READING = """CASE WHEN value = 'NaN' THEN CAST('NaN' AS DOUBLE)
     WHEN value = 'Infinity' THEN CAST('Infinity' AS DOUBLE)
     WHEN value = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
     WHEN regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END"""

CELLS_TO_SAMPLES_SQL = _CURRENT + f"""
SELECT regexp_extract(row_key, '^[0-9]+_(.*)$', 1) AS recording,
       regexp_extract(qualifier, '^(.*)_[0-9]+$', 1) AS channel,
       family AS status,
       TRY_CAST(regexp_extract(qualifier, '_([0-9]+)$', 1) AS INTEGER) AS rate_hz,
       CAST(regexp_extract(row_key, '^([0-9]+)_', 1) AS BIGINT) AS seq,
       {_READING} AS value
FROM cur
WHERE regexp_matches(row_key, '^[0-9]+_.') AND regexp_matches(qualifier, '_[0-9]+$')
"""

SCAN_COLUMN_CELLS_SQL = _CURRENT + f"""
SELECT regexp_extract(row_key, '^[0-9]+_(.*)$', 1) AS recording,
       CAST(regexp_extract(row_key, '^([0-9]+)_', 1) AS BIGINT) AS seq,
       {_READING} AS value
FROM cur
WHERE family = 'outer' AND qualifier = 'M2_mic_25600' AND regexp_matches(row_key, '^[0-9]+_.')
ORDER BY seq, recording
"""
