"""A sparse wide-column table kept as a long table of cells.

A cell is ``(row_key, family, qualifier)``; each write adds a ``version`` of
it. Stored cells are plain rows (``row_key, family, qualifier, value,
version``); loads append and reads resolve the newest version, so no storage
engine is needed. Deletes are transforms that return the remaining cells,
which a job saves to a new location.

Resolution uses grouped aggregates (``max_by``), which combine map-side
before the shuffle: a heavily rewritten cell shrinks before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions.text import CELL_KEY, parse_reading

CELL_COLUMNS = [*CELL_KEY, "value", "version"]


def puts(mutations: DataFrame) -> DataFrame:
    """The ``put`` rows of a mutation log."""
    return mutations.where(F.col("kind") == "put")


def current_cells(writes: DataFrame) -> DataFrame:
    """Newest version of every cell: greatest version, then the later write, then the greater value.

    ``writes`` has the cell columns plus ``value``, ``version`` and a write
    order ``mutation_id``. A late write with an older version never replaces
    a newer one.
    """
    return writes.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("value", "version"), F.struct("version", "mutation_id", "value")).alias("w")
    ).select(*CELL_KEY, "w.value", "w.version")


def stored_versions(writes: DataFrame, max_versions: int = 3) -> DataFrame:
    """Up to ``max_versions`` newest versions per cell, ranked 1 (newest) downwards.

    An equal version written twice keeps the later write. The ``rank <= k``
    filter lets Spark keep only the top rows of each cell in every map task
    before the shuffle.
    """
    distinct_versions = writes.groupBy(*CELL_KEY, "version").agg(
        F.max_by("value", F.struct("mutation_id", "value")).alias("value")
    )
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
    return (
        distinct_versions.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= max_versions)
        .select(*CELL_KEY, "version", "value", "rank")
    )


def delete_latest(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove the newest stored version of each targeted cell, however often targeted."""
    newest = targets.select(*CELL_KEY).distinct().withColumn("rank", F.lit(1))
    return versions.join(newest, [*CELL_KEY, "rank"], "left_anti")


def delete_columns(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove every version of the targeted cells; the row's other cells stay."""
    return versions.join(targets.select(*CELL_KEY).distinct(), CELL_KEY, "left_anti")


def delete_family(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove every cell of the targeted (row, family) pairs."""
    return versions.join(targets.select("row_key", "family").distinct(), ["row_key", "family"], "left_anti")


def delete_rows(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove whole rows; keys match exactly (``rowkey2`` leaves ``rowkey20``)."""
    return versions.join(targets.select("row_key").distinct(), ["row_key"], "left_anti")


def scan_family(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Per row with any cell in ``family``: that family's ``qualifier`` value, or null."""
    return (
        cells.where(F.col("family") == F.lit(family))
        .groupBy("row_key")
        .agg(F.max(F.when(F.col("qualifier") == F.lit(qualifier), F.col("value"))).alias("value"))
    )


def key_regex_scan(cells: DataFrame, pattern: str) -> DataFrame:
    """Cells of rows whose key matches a Java regular expression anywhere in it."""
    return cells.where(F.col("row_key").rlike(pattern))


def key_range_scan(cells: DataFrame, lo: int, hi: int) -> DataFrame:
    """Cells of rows whose key, read as an integer, lies in ``[lo, hi]``."""
    k = F.col("row_key").try_cast("bigint")
    return cells.where((k >= F.lit(lo)) & (k <= F.lit(hi)))


def request_keys(spark, prefix: str, first: int, count: int) -> DataFrame:
    """``count`` generated keys ``prefix + (first + i)`` with their request index ``i``."""
    return spark.range(count).select(
        F.col("id").cast("int").alias("request_idx"),
        F.concat(F.lit(prefix), (F.col("id") + F.lit(first)).cast("string")).alias("row_key"),
    )


def multi_get(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells of the requested keys in request order; absent keys are skipped."""
    return (
        cells.join(keys, "row_key")
        .select("request_idx", "row_key", "family", "qualifier", "value")
        .orderBy("request_idx", "family", "qualifier")
    )


def column_value_filter(
    cells: DataFrame, family: str, qualifier: str, value: str, keep_missing: bool = True
) -> DataFrame:
    """Whole rows whose ``family:qualifier`` equals ``value``.

    With ``keep_missing`` rows lacking that column are kept as well, which is
    how a single-column value filter behaves on a sparse table.
    """
    column = cells.where((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))
    if keep_missing:
        other = column.where(~F.col("value").eqNullSafe(F.lit(value))).select("row_key")
        return cells.join(other, "row_key", "left_anti")
    same = column.where(F.col("value").eqNullSafe(F.lit(value))).select("row_key")
    return cells.join(same, "row_key", "left_semi")


def count_rows(cells: DataFrame) -> DataFrame:
    """Distinct row keys and cells."""
    return cells.agg(F.count_distinct("row_key").alias("n_rows"), F.count(F.lit(1)).alias("n_cells"))


def assemble_rows(cells: DataFrame) -> DataFrame:
    """One record per row key: its (family, qualifier, value) triples in binary text order."""
    triple = F.struct(F.col("family"), F.col("qualifier"), F.col("value"))
    return cells.groupBy("row_key").agg(F.array_sort(F.collect_list(triple)).alias("cells"))


def row_seq(row_key: str = "row_key"):
    """The position leading a signal row key (digits before the first ``_``), or null."""
    return F.regexp_extract(F.col(row_key), r"^([0-9]+)_", 1).try_cast("bigint")


def purge_matching_rows(cells: DataFrame, pattern: str, family: str, qualifier: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key matches ``pattern`` and that hold ``family:qualifier``.

    Returns ``(matched, remaining)``: the column's values of the matching rows
    with their position, sorted by it, and every cell of the other rows. The
    matching rows go whole, other families included.
    """
    hit = cells.where(
        F.col("row_key").rlike(pattern) & (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    )
    matched = hit.select(*CELL_KEY, "value", row_seq().alias("seq")).orderBy("seq", "row_key")
    remaining = cells.join(hit.select("row_key").distinct(), "row_key", "left_anti")
    return matched, remaining


def signal_cells_to_samples(cells: DataFrame) -> DataFrame:
    """Typed samples from signal cells ``<digits>_<recording>`` / status / ``<channel>_<rate>``.

    Other cells are ignored; a reading that is not a number becomes null.
    """
    key_ok = F.col("row_key").rlike(r"^[0-9]+_[\s\S]")
    qual_ok = F.col("qualifier").rlike(r"(?s)^.*_[0-9]+\z")
    return cells.where(key_ok & qual_ok).select(
        F.regexp_extract("row_key", r"(?s)^[0-9]+_(.*)\z", 1).alias("recording"),
        F.regexp_extract("qualifier", r"(?s)^(.*)_[0-9]+\z", 1).alias("channel"),
        F.col("family").alias("status"),
        F.regexp_extract("qualifier", r"_([0-9]+)\z", 1).try_cast("int").alias("rate_hz"),
        row_seq().alias("seq"),
        parse_reading("value").alias("value"),
    )


def scan_column_cells(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One status family and channel qualifier over all signal rows, as samples by position."""
    return (
        cells.where(
            (F.col("family") == F.lit(family))
            & (F.col("qualifier") == F.lit(qualifier))
            & F.col("row_key").rlike(r"^[0-9]+_[\s\S]")
        )
        .select(
            F.regexp_extract("row_key", r"(?s)^[0-9]+_(.*)\z", 1).alias("recording"),
            row_seq().alias("seq"),
            parse_reading("value").alias("value"),
        )
        .orderBy("seq", "recording")
    )


__all__ = [
    "CELL_COLUMNS",
    "assemble_rows",
    "column_value_filter",
    "count_rows",
    "current_cells",
    "delete_columns",
    "delete_family",
    "delete_latest",
    "delete_rows",
    "key_range_scan",
    "key_regex_scan",
    "multi_get",
    "purge_matching_rows",
    "puts",
    "request_keys",
    "scan_column_cells",
    "scan_family",
    "signal_cells_to_samples",
    "stored_versions",
]
