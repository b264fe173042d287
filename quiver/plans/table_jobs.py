"""Jobs over ordinary tables: machine records as cells, tally lines as cells.

``machines`` is a plain wide table; its cells live under family ``info``
with ``row_key`` = the machine id in decimal. ``tally_lines`` holds
``key,count`` text lines from files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import cells as C
from quiver.operators.wide import cells_to_wide, delimited_lines, wide_to_cells
from quiver.plans.storage import save
from quiver.session import new_folder
from quiver.sources.tables import read_table

MACHINE_COLUMNS = ["name", "model", "site", "spindle_max_rpm", "axes", "installed", "notes"]
KEY_RANGE = (1000, 5000)


def machine_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine record as one cell per present column under family ``info``."""
    return wide_to_cells(read_table(spark, data_dir, "machines"), key="machine_id", family="info")


def machine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine records rebuilt from their cells; absent cells are nulls."""
    return cells_to_wide(machine_cells(spark, data_dir), MACHINE_COLUMNS)


def key_range_scan(spark: SparkSession, data_dir: str, lo: int = KEY_RANGE[0], hi: int = KEY_RANGE[1]) -> DataFrame:
    """Machine cells whose integer row key lies in ``[lo, hi]`` (1000 to 5000)."""
    machines = read_table(spark, data_dir, "machines").where(F.col("machine_id").between(lo, hi))
    return wide_to_cells(machines, key="machine_id", family="info")


def delimited_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally lines as ``cf1:clict_count`` cells; rejected lines are written with source and line."""
    cells, rejects = delimited_lines(read_table(spark, data_dir, "tally_lines"))
    save(rejects, new_folder(spark, "tally-rejects"))
    return cells


WIDE_TO_CELLS_SQL = """
SELECT * FROM (
  SELECT CAST(machine_id AS VARCHAR) AS row_key, 'info' AS family, q AS qualifier, v AS value FROM (
    SELECT machine_id,
      [('name', name), ('model', model), ('site', site),
       ('spindle_max_rpm', CAST(spindle_max_rpm AS VARCHAR)), ('axes', CAST(axes AS VARCHAR)),
       ('installed', strftime(installed, '%Y-%m-%d')), ('notes', notes)] AS kv FROM machines) t,
  LATERAL (SELECT unnest(kv) AS e) u(e),
  LATERAL (SELECT e[1] AS q, e[2] AS v) w) x
WHERE value IS NOT NULL
"""

KEY_RANGE_SCAN_SQL = f"""
SELECT * FROM ({WIDE_TO_CELLS_SQL}) c WHERE TRY_CAST(row_key AS BIGINT) BETWEEN 1000 AND 5000
"""

MACHINE_ROWS_SQL = """
SELECT CAST(machine_id AS VARCHAR) AS row_key, name, model, site,
       CAST(spindle_max_rpm AS VARCHAR) AS spindle_max_rpm, CAST(axes AS VARCHAR) AS axes,
       strftime(installed, '%Y-%m-%d') AS installed, notes
FROM machines
WHERE coalesce(name, model, site, CAST(spindle_max_rpm AS VARCHAR), CAST(axes AS VARCHAR),
               CAST(installed AS VARCHAR), notes) IS NOT NULL
"""

DELIMITED_TO_CELLS_SQL = """
SELECT row_key, 'cf1' AS family, 'clict_count' AS qualifier, value FROM (
  SELECT f[1] AS row_key, f[2] AS value,
         row_number() OVER (PARTITION BY f[1] ORDER BY source DESC, line_no DESC) AS rn
  FROM (SELECT *, string_split(line, ',') AS f FROM tally_lines) t WHERE len(f) >= 2) u
WHERE rn = 1
"""


def table_lifecycle(spark: SparkSession, data_dir: str, families: tuple[str, ...] = ("info",)) -> DataFrame:
    """Create a cell table with the given families unless it exists, fill, empty and drop it.

    The table is a catalog table stored in a fresh folder, partitioned by
    family, with its families recorded in the table properties. Each step
    is reported with the table's row count after it (null once dropped).
    Loading the machine cells makes the work grow with the data.
    """
    name = f"quiver_cells_{uuid.uuid4().hex[:8]}"
    location = new_folder(spark, "cell-table")
    props = ", ".join(f"'family.{f}' = 'true'" for f in families)
    create = (
        f"CREATE TABLE IF NOT EXISTS {name} (row_key STRING, qualifier STRING, value STRING, family STRING) "
        f"USING parquet PARTITIONED BY (family) LOCATION '{location}' TBLPROPERTIES ({props})"
    )
    log: list[tuple[str, int | None]] = []
    spark.sql(create)
    spark.sql(create)  # a second create of an existing table is a no-op
    log.append(("created", spark.table(name).count()))
    cells = machine_cells(spark, data_dir).where(F.col("family").isin(*families))
    cells.select("row_key", "qualifier", "value", "family").write.insertInto(name)
    log.append(("loaded", spark.table(name).count()))
    # TRUNCATE is refused for tables at an explicit location; an overwrite
    # with no rows empties every partition instead.
    empty = spark.createDataFrame([], spark.table(name).schema)
    empty.write.mode("overwrite").option("partitionOverwriteMode", "static").insertInto(name)
    log.append(("truncated", spark.table(name).count()))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # dropping a missing table is a no-op
    log.append(("dropped", None))
    return spark.createDataFrame(log, "step string, n_rows bigint")
