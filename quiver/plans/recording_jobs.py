"""Jobs over recording files: catalogue, labelling, sampling, decoding and loads.

Inputs are ``channel_manifest`` and a binary-file listing (``path,
modification_time, length, content``), by default ``mat_files``. Path-only work (catalogue,
labels, sampling) reads no file content: Parquet column pruning leaves the
``content`` column unread. Decoding runs on executors next to the content
(``quiver.sources.mat``), and the chosen files' content is fetched by a join
against the path list, broadcast only below a checked row count.

Loads write into fresh folders of the shared work area (see
``quiver.session``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.text import base_name, pad_seq, parent_dir, reading_text, recording_name
from quiver.operators import manifest as M
from quiver.operators.ranking import sum_before_within
from quiver.plans import sample_table
from quiver.plans.storage import read_by_label, save, save_and_read, write_by_label
from quiver.session import new_folder
from quiver.sources import mat
from quiver.sources.files import list_files, read_files
from quiver.sources.tables import read_table

# The table that lists the recording files.
FILES = "mat_files"
# Files drawn per manifest entry, and the seed of the draw.
DRAW_N = 100
DRAW_SEED = "42"
# Roots of the raw archive, one per acquisition machine.
ARCHIVE_ROOTS = ("/data/raw", "E:\\振动采集")
# Directory depth of the channel in a raw path (1 = the file's directory).
CHANNEL_DEPTH = 3


# ---------------------------------------------------------------------------
# Inputs


def listing(spark: SparkSession, data_dir: str, table: str = FILES) -> DataFrame:
    """The file listing without content."""
    return read_table(spark, data_dir, table).select("path", "length", "modification_time")


def with_content(spark: SparkSession, data_dir: str, chosen: DataFrame, table: str = FILES) -> DataFrame:
    """Attach file content to a path list.

    The list is stored first, so that Spark knows its size: up to
    ``spark.sql.autoBroadcastJoinThreshold`` it goes to the content, which
    then stays where it is.
    """
    content = read_table(spark, data_dir, table).select("path", "content")
    return content.join(save_and_read(spark, chosen, "chosen-files"), "path")


def all_mat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``.mat`` file with its content and recording name.

    The suffix filter is applied before content is read, and the name is
    worked out once per file.
    """
    files = mat.mat_paths(read_table(spark, data_dir, FILES).select("path", "content"))
    return files.withColumn("recording", recording_name("path"))


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.enabled_entries(read_table(spark, data_dir, "channel_manifest"))


def label(spark: SparkSession, data_dir: str, paths: DataFrame) -> DataFrame:
    """Files under an enabled entry with that entry's labels."""
    return M.label_files(paths, entries(spark, data_dir))


def labelled_mat_files(spark: SparkSession, data_dir: str, table: str = FILES) -> DataFrame:
    return label(spark, data_dir, mat.mat_paths(listing(spark, data_dir, table)).select("path"))


def decode_labelled(spark: SparkSession, data_dir: str, table: str, name: str) -> DataFrame:
    """Decode every ``.mat`` file under an enabled entry once, into a staging folder."""
    files = with_content(spark, data_dir, labelled_mat_files(spark, data_dir, table), table)
    named = files.withColumn("recording", recording_name("path"))
    return save_and_read(spark, mat.decode_files(named, keep=["recording", "dir", "channel", "status", "rate_hz"]), name)


def chosen_files(
    spark: SparkSession, data_dir: str, n: int = DRAW_N, seed: str = DRAW_SEED, table: str = FILES
) -> DataFrame:
    return M.sample_files(labelled_mat_files(spark, data_dir, table), n, seed)


# ---------------------------------------------------------------------------
# Path-only jobs


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file ending in ``.mat`` at any depth, with its byte length."""
    return mat.mat_paths(listing(spark, data_dir)).select("path", "length")


def path_metadata(spark: SparkSession, data_dir: str, depth: int = CHANNEL_DEPTH) -> DataFrame:
    """Recording name and the directory ``depth`` levels above each file (null if not that deep)."""
    parts = F.split(F.col("path"), r"[/\\]", -1)
    idx = F.size(parts) - F.lit(depth)
    # a leading separator has an empty part before it, which is no directory
    first = F.when(F.get(parts, 0) == "", 2).otherwise(1)
    channel = F.when(idx >= first, F.element_at(parts, idx))
    return listing(spark, data_dir).select("path", recording_name("path").alias("recording"), channel.alias("channel"))


def label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file under an enabled manifest directory with its channel, status and rate."""
    return label(spark, data_dir, listing(spark, data_dir).select("path")).select(
        "path", "dir", "channel", "status", "rate_hz"
    )


def unmatched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``.mat`` files under no enabled manifest directory, with their parent directory."""
    mats = mat.mat_paths(listing(spark, data_dir)).select("path")
    return mats.join(label(spark, data_dir, mats), "path", "left_anti").select("path", parent_dir("path").alias("parent"))


def sample_files(spark: SparkSession, data_dir: str, n: int = DRAW_N, seed: str = DRAW_SEED) -> DataFrame:
    """At most ``n`` (100) files per manifest entry by a draw seeded with ``seed``."""
    return chosen_files(spark, data_dir, n, seed).select("dir", "path", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Decoding


def mat_samples(spark: SparkSession, data_dir: str, order: str = "column", variable: str | None = None) -> DataFrame:
    """Every element of every decodable ``.mat`` file; undecodable files are quarantined.

    ``order`` is ``"column"`` (MAT's stored order) or ``"row"``; ``variable``
    names the matrix to read, by default the first real double matrix. The
    decode runs once into a staging folder; samples and rejects are both read
    from it.
    """
    decoded = mat.decode_files(all_mat_files(spark, data_dir), keep=["recording"], order=order, variable=variable)
    staged = save_and_read(spark, decoded, "mat-decoded")
    save(mat.rejects_of(staged), new_folder(spark, "mat-rejects"))
    return mat.samples_of(staged).select("path", "recording", "seq", "value")


def mat_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``.mat`` file that gives no samples, with the first reason."""
    summary = mat.summarize_files(all_mat_files(spark, data_dir))
    return summary.where(F.col("reason").isNotNull()).select("path", "reason")


def matrix_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded matrix flattened row by row: element (i, j) of R x C gets i*C + j."""
    decoded = mat.decode_files(all_mat_files(spark, data_dir), keep=["recording"], order="row")
    return mat.samples_of(decoded).select("path", "recording", "seq", "value")


# Samples that a task gives a row each, to sort and write them: bounds its memory.
SAMPLES_PER_TASK = 1 << 19


def deal_chunks(decoded: DataFrame, order: list[str]) -> DataFrame:
    """Decoded chunks dealt to tasks of about SAMPLES_PER_TASK samples each, in ranges of ``order``.

    Readings that repeat take little room in a stored file, so a task that
    reads one part of it may otherwise get any number of samples.
    """
    samples = decoded.agg(F.sum("n")).first()[0] or 0
    return decoded.repartitionByRange(1 + samples // SAMPLES_PER_TASK, *order, "start")


def keep_greater_path(decoded: DataFrame, series: list[str]) -> DataFrame:
    """The samples of decoded files; where several give the same series, each position keeps the greater path.

    Clashes are found on the chunks' labels and stored, so that Spark knows
    their size and can send them to the chunks; only samples of clashing series
    are aggregated, the rest pass through without a shuffle.
    """
    files = decoded.where(F.col("reason").isNull()).groupBy(*series).agg(F.count_distinct("path").alias("_n"))
    clashing = save_and_read(decoded.sparkSession, files.where(F.col("_n") > 1).select(*series), "clashing-series")
    decoded = deal_chunks(decoded, series)
    plain = mat.samples_of(decoded.join(clashing, series, "left_anti"))
    clashed = mat.samples_of(decoded.join(clashing, series, "left_semi"))
    others = [c for c in plain.columns if c not in (*series, "seq", "path")]
    resolved = clashed.groupBy("seq", *series).agg(
        F.max_by(F.struct("path", *others), F.col("path")).alias("_w")
    ).select(*series, "seq", "_w.*")
    return plain.unionByName(resolved.select(*plain.columns))


# ---------------------------------------------------------------------------
# Ingest


def decode_chosen(spark: SparkSession, data_dir: str, name: str, table: str = FILES) -> DataFrame:
    """Decode the drawn files of every enabled entry once, into a staging folder."""
    chosen = chosen_files(spark, data_dir, table=table).select(
        "path", recording_name("path").alias("recording"), "channel", "status", "rate_hz"
    )
    files = with_content(spark, data_dir, chosen, table)
    decoded = mat.decode_files(files, keep=["recording", "channel", "status", "rate_hz"])
    return save_and_read(spark, decoded, name)


def decode_folder(spark: SparkSession, folder: str, channel: str, status: str, rate_hz: int) -> DataFrame:
    """Decode every ``.mat`` file below a real folder once, all under one label; ``path`` is relative to the folder."""
    files = read_files(mat.mat_paths(list_files(spark, folder)), folder)
    labelled = files.select(
        "path", "content", recording_name("path").alias("recording"),
        F.lit(channel).alias("channel"), F.lit(status).alias("status"), F.lit(rate_hz).alias("rate_hz"),
    )
    return save_and_read(spark, mat.decode_files(labelled, keep=["recording", "channel", "status", "rate_hz"]), "folder-decoded")


def ingest(
    spark: SparkSession,
    decoded: DataFrame,
    table: str,
    ledger: str,
    quarantine: str,
    run_id: str,
    run_ts: dt.datetime,
) -> None:
    """Store decoded files as the load ``run_id`` of the samples table, then record the run.

    Rejects go to ``quarantine``; the ledger rows (one per file that gave
    samples) are appended only after the samples write has committed.
    """
    # One row per sample key within the load: where two files give the same
    # series, each position keeps the file with the greater path.
    unique = keep_greater_path(decoded, ["channel", "status", "recording"])
    rows = unique.select(
        "recording", "channel", "status", "rate_hz", "seq", "value",
        F.lit(0).cast("bigint").alias("version"), F.col("path").alias("origin"),
    )
    sample_table.write_load(rows, table, run_id)
    mat.rejects_of(decoded).write.mode("append").parquet(quarantine)
    ledger_rows = mat.counts_of(decoded, ["path", "recording"]).select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "path",
        "recording",
        "n_samples",
    )
    ledger_rows.write.mode("append").parquet(ledger)


def _run_ingest(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = new_folder(spark, "ingest")
    run_id = uuid.uuid4().hex
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    decoded = decode_chosen(spark, data_dir, "ingest-decoded")
    ingest(spark, decoded, f"{root}/samples", f"{root}/ledger", f"{root}/rejects", run_id, run_ts)
    return f"{root}/samples", f"{root}/ledger"


def ingest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drawn files of every enabled entry into a samples table; return its current samples."""
    table, _ = _run_ingest(spark, data_dir)
    return sample_table.read_current(spark, table).select(
        "recording", "channel", "status", "rate_hz", "seq", "value"
    )


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows of one ingest run."""
    _, ledger = _run_ingest(spark, data_dir)
    return spark.read.parquet(ledger).select("run_id", "run_ts", "path", "recording", "n_samples")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled entry: files found, drawn and decoded, and samples they give."""
    labelled = labelled_mat_files(spark, data_dir)
    found = labelled.groupBy("dir", "channel", "status").agg(F.count(F.lit(1)).alias("n_files"))
    chosen = M.sample_files(labelled, DRAW_N, DRAW_SEED).select("path", "dir", "channel", "status")
    summary = mat.summarize_files(with_content(spark, data_dir, chosen), keep=["dir", "channel", "status"])
    # a complete matrix without elements counts as decoded
    is_decoded = F.col("reason").isNull() | (F.col("reason") == "no_elements")
    decoded = summary.groupBy("dir", "channel", "status").agg(
        F.count(F.lit(1)).alias("n_chosen"),
        F.count(F.when(is_decoded, F.lit(1))).alias("n_decoded"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n_elements")).otherwise(F.lit(0))).alias("n_samples"),
    )
    keys = ["dir", "channel", "status"]
    out = entries(spark, data_dir).select(*keys).join(found, keys, "left").join(decoded, keys, "left")
    return out.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_files", "n_chosen", "n_decoded", "n_samples"]],
    )


def bulk_load_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawn files as key-sorted cells in disjoint key ranges of a new cell table load.

    One range shuffle on ``row_key`` both groups repeated cells (they share a
    row key, so the aggregate needs no second shuffle) and lays the output
    files out over disjoint, sorted key ranges. The file committer publishes
    the files only when every task has finished.
    """
    decoded = decode_chosen(spark, data_dir, "bulk-decoded")
    samples = mat.samples_of(decoded)
    cells = samples.select(
        F.concat(pad_seq("seq"), F.lit("_"), F.col("recording")).alias("row_key"),
        F.col("status").alias("family"),
        F.concat(F.col("channel"), F.lit("_"), F.col("rate_hz").cast("string")).alias("qualifier"),
        "value",
    )
    ranged = cells.repartitionByRange("row_key")
    best = ranged.groupBy("row_key", "family", "qualifier").agg(F.max("value").alias("value"))
    out = best.select("row_key", "family", "qualifier", reading_text("value").alias("value")).sortWithinPartitions(
        "row_key", "family", "qualifier"
    )
    table = new_folder(spark, "cell-table")
    out.write.parquet(f"{table}/load={uuid.uuid4().hex}")
    return spark.read.parquet(table).select("row_key", "family", "qualifier", "value")


# ---------------------------------------------------------------------------
# Archive


def _archive_sources(files: DataFrame, roots=ARCHIVE_ROOTS) -> DataFrame:
    """``.mat`` files under an archive root, with the channel just below the root."""
    cond, channel = None, None
    for root in roots:
        for sep in ("/", "\\"):
            prefix = root + sep
            hit = F.col("path").startswith(prefix)
            below = F.split(F.substring(F.col("path"), len(prefix) + 1, 1 << 30), r"[/\\]", -1)
            cond = hit if cond is None else cond | hit
            channel = F.when(hit, F.get(below, 0)) if channel is None else channel.when(hit, F.get(below, 0))
    return mat.mat_paths(files).where(cond).withColumn("channel", channel)


def build_archive(spark: SparkSession, data_dir: str, table: str, quarantine: str, fmt: str = "parquet") -> None:
    """Load every file under the archive roots into ``table``, one partition per channel and recording."""
    # The root filter is a plain predicate on the listing, so content is read
    # only for archive files and no join is needed.
    files = _archive_sources(read_table(spark, data_dir, "mat_files").select("path", "content")).withColumn(
        "recording", recording_name("path")
    )
    decoded = save_and_read(spark, mat.decode_files(files, keep=["channel", "recording"]), "archive-decoded")
    mat.rejects_of(decoded).write.mode("append").parquet(quarantine)
    samples = keep_greater_path(decoded, ["channel", "recording"])
    write_archive(samples, table, fmt)


ARCHIVE_SCHEMA = "seq bigint, value double, channel string, recording string"
ARCHIVE_LABELS = ["channel", "recording"]


def read_archive(
    spark: SparkSession, table: str, channel: str | None = None, recording: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """An archive table, or only its partitions of the given channel and recording (compared exactly)."""
    only = {c: v for c, v in (("channel", channel), ("recording", recording)) if v is not None}
    if fmt != "text":
        stored = read_by_label(spark, table, ARCHIVE_SCHEMA, ARCHIVE_LABELS, fmt, only)
        return stored.select("channel", "recording", "seq", "value")
    lines = read_by_label(spark, table, "value string, channel string, recording string", ARCHIVE_LABELS, fmt, only)
    fields = F.split("value", "\t")
    return lines.select("channel", "recording", F.get(fields, 0).cast("long").alias("seq"), F.get(fields, 1).cast("double").alias("value"))


def write_archive(rows: DataFrame, table: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append ``channel, recording, seq, value`` rows to an archive table, as text in lines of ``seq TAB value``."""
    content = ["seq", "value"]
    if fmt == "text":
        content = [F.concat_ws("\t", F.col("seq").cast("string"), reading_text("value")).alias("value")]
    write_by_label(rows.select(*content, *ARCHIVE_LABELS), table, ARCHIVE_LABELS, fmt, options=options)


def archive_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive built from every raw file: one partition per channel and recording."""
    root = new_folder(spark, "archive")
    build_archive(spark, data_dir, f"{root}/table", f"{root}/rejects")
    return read_archive(spark, f"{root}/table")


def archive_text_partition(
    spark: SparkSession, data_dir: str, channel: str | None = None, recording: str | None = None
) -> DataFrame:
    """The archive written as tab-separated text and read back, whole or for one channel and recording."""
    root = new_folder(spark, "text-archive")
    build_archive(spark, data_dir, f"{root}/table", f"{root}/rejects", fmt="text")
    return read_archive(spark, f"{root}/table", channel, recording, fmt="text")


def convert_partition_to_orc(
    spark: SparkSession, archive: str, target: str, channel: str, recording: str
) -> DataFrame:
    """Copy one archive partition into a Snappy ORC table; only that partition is read."""
    part = read_archive(spark, archive, channel, recording)
    write_archive(part, target, "orc", options={"compression": "snappy"})
    return read_archive(spark, target, channel, recording, fmt="orc")


def convert_to_orc(
    spark: SparkSession, data_dir: str, channel: str | None = None, recording: str | None = None
) -> DataFrame:
    """Build the archive, then copy one partition to ORC.

    Without a channel or recording, the first partition (by channel, then
    recording) that has the other one is copied.
    """
    root = new_folder(spark, "archive")
    build_archive(spark, data_dir, f"{root}/table", f"{root}/rejects")
    if channel is None or recording is None:
        stored = read_archive(spark, f"{root}/table", channel, recording)
        first = stored.select("channel", "recording").distinct().orderBy("channel", "recording").first()
        if first is None:
            return stored.limit(0)
        channel, recording = first
    return convert_partition_to_orc(spark, f"{root}/table", f"{root}/orc", channel, recording)


def append_readings(
    spark: SparkSession, decoded: DataFrame, table: str, channel: str, recording: str, fmt: str = "parquet"
) -> None:
    """Append one file's readings to the (channel, recording) partition; nothing is deduplicated.

    ``fmt`` is ``parquet``, ``orc`` or ``text`` (tab-separated).
    """
    rows = mat.samples_of(decoded).select(F.lit(channel).alias("channel"), F.lit(recording).alias("recording"), "seq", "value")
    write_archive(rows, table, fmt)


def first_decodable(spark: SparkSession, data_dir: str, probe: int = 16) -> str | None:
    """The smallest ``.mat`` path that decodes, probing ``probe`` paths at a time in path order."""
    paths = mat.mat_paths(listing(spark, data_dir).select("path"))
    after = None
    while True:
        window = paths if after is None else paths.where(F.col("path") > F.lit(after))
        batch = [r.path for r in window.orderBy("path").limit(probe).collect()]
        if not batch:
            return None
        chosen = spark.createDataFrame([(p,) for p in batch], "path string")
        summary = mat.summarize_files(with_content(spark, data_dir, chosen))
        ok = summary.where(F.col("reason").isNull()).agg(F.min("path")).first()[0]
        if ok is not None:
            return ok
        after = batch[-1]


def append_partition(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    channel: str = "appended",
    recording: str | None = None,
    times: int = 2,
    fmt: str = "parquet",
) -> DataFrame:
    """Append one file's readings ``times`` times to a (channel, recording) archive partition.

    By default the file is the first decodable ``.mat`` file in path order
    and the recording is its name. Appends never overwrite, so the partition
    ends up holding every reading ``times`` times.
    """
    path = first_decodable(spark, data_dir) if path is None else path
    if path is None:
        return spark.createDataFrame([], "channel string, recording string, seq bigint, value double")
    if recording is None:
        recording = spark.range(1).select(recording_name(F.lit(path))).first()[0]
    table = new_folder(spark, "archive-append")
    one = all_mat_files(spark, data_dir).where(F.col("path") == F.lit(path))
    decoded = save_and_read(spark, mat.decode_files(one), "append-decoded")
    for _ in range(times):
        append_readings(spark, decoded, table, channel, recording, fmt)
    if times < 1:
        return spark.createDataFrame([], "channel string, recording string, seq bigint, value double")
    return read_archive(spark, table, channel, recording, fmt)


def merge_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the decodable files of each directory into one numbered series.

    Files are taken in path order; a file's first position is the sample
    count of the files before it in its directory. Those offsets are running
    sums over the per-file count table (one row per file), computed without
    gathering a directory in one task, and joined back to the decoded chunks.
    The series go to an archive table, with the directory as channel.
    """
    files = all_mat_files(spark, data_dir).withColumn("dir", parent_dir("path"))
    decoded = save_and_read(spark, mat.decode_files(files, keep=["dir"]), "merge-decoded")
    merged = mat.samples_of(with_samples_before(decoded, ["dir"], "before")).select(
        F.col("dir").alias("channel"), base_name("dir").alias("recording"), (F.col("before") + F.col("seq")).alias("seq"), "value"
    )
    table = new_folder(spark, "merged-archive")
    write_archive(merged, table)
    return read_archive(spark, table).withColumnRenamed("channel", "dir")


def with_samples_before(decoded: DataFrame, group: list[str], name: str) -> DataFrame:
    """Decoded chunks with the number of samples in the earlier files, by path, of their group; dealt by path."""
    counts = mat.counts_of(decoded, [*group, "path"])
    before = sum_before_within(counts, group, ["path"], "n_samples", name=name).select("path", name)
    return deal_chunks(decoded, ["path"]).join(save_and_read(decoded.sparkSession, before, "file-offsets"), "path")


def numbered_records(decoded: DataFrame, group: list[str]) -> DataFrame:
    """Decoded, labelled files as keyed text records, numbered (``ord``) per group in path then position order."""
    return mat.samples_of(with_samples_before(decoded, group, "before")).select(
        *group,
        (F.col("before") + F.col("seq")).alias("ord"),
        pad_seq("seq").alias("key"),
        F.concat_ws(
            "\t",
            F.col("recording"),
            F.col("status"),
            F.concat(F.col("channel"), F.lit("_"), F.col("rate_hz").cast("string")),
            reading_text("value"),
        ).alias("value"),
    )


def publish_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample of every enabled entry's ``.mat`` files as a keyed text record.

    Records are numbered per entry in file-path then position order: a
    record's number is its position in the file plus the sample count of the
    entry's earlier files (running sums over the per-file counts), so the
    samples themselves are never sorted. Records go to a record folder (the
    file form of a topic).
    """
    decoded = decode_labelled(spark, data_dir, FILES, "publish-decoded")
    records = numbered_records(decoded, ["dir"]).withColumnRenamed("dir", "entry_dir")
    return save_and_read(spark, records, "published-records")


# ---------------------------------------------------------------------------
# Path-only results in DuckDB SQL over ``mat_files`` and ``channel_manifest``.

FILE_CATALOG_SQL = "SELECT path, length FROM mat_files WHERE suffix(path, '.mat')"

PATH_METADATA_SQL = r"""
SELECT path, regexp_replace(parts[len(parts)], '\.mat$', '') AS recording,
       CASE WHEN len(parts) - 3 >= CASE WHEN parts[1] = '' THEN 2 ELSE 1 END THEN parts[len(parts) - 3] END AS channel
FROM (SELECT path, regexp_split_to_array(path, '[/\\]') AS parts FROM mat_files) t
"""

_LABELLED = r"""
WITH e AS (SELECT DISTINCT dir, channel, status, rate_hz FROM channel_manifest WHERE enabled),
m AS (
  SELECT f.path, e.dir, e.channel, e.status, e.rate_hz,
         row_number() OVER (PARTITION BY f.path ORDER BY length(e.dir) DESC) AS rn
  FROM mat_files f JOIN e ON starts_with(f.path, e.dir || '/') OR starts_with(f.path, e.dir || '\')),
labelled AS (SELECT path, dir, channel, status, rate_hz FROM m WHERE rn = 1)
"""

LABEL_FILES_SQL = _LABELLED + "SELECT * FROM labelled"

UNMATCHED_FILES_SQL = _LABELLED + r"""
SELECT path, regexp_extract(path, '^(.*)[/\\]', 1) AS parent FROM mat_files
WHERE suffix(path, '.mat') AND path NOT IN (SELECT path FROM labelled)
"""

SAMPLE_FILES_SQL = _LABELLED + """
SELECT dir, path, rank FROM (
  SELECT dir, path, CAST(row_number() OVER (PARTITION BY dir ORDER BY md5('42:' || path), path) AS INTEGER) AS rank
  FROM labelled WHERE suffix(path, '.mat')) t
WHERE rank <= 100
"""
