"""Plan and storage checks: pushed filters, pruned partitions, codecs and folder layouts."""

from __future__ import annotations

import os

from quiver.plans import recording_jobs, table_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_path_jobs_read_no_file_content(spark, sf001):
    for job in (recording_jobs.file_catalog, recording_jobs.label_files, recording_jobs.sample_files):
        schemas = [part.split(">")[0] for part in _plan(job(spark, sf001)).split("ReadSchema: ")[1:]]
        assert schemas and all("content" not in s for s in schemas)


def test_orc_copy_reads_only_its_partition_and_uses_snappy(spark, sf001, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    recording_jobs.build_archive(spark, sf001, archive, os.path.join(scratch_dir, "rejects"))
    stored = recording_jobs.read_archive(spark, archive)
    first = stored.select("channel", "recording").distinct().orderBy("channel", "recording").first()
    target = os.path.join(scratch_dir, "orc")
    out = recording_jobs.convert_partition_to_orc(spark, archive, target, first.channel, first.recording)
    assert out.count() == stored.where((stored.channel == first.channel) & (stored.recording == first.recording)).count()
    files = [f for _, _, fs in os.walk(target) for f in fs if f.endswith(".orc")]
    assert files and all(".snappy." in f for f in files)
    assert "PartitionFilters: [isnotnull(channel" in _plan(out)


def test_absent_orc_partition_gives_no_rows(spark, sf001, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    recording_jobs.build_archive(spark, sf001, archive, os.path.join(scratch_dir, "rejects"))
    out = recording_jobs.convert_partition_to_orc(spark, archive, os.path.join(scratch_dir, "orc"), "nope", "none")
    assert out.count() == 0


def test_table_lifecycle_steps(spark, sf001):
    steps = {r.step: r.n_rows for r in table_jobs.table_lifecycle(spark, sf001).collect()}
    assert steps["created"] == 0 and steps["loaded"] > 0 and steps["truncated"] == 0 and "dropped" in steps
