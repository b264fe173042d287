"""Round trips: samples -> cells -> samples, samples -> records -> samples, samples -> MAT files -> samples."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quiver.functions.text import pad_seq, reading_text
from quiver.operators import cells as C
from quiver.operators import records as R
from quiver.operators.samples import samples_to_cells
from quiver.sources import mat
from quiver.sources.matfile import write_level5

SAMPLE_SCHEMA = "recording string, channel string, status string, rate_hz int, seq bigint, value double"

# Recording names like the ones seen in acquisitions: digits and '_' first,
# dots, dashes, Chinese text and a misspelt status; made up for the test.
NAMES = [
    "20190419141936_still_without_tool",
    "MT1_x_in_0.6_0.002_f_10000-13-31-03",
    "noamal_slightG_unload_9000rpm-16-05-17",
    "测试_normal_r1",
]

readings = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.sampled_from([1e-4, 1e7, -0.0, 0.0]),
)


def _same(a: float, b: float) -> bool:
    return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(readings, min_size=1, max_size=30), seq0=st.sampled_from([0, 9_999_990, 10_000_000]))
def test_samples_cells_samples(spark, values, seq0):
    rows = [(NAMES[i % 4], "M1_x_feed", "inner", 25600, seq0 + i, v) for i, v in enumerate(values)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    cells = samples_to_cells(samples).withColumn("version", F.lit(1).cast("long")).withColumn(
        "mutation_id", F.monotonically_increasing_id()
    )
    back = {(r.recording, r.seq): r.value for r in C.signal_cells_to_samples(C.current_cells(cells)).collect()}
    assert len(back) == len(rows)
    for rec, _, _, _, seq, v in rows:
        assert _same(back[(rec, seq)], v)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(readings, min_size=1, max_size=30))
def test_samples_records_samples(spark, values):
    rows = [(NAMES[i % 4], "M2_mic", "outer", 51200, i, v) for i, v in enumerate(values)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    recs = samples.select(
        pad_seq("seq").alias("key"),
        F.concat_ws(
            "\t", "recording", "status", F.concat("channel", F.lit("_"), F.col("rate_hz").cast("string")), reading_text("value")
        ).alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
    )
    back = {(r.recording, r.channel, r.rate_hz, r.seq): r.value for r in R.records_to_samples(recs).collect()}
    assert len(back) == len(rows)
    for rec, ch, _, rate, seq, v in rows:
        assert _same(back[(rec, ch, rate, seq)], v)


def test_samples_mat_files_samples(spark):
    import numpy as np

    series = {name: np.random.default_rng(i).normal(size=50 + 7 * i) for i, name in enumerate(NAMES)}
    series[NAMES[0]][3] = np.nan
    files = [(f"E:\\采集\\{name}.mat", write_level5([(f"v{i}", v)], compress=bool(i % 2)))
             for i, (name, v) in enumerate(series.items())]
    df = spark.createDataFrame(files, "path string, content binary")
    decoded = mat.samples_of(mat.decode_files(df)).collect()
    assert len(decoded) == sum(len(v) for v in series.values())
    for r in decoded:
        name = r.path.split("\\")[-1][: -len(".mat")]
        assert _same(r.value, float(series[name][r.seq]))
