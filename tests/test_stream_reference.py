"""The frozen reference of the drift stream."""

from __future__ import annotations

from offerflow.streaming.drift import frozen_reference


def test_reference_is_made_from_one_saved_count(spark, tmp_path):
    rows = [("reference" if i < 8 else "current", [float(i)] * 11) for i in range(12)]
    windowed = spark.createDataFrame(rows, "window string, features array<double>")
    saved = []

    def save(name, df):
        path = f"{tmp_path}/{name}"
        df.write.parquet(path)
        saved.append(name)
        return spark.read.parquet(path)

    edges, shares = frozen_reference(windowed, 2, save)
    assert len(saved) == 1
    assert all("reference_counts" in f for df in (edges, shares) for f in df.inputFiles())
    assert {tuple(r.edges) for r in edges.collect()} == {(3.5,)}
    assert {(r.bin, r.r) for r in shares.collect()} == {(0, 0.5), (1, 0.5)}
