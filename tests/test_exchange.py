"""Files with differing headers, damaged annotation files, exact quartiles and forecasts that feed each other.

The tests write all files themselves; their contents, damaged ones included, are made up.
"""

import datetime as dt
import json
import os

import numpy as np
import pytest

from sitepulse.operators import detection, forecast, frames
from sitepulse.plans import labels


def write(folder, contents):
    for name, text in contents.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    return folder


@pytest.mark.parametrize("parts", [2, 1000])
def test_quartiles_are_exact(spark, monkeypatch, parts):
    monkeypatch.setattr(frames, "RANGES", parts)
    rng = np.random.default_rng(1)
    columns = {
        "even": rng.normal(size=501), "ties": rng.integers(0, 3, 501).astype(float), "wide": 10.0 ** rng.integers(-9, 9, 501),
        "gaps": np.where(rng.random(501) < 0.5, np.nan, rng.normal(size=501)), "one": np.array([7.0] + [np.nan] * 500),
        "none": np.full(501, np.nan),
    }
    rows = spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
    found = {r.column: r for r in frames.describe_columns(rows).collect()}
    for name, values in columns.items():
        known, row = values[~np.isnan(values)], found[name]
        assert (row["count"], row.missing) == (len(known), 501 - len(known))
        if len(known):
            assert np.allclose([row.min, row.p25, row.p50, row.p75, row.max], np.quantile(known, [0, 0.25, 0.5, 0.75, 1]), rtol=1e-12)
    assert found["one"].std is None and found["none"].p50 is None is found["none"].mean


def test_forecasts_feed_later_ones(spark):
    rng = np.random.default_rng(2)
    values = {"a": (20 + 5 * np.sin(np.arange(90)) + rng.normal(size=90)).tolist(), "short": [1.0] * 30, "flat": [4.0] * 40}
    day = dt.date(2024, 1, 1)
    rows = [(place, day + dt.timedelta(days=n), v) for place, own in values.items() for n, v in enumerate(own)]
    table = spark.createDataFrame(rows, "location string, date date, value double")
    found = {(r.location, r.step): r for r in forecast.forecast_ahead(table).collect()}
    assert len(found) == 28 and all(abs(found["flat", n].forecast - 4) < 1e-12 for n in range(1, 15))

    def features(known):
        means = [sum(known[-size:]) / size for size in (7, 14, 30)]
        return [known[-1], known[-7], known[-14], known[-30], *means]

    known = values["a"]
    x = np.array([features(known[:n]) for n in range(30, 90)])
    z = np.column_stack([np.ones(60), (x - x.mean(0)) / x.std(0)])
    # The penalty as seven more rows that pull every coefficient but the intercept to 0.
    z0, y0 = np.vstack([z, np.eye(8)[1:]]), np.concatenate([known[30:], np.zeros(7)])
    weights = np.linalg.lstsq(z0, y0, rcond=None)[0]
    for step in range(1, 15):
        known = [*known, weights[0] + ((np.array(features(known)) - x.mean(0)) / x.std(0)) @ weights[1:]]
        row = found["a", step]
        assert abs(row.forecast - known[-1]) < 1e-9 and row.date == day + dt.timedelta(days=89 + step)
        assert abs(row.change_pct - 100 * (known[-1] / known[89] - 1)) < 1e-9


def test_training_sets_are_written_with_lists_and_report(spark, scratch):
    box = "1 2 3 4 5 6 7 8"
    rows = [("train", "a", 1, f"{box} Car 1"), ("train", "a", 2, f"{box} ship"), ("train", "b", 1, f"{box} truck"), ("val", "gone", 1, f"{box} car")]
    lines = spark.createDataFrame(rows, "split string, image_id string, line_no int, line string")
    labels.write_training_sets(lines, spark.createDataFrame([("a",), ("b",)], "image_id string"), f"{scratch}/sets")
    report = {tuple(r) for r in spark.read.parquet(f"{scratch}/sets/report").collect()}
    assert report == {
        ("retail", "train", 1, 1, 1), ("city", "train", 2, 2, 0), ("industrial", "train", 0, 0, 2),
        ("retail", "val", 0, 0, 1), ("city", "val", 0, 0, 1), ("industrial", "val", 0, 0, 1),
    }
    assert {(r.target, r.image_id, r.objects) for r in spark.read.parquet(f"{scratch}/sets/images").collect()} == {
        ("retail", "a", 1), ("city", "a", 1), ("city", "b", 1),
    }


def test_label_files_are_spread_over_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(labels, "LABEL_FILES_PER_TASK", 4)
    columns = "split string, tile string, line_no int, class_id int, xc double, yc double, w double, h double"
    rows = [("train", f"t{tile}", line, line, 0.5, 0.25, 1.0, 0.0) for tile in range(30) for line in (2, 1)]
    rows += [("train", "t0", 2, 2, 0.5, 0.25, 1.0, 0.0), (None, "t0", 1, None, 0.5, 0.25, 1.0, None)]
    labels.write_label_files(spark.createDataFrame(rows, columns), f"{scratch}/files")
    found = {folder[len(scratch) + 7:]: [n for n in names if n.endswith(".txt")] for folder, _, names in os.walk(f"{scratch}/files")}
    found = {folder: names for folder, names in found.items() if names}
    assert len(found) == 31 and all(len(names) == 1 for names in found.values())
    assert len({names[0].split("-")[1] for names in found.values()}) > 3
    first, second = "1 0.500000 0.250000 1.000000 0.000000\n", "2 0.500000 0.250000 1.000000 0.000000\n"

    def text(folder):
        with open(f"{scratch}/files/{folder}/{found[folder][0]}") as f:
            return f.read()

    assert text("split=train/tile=t0") == first + second + second and text("split=train/tile=t29") == first + second
    assert text("split=__HIVE_DEFAULT_PARTITION__/tile=t0") == "null 0.500000 0.250000 1.000000 null\n"
    labels.write_label_files(spark.createDataFrame([], columns), f"{scratch}/none")
    assert not [name for name in os.listdir(f"{scratch}/none") if name.startswith("split")]


def test_tiles_travel_as_fragments(spark):
    pixels = [("i", t, 0, 10 * t, 5, 5 + y, 10 * t + x, 100 * t + 10 * y + x) for t in range(3) for y in range(4) for x in range(6)]
    table = spark.createDataFrame(pixels, "image_id string, tile_row int, tile_col int, x0 int, y0 int, y int, x int, gray int")
    tiles = detection.packed_tiles(table.repartition(3)).collect()
    for tile in tiles:
        expected = 100 * tile.tile_row + 10 * np.arange(4)[:, None] + np.arange(6)
        assert len(tile.fragments) <= 3 and (detection.tile_array(tile.fragments, tile.x0, tile.y0) == expected).all()
    assert len(tiles) == 3
