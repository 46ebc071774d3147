"""The profile of files that arrive one after another against one of all values together."""

from __future__ import annotations

import random

import numpy as np
import pytest

from streakwise.plans import growing_profile
from streakwise.sources import versions


def test_profile_after_each_file(spark, tmp_path):
    # made-up files for the test: a column without values at first, one value, NaN, and more values than a sketch keeps
    rng, seen, store = random.Random(2), {"trip_distance": [], "tip_amount": []}, str(tmp_path / "store")
    for number, rows in enumerate([0, 1, 30, 20_000, 50]):
        lines = ["tip_amount,trip_distance"]
        for _ in range(rows):
            distance, tip = round(1e6 + rng.gauss(0, 3), 3), rng.choice(["", "NaN", "7.5"]) if number > 1 else ""
            lines.append(f"{tip},{distance}")
            seen["trip_distance"].append(distance)
            seen["tip_amount"] += [7.5] if tip == "7.5" else []
        file = tmp_path / f"{number}.csv"
        file.write_text("\n".join(lines) + "\n")
        for _ in range(2):  # the second time it is covered already
            growing_profile.add_file(spark, store, str(file))
        profiles = growing_profile.file_profiles(spark, store)
        assert profiles.count() == 5 * (number + 1)
        for row in profiles.where(f"file_name = '{number}.csv'").collect():
            values = np.sort(seen.get(row.column_name, []))
            n = len(values)
            assert row["count"] == n
            if not n:
                assert tuple(row)[3:] == (None,) * 7
                continue
            assert (row.min, row.max) == (values[0], values[-1])
            assert row.mean == pytest.approx(values.mean(), rel=1e-12)
            assert row.std is None if n == 1 else row.std == pytest.approx(values.std(ddof=1), rel=1e-6, abs=1e-9)
            for share in (25, 50, 75):
                value = row[f"p{share}"]
                low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
                goal = n * share / 100
                assert low <= high and max(low - goal, goal - high) <= max(1, 0.01 * n)


def test_old_versions_of_this_run_are_removed(spark, tmp_path):
    path = str(tmp_path / "table")
    versions.create_versions(spark, path, "a int")
    for number in (0, 1, 2, 2, 3):
        versions.write_version(spark.createDataFrame([(number,)], "a int"), path, number, kept=2)
    assert {r.version for r in spark.read.parquet(path).collect()} == {2, 3}
    assert versions.stored_version(spark, path, "a int").first().a == 3
    assert versions.stored_version(spark, path, "a int", before=3).first().a == 2
