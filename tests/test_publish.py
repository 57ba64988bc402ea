"""Published results: what readers see while runs finish, fail and follow each other."""

from __future__ import annotations

import pytest

from revisit.sources.publish import Publication


def write(place, *numbers):
    with place.replace() as run:
        for table in ("one", "two"):
            place.spark.createDataFrame([(n,) for n in numbers], "n long").write.parquet(f"{run}/{table}")


def read(place, table="one"):
    return sorted(r.n for r in place.read(table).collect())


def test_the_newest_finished_run_is_current(spark, tmp_path):
    place = Publication(spark, str(tmp_path / "job"))
    with pytest.raises(LookupError):
        place.read("one")
    write(place, 1)
    held = place.read("one")
    write(Publication(spark, place.folder), 2, 3)
    assert read(place) == read(place, "two") == [2, 3]
    assert [r.n for r in held.collect()] == [1]


def test_a_failed_run_changes_nothing(spark, tmp_path):
    place = Publication(spark, str(tmp_path / "job"))
    write(place, 1)
    with pytest.raises(RuntimeError, match="stopped"), place.replace() as run:
        spark.range(5).write.parquet(f"{run}/one")
        assert read(place) == [1]
        raise RuntimeError("stopped")
    assert read(place) == [1] and len(list((tmp_path / "job").iterdir())) == 1


def test_only_own_replaced_runs_are_removed(spark, tmp_path):
    first, second = (Publication(spark, str(tmp_path / "job")) for _ in range(2))
    write(first, 1)
    for n in (2, 3, 4):
        write(second, n)
    second.drop_replaced()
    assert len(second.finished()) == 2 and read(first) == [4]
