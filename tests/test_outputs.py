"""Outputs are whole or absent: interrupted, repeated and replayed writes leave exactly one of each."""

import datetime as dt

import pytest

from cargobay.plans import files as plans

NOON = dt.datetime(2026, 3, 1, 12)


def _imports(spark, parts: dict[str, str], day: int = 0):
    rows = [(path, NOON + dt.timedelta(days=day), len(text), text.encode()) for path, text in parts.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_interrupted_load_shows_nothing_and_runs_again(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    first = _imports(spark, {"import_a.csv": "x,y\n1,2\n3,4\n", "import_b.csv": "x\n5\n"})

    def cut_off(*args):
        raise ConnectionError("made up: the session ended before the load was published")
    with monkeypatch.context() as patch:
        patch.setattr(plans, "rename_new", cut_off)
        with pytest.raises(ConnectionError):
            plans.load_csv_table(spark, first, table)
    with pytest.raises(plans.TableNotFound):
        plans.read_loaded_table(spark, table)
    for _ in range(3):
        found = plans.load_csv_table(spark, first, table)["table"]
    assert sorted((r.id, r.path) for r in found.collect()) == [(1, "import_a.csv"), (2, "import_a.csv"), (3, "import_b.csv")]
    more = first.unionByName(_imports(spark, {"import_a.csv": "x,y\n7,8\n", "import_0.csv": "z\n9\n"}, day=1))
    out = plans.load_csv_table(spark, more, table)
    assert {r.path: r.rows_inserted for r in out["rows_inserted"].collect()} == {"import_0.csv": 1, "import_a.csv": 1}
    assert sorted(r.id for r in plans.read_loaded_table(spark, table).collect()) == [1, 2, 3, 4, 5]
