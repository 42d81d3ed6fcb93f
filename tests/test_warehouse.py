"""Tests that upsert results are unaffected by batching, order, duplicates or interrupted writes."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from coverline.operators.spec import TableSpec
from coverline.session import run_concurrently
from coverline.sources.warehouse import (
    ROWS_PER_FILE,
    ReplayableRows,
    Warehouse,
    WriteConflictError,
)
from tests.building import NAN, make_df
from tests.comparing import collect_sorted_rows

TABLE_SPEC = TableSpec(
    "things",
    {"id": "bigint", "newest": "string", "present": "double", "oldest": "int"},
    key=("id",),
    keep_present=("present",),
    keep_first=("oldest",),
)
SCHEMA_WITH_SEQ = f"{TABLE_SPEC.ddl}, seq array<bigint>"


def apply_updates_sequentially(existing_rows, updates):
    rows_by_key = {}
    for key, newest, present, oldest, *_ in [
        *existing_rows,
        *sorted(updates, key=lambda row: row[4]),
    ]:
        _, _, previous_value, first_value = rows_by_key.get(
            key, (key, None, None, oldest)
        )
        rows_by_key[key] = (
            key,
            newest,
            previous_value if present in (None, NAN) else present,
            first_value,
        )
    return sorted(rows_by_key.values())


@pytest.mark.parametrize("file_rows", [250, ROWS_PER_FILE])
def test_out_of_order_and_duplicate_upserts_match_sequential_updates(
    spark, tmp_path, file_rows
):
    rng = random.Random(file_rows)
    existing_rows = [(key, "stored", rng.choice([1.0, NAN]), -1) for key in range(2000)]
    updates = [
        (
            rng.randrange(1990, 2010),
            str(n),
            rng.choice([None, NAN, n / 2]),
            n,
            [-(n // 3), n],
        )
        for n in range(100)
    ]
    make_df(spark, TABLE_SPEC.ddl, existing_rows).write.parquet(
        str(tmp_path / "things.parquet")
    )
    warehouse = Warehouse(spark, str(tmp_path), file_rows=file_rows)

    shuffled_updates = rng.sample(updates, 100) + rng.sample(updates, 40)
    for start in range(0, len(shuffled_updates), 20):
        warehouse.upsert(
            TABLE_SPEC,
            make_df(spark, SCHEMA_WITH_SEQ, shuffled_updates[start : start + 20]),
        )

    expected = apply_updates_sequentially(existing_rows, updates)
    assert collect_sorted_rows(warehouse.read(TABLE_SPEC)) == expected
    keys_df = make_df(spark, "id long", [(5,), (1995,), (1995,), (-1,)])
    assert collect_sorted_rows(
        warehouse.lookup(TABLE_SPEC, keys_df), *TABLE_SPEC.columns
    ) == [expected[5], expected[1995]]
    warehouse.compact(TABLE_SPEC)
    assert (
        collect_sorted_rows(warehouse.published(TABLE_SPEC.name), *TABLE_SPEC.columns)
        == expected
    )


@pytest.mark.parametrize(
    ("keys", "repeats"), [([3, 5], []), ([], []), ([3, 20], [(8, "twice", 1.0, 7)])]
)
def test_replayable_rows_upsert_matches_dataframe_upsert(
    spark, tmp_path, keys, repeats
):
    existing_rows = [(key, "stored", NAN, None) for key in (None, *range(10))] + repeats
    make_df(spark, TABLE_SPEC.ddl, existing_rows).write.parquet(
        str(tmp_path / "things.parquet")
    )
    baseline, replayable = (
        Warehouse(spark, str(tmp_path / root), str(tmp_path)) for root in "ab"
    )
    for batch_id, batch_keys in enumerate([keys, [0, 3]]):
        batch_df = make_df(
            spark,
            SCHEMA_WITH_SEQ,
            [(key, "new", 2.0, batch_id, [batch_id]) for key in batch_keys],
        )
        baseline.upsert(TABLE_SPEC, batch_df)
        replayable.upsert(TABLE_SPEC, ReplayableRows(batch_df))
        assert collect_sorted_rows(
            replayable.published(TABLE_SPEC.name)
        ) == collect_sorted_rows(baseline.published(TABLE_SPEC.name))


def get_input_file_names(df):
    return {Path(path).name for path in df.inputFiles()}


def test_upsert_of_existing_and_new_keys_rewrites_only_affected_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), file_rows=250)
    warehouse.upsert(
        TABLE_SPEC,
        make_df(spark, TABLE_SPEC.ddl, [(n, str(n), n / 7, n) for n in range(5000)]),
    )
    files_before = get_input_file_names(warehouse.read(TABLE_SPEC))
    batch_df = make_df(
        spark, TABLE_SPEC.ddl, [(1, "again", None, 0), (9000, "new", None, 0)]
    )
    assert (
        len(files_before),
        len(get_input_file_names(warehouse.lookup(TABLE_SPEC, batch_df.select("id")))),
    ) == (20, 2)

    warehouse.upsert(TABLE_SPEC, batch_df)
    warehouse.upsert(TABLE_SPEC, batch_df.limit(0))
    assert len(files_before & get_input_file_names(warehouse.read(TABLE_SPEC))) == 18
    assert len(list(warehouse.superseded())) == 2
    assert (
        len(get_input_file_names(warehouse.lookup(TABLE_SPEC, spark.range(2600, 2601))))
        == 1
    )
    assert collect_sorted_rows(
        warehouse.read(TABLE_SPEC).filter("id IN (1, 9000)")
    ) == [
        (1, "again", 1 / 7, 1),
        (9000, "new", None, 0),
    ]


def test_composite_key_prefix_can_span_multiple_files(spark, tmp_path):
    spec = TableSpec(
        "cells", {"line": "string", "place": "int", "turn": "int"}, ("line", "place")
    )
    warehouse, rng, expected = (
        Warehouse(spark, str(tmp_path), file_rows=4),
        random.Random(1),
        {},
    )
    for batch_id in range(8):
        num_samples = 30 // (1 + 3 * batch_id) + 1
        keys = {(rng.choice("aaZbéc😀"), rng.randrange(9)) for _ in range(num_samples)}
        warehouse.upsert(
            spec, make_df(spark, spec.ddl, [(*key, batch_id) for key in keys])
        )
        expected |= dict.fromkeys(keys, batch_id)
    assert collect_sorted_rows(warehouse.read(spec)) == sorted(
        (*key, batch_id) for key, batch_id in expected.items()
    )


def test_concurrent_upserts_all_commit(spark, tmp_path):
    def upsert_key(key):
        Warehouse(spark, str(tmp_path)).upsert(
            TABLE_SPEC, make_df(spark, TABLE_SPEC.ddl, [(key, "", None, 0)])
        )

    run_concurrently(spark, *(partial(upsert_key, key) for key in range(4)))
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read(TABLE_SPEC), "id"
    ) == [(0,), (1,), (2,), (3,)]


def test_compaction_raises_on_write_conflict_without_data_loss(
    spark, tmp_path, monkeypatch
):
    warehouse, concurrent_writer = (
        Warehouse(spark, str(tmp_path), file_rows=1) for _ in range(2)
    )
    warehouse.upsert(
        TABLE_SPEC, make_df(spark, TABLE_SPEC.ddl, [(1, "", None, 0), (2, "", None, 0)])
    )
    original_claim = warehouse._claim

    def claim_after_concurrent_write(*args):
        concurrent_writer.upsert(
            TABLE_SPEC, make_df(spark, TABLE_SPEC.ddl, [(3, "", None, 0)])
        )
        return original_claim(*args)

    monkeypatch.setattr(warehouse, "_claim", claim_after_concurrent_write)
    with pytest.raises(WriteConflictError):
        warehouse.compact(TABLE_SPEC)
    assert collect_sorted_rows(warehouse.read(TABLE_SPEC), "id") == [(1,), (2,), (3,)]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.upsert(TABLE_SPEC, make_df(spark, TABLE_SPEC.ddl, [(1, "kept", 1.0, 1)]))
    uncommitted_df = make_df(spark, SCHEMA_WITH_SEQ, [(1, "lost", 2.0, 2, [99])])
    uncommitted_df.write.parquet(str(tmp_path / "things" / "written-but-never-claimed"))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.upsert(
            TABLE_SPEC,
            uncommitted_df.withColumn(
                "newest", F.raise_error("stopped").cast("string")
            ),
        )
    assert collect_sorted_rows(warehouse.read(TABLE_SPEC)) == [(1, "kept", 1.0, 1)]

    warehouse.upsert(TABLE_SPEC, make_df(spark, TABLE_SPEC.ddl, [(2, "next", None, 2)]))
    assert collect_sorted_rows(warehouse.read(TABLE_SPEC), "newest") == [
        ("kept",),
        ("next",),
    ]


def test_publish_replaces_table_without_affecting_existing_readers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    previous_version_df = warehouse.publish("report", spark.range(3))
    warehouse.publish("report", spark.range(1))
    assert (previous_version_df.count(), warehouse.published("report").count()) == (
        3,
        1,
    )


def test_reading_missing_table_raises_unless_missing_ok(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read(TABLE_SPEC, missing_ok=True).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.read(TABLE_SPEC)
