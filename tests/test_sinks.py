import pytest
from pyspark.sql import functions as F

from crewgauge import WriteRefused
from crewgauge.operators.lineage import BROADCAST_LIMIT_SETTING, materialize
from crewgauge.plans.history import apply_changes, init_history_table
from crewgauge.sinks import loads, merge, partitions, tables
from crewgauge.sinks.loads import append_once
from crewgauge.sinks.merge import merge_into, replace_groups
from crewgauge.sinks.tables import TableLayout, write_table
from tests.builders import (
    InjectedFailure,
    day,
    fail,
    frame,
    get_physical_plan,
    settings,
    collect_sorted_rows,
)

KEYED_SCHEMA = "part string, key int, value string"
PARTITIONED_LAYOUT = TableLayout(partition_by=["part"])


@pytest.fixture
def table(workspace):
    # Spark redacts table properties that contain "url", as this name does.
    return workspace.table("hourly")


def test_overwrite_replaces_rows_schema_and_partitions(spark, table):
    assert (
        write_table(
            frame(spark, KEYED_SCHEMA, ("old", 1, "x")),
            table,
            layout=PARTITIONED_LAYOUT,
        )
        == 1
    )
    assert (
        write_table(
            frame(spark, "n int, part string", (5, "new"), (6, "new")),
            table,
            layout=PARTITIONED_LAYOUT,
        )
        == 2
    )
    assert collect_sorted_rows(spark.table(table)) == [(5, "new"), (6, "new")]


def test_repeated_overwrites_preserve_special_partition_values(spark, table):
    for run in range(3):
        rows = [
            (part, run, "x") for part in (None, "R&D / 50%: É ", "plain", "two words")
        ]
        write_table(frame(spark, KEYED_SCHEMA, *rows), table, layout=PARTITIONED_LAYOUT)
        assert collect_sorted_rows(spark.table(table), "part", "key", "value") == rows
        merge_into(
            frame(spark, KEYED_SCHEMA, ("plain", 9, "y")), table, ["part", "key"]
        )


def list_tables_with_prefix(spark, table):
    schema, _, name = table.partition(".")
    return [entry.name for entry in spark.catalog.listTables(schema, f"{name}*")]


@pytest.mark.parametrize("layout", [TableLayout(), PARTITIONED_LAYOUT])
@pytest.mark.parametrize("columns", [("part", "key", "value"), ("part", "value", "id")])
def test_failed_overwrite_preserves_table_and_can_be_retried(
    spark, table, layout, columns
):
    write_table(frame(spark, KEYED_SCHEMA, ("old one", 1, "x")), table, layout=layout)
    new_df = spark.range(8, numPartitions=4).selectExpr(
        "'new' AS part", "int(id) AS key", "'y' AS value", "id"
    )
    with pytest.raises(Exception, match="made to fail"):
        write_table(
            new_df.filter(
                F.assert_true(F.col("id") < 7, "made to fail").isNull()
            ).select(*columns),
            table,
            layout=layout,
        )
    assert collect_sorted_rows(spark.table(table), "part", "key", "value") == [
        ("old one", 1, "x")
    ]

    assert write_table(new_df.select(*columns), table, layout=layout) == 8
    assert collect_sorted_rows(spark.table(table), *columns) == collect_sorted_rows(
        new_df, *columns
    )
    assert list_tables_with_prefix(spark, table) == ["hourly"]


def test_table_is_recovered_after_overwrite_fails_between_renames(
    spark, table, monkeypatch
):
    write_table(spark.range(3), table)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        original_rename = tables._rename
        patch.setattr(
            tables,
            "_rename",
            lambda *args: original_rename(*args) if args[-1] else fail(),
        )
        write_table(spark.range(9), table)
    write_table(spark.range(1), table, "append")
    assert (spark.table(table).count(), list_tables_with_prefix(spark, table)) == (
        4,
        ["hourly"],
    )


def test_table_with_quoted_name_can_be_overwritten_from_itself(spark, workspace):
    table = f"spark_catalog.`{workspace.schema}`.`Order`"
    write_table(spark.range(3), table)
    assert (
        write_table(spark.table(table).filter("id > 0"), table)
        == spark.table(table).count()
        == 2
    )


def test_partition_filter_prunes_other_partitions(spark, table):
    write_table(
        frame(spark, KEYED_SCHEMA, ("R&D / 50%: É ", 1, "x"), ("other", 2, "y")),
        table,
        layout=PARTITIONED_LAYOUT,
    )
    partition_df = spark.table(table).filter(F.col("part") == "R&D / 50%: É ")
    assert collect_sorted_rows(partition_df, "key") == [(1,)]
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(partition_df)


def test_table_format_is_configurable(spark, table):
    write_table(spark.range(3), table, layout=TableLayout("orc"))
    assert all(path.endswith(".orc") for path in spark.table(table).inputFiles())


def test_append_once_is_idempotent_after_intervening_loads(spark, table):
    for load_id in ("hourly", "it's tuesday", "hourly"):
        assert append_once(spark.range(3), table, load_id) == 3
    assert spark.table(table).count() == 6


@pytest.mark.parametrize("crashes_in", ["save_counted", "_close"])
@pytest.mark.parametrize("between", [[], ["other"]])
def test_interrupted_load_is_appended_exactly_once_on_retry(
    spark, table, monkeypatch, crashes_in, between
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(loads, crashes_in, fail)
        append_once(spark.range(3), table, "nightly")
    with pytest.raises(WriteRefused, match="interrupted"):
        write_table(spark.range(3), table, "append")
    for load_id in [*between, "nightly"]:
        append_once(spark.range(3), table, load_id)
    assert spark.table(table).count() == 3 * (1 + len(between))


def test_table_properties_retain_only_latest_load_ids(spark, table, monkeypatch):
    monkeypatch.setattr(loads, "REMEMBERED_LOADS", 2)
    for load_id in "abcbc":
        append_once(spark.range(1), table, load_id)
    assert spark.table(table).count() == 3
    assert sum(".loaded." in key for key in tables.table_properties(spark, table)) == 2


def test_reused_load_id_with_different_row_count_is_rejected(spark, table):
    append_once(spark.range(3), table, "nightly")
    with pytest.raises(WriteRefused, match="holds 3 rows"):
        append_once(spark.range(4), table, "nightly")


@pytest.mark.parametrize("layout", [TableLayout(), PARTITIONED_LAYOUT])
def test_merge_replaces_all_matching_rows_and_is_idempotent(spark, table, layout):
    existing_rows = [
        ("a", 1, "old"),
        ("b", 1, "rival"),
        ("a", 2, "kept"),
        ("a", 2, "kept"),
        ("a", None, "keyless"),
    ]
    write_table(frame(spark, KEYED_SCHEMA, *existing_rows), table, layout=layout)
    for _ in range(2):
        assert (
            merge_into(
                frame(spark, KEYED_SCHEMA, ("c", 1, None), ("c", 3, "new")),
                table,
                ["key"],
            )
            == 2
        )
        merged_rows = collect_sorted_rows(spark.table(table), "part", "key", "value")
        assert merged_rows == [
            existing_rows[4],
            *existing_rows[2:4],
            ("c", 1, None),
            ("c", 3, "new"),
        ]
    assert [
        entry.name
        for entry in spark.catalog.listTables(table.partition(".")[0], "hourly*")
    ] == ["hourly"]


@pytest.mark.parametrize(
    ("keys", "incoming"), [([], [1]), (["key"], [1, 1]), (["key"], [None])]
)
def test_merge_rejects_missing_duplicate_or_null_keys(spark, table, keys, incoming):
    write_table(frame(spark, "key int", (9,)), table)
    with pytest.raises(WriteRefused):
        merge_into(frame(spark, "key int", *zip(incoming)), table, keys)
    assert collect_sorted_rows(spark.table(table)) == [(9,)]


@pytest.fixture
def half_merged(spark, table, monkeypatch):
    """Return a table that held key 1 and was left empty when a merge of key 2 failed during publishing."""

    def truncate_and_fail(*_):
        spark.sql(f"TRUNCATE TABLE {table}")
        fail()

    write_table(frame(spark, "key int", (1,)), table)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(merge, "_publish", truncate_and_fail)
        merge_into(frame(spark, "key int", (2,)), table, ["key"])
    return table


def test_next_merge_recovers_rows_from_interrupted_merge(spark, half_merged):
    with pytest.raises(WriteRefused, match="interrupted"):
        write_table(frame(spark, "key int", (4,)), half_merged, "append")
    merge_into(frame(spark, "key int", (3,)), half_merged, ["key"])
    write_table(frame(spark, "key int", (4,)), half_merged, "append")
    assert collect_sorted_rows(spark.table(half_merged)) == [(1,), (2,), (3,), (4,)]


def test_interrupted_merge_is_not_replayed_after_overwrite(spark, half_merged):
    write_table(frame(spark, "key int", (7,)), half_merged)
    merge_into(frame(spark, "key int", (8,)), half_merged, ["key"])
    assert collect_sorted_rows(spark.table(half_merged)) == [(7,), (8,)]


def test_merge_writes_files_once_and_resumes_interrupted_move(
    spark, table, monkeypatch
):
    special_value = "it's 50% / a=b: É\\"
    write_table(
        frame(
            spark,
            KEYED_SCHEMA,
            (special_value, 1, "old"),
            (None, 2, "kept"),
            ("other", 3, "kept"),
        ),
        table,
        layout=PARTITIONED_LAYOUT,
    )
    staged_files = []
    original_move_files = partitions.move_files

    def move_and_fail(spark, staging, table):
        staged_files.extend(
            path.rpartition("/")[2] for path in spark.table(staging).inputFiles()
        )
        fail(original_move_files(spark, staging, table))

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(partitions, "move_files", move_and_fail)
        merge_into(
            frame(spark, KEYED_SCHEMA, (special_value, 1, "new"), ("", 4, "new")),
            table,
            ["part", "key"],
        )
    merged_df = merge.recover_and_read(spark, table)
    assert collect_sorted_rows(merged_df) == [
        (1, "new", special_value),
        (2, "kept", None),
        (3, "kept", "other"),
        (4, "new", None),
    ]
    assert len(staged_files) == 2 and set(staged_files) < {
        path.rpartition("/")[2] for path in merged_df.inputFiles()
    }


@pytest.mark.parametrize("external", [False, True])
def test_merge_and_replace_groups_preserve_other_partitions(
    spark, workspace, table, external
):
    existing_df = frame(
        spark, KEYED_SCHEMA, ("a", 1, "old"), ("b", 2, "gone"), ("c", 3, "kept")
    )
    existing_df.write.partitionBy("part").saveAsTable(
        table, **({"path": workspace.path("elsewhere")} if external else {})
    )
    merge_into(frame(spark, KEYED_SCHEMA, ("a", 1, "new")), table, ["part", "key"])
    replace_groups(
        frame(spark, KEYED_SCHEMA),
        table,
        materialize(frame(spark, "part string, key int", ("b", 2))),
    )
    assert collect_sorted_rows(spark.table(table), "part", "value") == [
        ("a", "new"),
        ("c", "kept"),
    ]


def test_history_rewrites_only_affected_months_and_ignores_stale_changes(spark, table):
    january, february, mistyped_date = map(
        day, ["2026-01-31", "2026-02-28", "0026-03-31"]
    )
    schema = "employee_id int, snapshot_date date, note string"
    snapshots = [
        (1, january, "a"),
        (1, february, "b"),
        (2, february, "c"),
        (3, None, "d"),
    ]
    init_history_table(frame(spark, schema, *snapshots), table)
    files_before = set(spark.table(table).inputFiles())

    late_changes = [
        (1, february, "stale", 7),
        (1, mistyped_date, "e", 5),
        (None, january, "f", 6),
    ]
    for batch in ([(1, february, "newer", 8)], late_changes):
        apply_changes(frame(spark, f"{schema}, change_id bigint", *batch), table)

    assert [note for (note,) in collect_sorted_rows(spark.table(table), "note")] == [
        "a",
        "c",
        "d",
        "e",
        "newer",
    ]
    assert files_before - set(spark.table(table).inputFiles()) == {
        path for path in files_before if "2026-02" in path
    }


def test_large_merge_does_not_broadcast_updated_keys(spark, table, monkeypatch):
    plans = []

    def capture_plans(func):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return func(df, *args)

        return wrapper

    write_table(spark.range(1000).selectExpr("id", "5 AS version"), table)
    monkeypatch.setattr(merge, "materialize", capture_plans(materialize))
    monkeypatch.setattr(merge, "refill_table", capture_plans(tables.refill_table))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        merge_into(
            spark.range(500, 1500).selectExpr("id", "int(id % 10) AS version"),
            table,
            ["id"],
            ["version"],
        )

    expected_rows = [
        (key, 5 if key < 500 else max(5, key % 10) if key < 1000 else key % 10)
        for key in range(1500)
    ]
    assert collect_sorted_rows(spark.table(table)) == expected_rows
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
