"""Tests for reading deliveries and writing tables."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.plans.base import compute_run_fingerprint
from sojourn.queries.quality import custody_start_conflicts
from sojourn.queries.units import unit_report_labels
from sojourn.settings import Settings, parse_extraction_month
from sojourn.sources import key_index
from sojourn.sources.delimited import read_delimited, write_delimited
from sojourn.sources.extracts import Extracts
from sojourn.sources.keyed_table import KeyedTable, list_superseded_folders
from sojourn.sources.output import MANIFEST_FILE, OutputFolder, read_table, write_table
from sojourn.sources.schemas import SCHEMAS, SchemaError
from sojourn.sources.scratch import new_scratch_path
from tests.build import day, session_conf, table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.executed import sum_operator_metric

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings that exercise quoting, escaping and encoding edge cases.
    tokens = [
        '"',
        ";",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "é",
        "œ",
        "a",
        "NA",
        "'",
        ",",
    ]
    tokens += ["\0", "\x85", "\u2028", "\ufeff", "\U0001f600", "e\u0301"]
    rng = random.Random(9)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(900)]
    rows = [
        *zip(texts[0::3], texts[1::3], texts[2::3], strict=True),
        (None, None, None),
    ]
    source_df = table(spark, "a STRING, b STRING, c STRING", rows)
    write_delimited(source_df, str(tmp_path / "text"))
    result_df = read_delimited(spark, str(tmp_path / "text"), source_df.schema)
    assert_rows_equal(result_df, [[value or None for value in row] for row in rows])


def test_read_delimited_matches_columns_by_header(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_bytes(
        "\ufeffQSL;Note;Dt Ouverture\r\n10;x;2022-06-01\r\n;y;\r\n".encode()
    )
    result_df = read_delimited(
        spark, str(csv_path), StructType.fromDDL("dt_ouverture DATE, qsl INT")
    )
    assert_rows_equal(result_df, [(day("2022-06-01"), 10), (None, None)])
    with pytest.raises(SchemaError, match="column operation is missing"):
        read_delimited(spark, str(csv_path), StructType.fromDDL("operation STRING"))


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
@pytest.mark.parametrize("delivered_as", ["timestamp_ntz", "timestamp", "date"])
def test_extracts_conform_to_declared_schema(
    spark, tmp_path, case_sensitive, delivered_as
):
    start_col = F.lit("2020-03-01").cast(delivered_as).alias("DT_ECROU_INITIAL")
    source_df = spark.range(1).select(
        F.lit("0042").alias("NM_ECROU_INIT"), start_col, "id"
    )
    source_df.write.parquet(str(tmp_path / "custody_start.parquet"))
    with session_conf(spark, {"spark.sql.caseSensitive": case_sensitive}):
        extracts = Extracts(spark, str(tmp_path))
        extracts.check(["custody_start"])
        result_df = extracts["custody_start"]
        assert result_df.schema == SCHEMAS["custody_start"]
        starts_df = result_df.select("nm_ecrou_init", F.to_date("dt_ecrou_initial"))
        assert_rows_equal(starts_df, [("0042", day("2020-03-01"))])


@pytest.mark.parametrize("name", ["unit_followup", "lscpd_register", "movements"])
def test_csv_extract_matches_parquet_extract(spark, small_sample, tmp_path, name):
    parquet_df = Extracts(spark, small_sample)[name]
    write_delimited(parquet_df, str(tmp_path / f"{name}.csv"))
    csv_extracts = Extracts(spark, str(tmp_path))
    csv_extracts.check([name])
    assert_rows_equal(
        csv_extracts[name], collect_sorted_rows(parquet_df.replace("", None))
    )


def test_signature_changes_only_when_extract_is_rewritten(spark, tmp_path):
    def write_and_get_signature():
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(
            str(tmp_path / "cells.parquet")
        )
        return Extracts(spark, str(tmp_path)).signature("cells")

    first_signature = write_and_get_signature()
    assert Extracts(spark, str(tmp_path)).signature("cells") == first_signature
    assert write_and_get_signature() != first_signature


@pytest.mark.parametrize("part", ["a.csv", "b.csv", "late/c.csv"])
def test_same_size_edit_to_any_part_file_changes_fingerprint(spark, tmp_path, part):
    folder = tmp_path / "cells.csv"
    (folder / "late").mkdir(parents=True)
    for name in ("a.csv", "b.csv", "late/c.csv"):
        (folder / name).write_text("capa_ope\n1\n")
        os.utime(folder / name, (1e9, 1e9))
    old_fingerprint = compute_run_fingerprint(
        Extracts(spark, str(tmp_path)), Settings()
    )
    (folder / part).write_text("capa_ope\n2\n")
    assert (
        compute_run_fingerprint(Extracts(spark, str(tmp_path)), Settings())
        != old_fingerprint
    )


def test_csv_history_is_splittable_and_rejects_multiline_records(spark, tmp_path):
    csv_path = tmp_path / "custody_start.csv"
    row = "0042;2020-03-01T00:00:00\n"
    csv_path.write_text("nm_ecrou_init;dt_ecrou_initial\n" + row * 1000)
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        by_partition = Extracts(spark, str(tmp_path))["custody_start"].groupBy(
            F.spark_partition_id()
        )
        partition_sizes = [size for _, size in by_partition.count().collect()]
    assert len(partition_sizes) > 2 and sum(partition_sizes) == 1000

    csv_path.write_text(csv_path.read_text() + '"00\n43";2020-03-01T00:00:00\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Extracts(spark, str(tmp_path))["custody_start"].filter(
            "nm_ecrou_init = '0042'"
        ).count()


def test_schema_error_lists_all_validation_failures(spark, tmp_path):
    invalid_df = table(spark, "nm_ecrou_init BIGINT", [(42,)])
    invalid_df.write.parquet(str(tmp_path / "custody_start.parquet"))
    with pytest.raises(SchemaError) as exc_info:
        Extracts(spark, str(tmp_path)).check(["custody_start", "cells"])
    assert "nm_ecrou_init is bigint, expected string" in str(exc_info.value)
    assert "dt_ecrou_initial is missing" in str(exc_info.value)
    assert "cells: no such extract" in str(exc_info.value)
    with pytest.raises(SchemaError):
        custody_start_conflicts(spark, str(tmp_path))


def test_reads_only_latest_register_export(spark, tmp_path):
    folder = tmp_path / "lscpd_register"
    folder.mkdir()
    assert_rows_equal(Extracts(spark, str(tmp_path))["lscpd_register"], [])
    header = ";".join(SCHEMAS["lscpd_register"].names[1:])
    names = [
        "LSCPD_Détenus_2023-07.csv",
        "LSCPD_Détenus_2023-10.csv",
        "LSCPD_Essai_2023-11.csv",
    ]
    for n, name in enumerate(names):
        (folder / name).write_text(f"{header}\n{n};;;;;;;\n")
    register_df = Extracts(spark, str(tmp_path))["lscpd_register"]
    assert_rows_equal(
        register_df.select("nom_fichier", "nm_ecrou_init"), [(names[1], "1")]
    )


def test_resume_reuses_only_complete_tables_with_matching_fingerprint(spark, tmp_path):
    def publish(n_rows, **options):
        output = OutputFolder(spark, str(tmp_path), **options)
        return output.table("numbers", ["id"], lambda: spark.range(n_rows)).count()

    assert publish(1, stamp="a") == 1
    assert publish(2, stamp="a", resume=True) == 1
    assert publish(3, stamp="b", resume=True) == 3
    assert publish(4, stamp="b") == 4
    assert publish(5, stamp="c", keep=["numbers"]) == 4

    manifest_path = tmp_path / "numbers" / MANIFEST_FILE
    manifest_path.write_text(manifest_path.read_text()[:20])
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "numbers"))
    assert publish(6, stamp="b", resume=True, keep=["numbers"]) == 6


def test_resume_rebuilds_table_derived_from_stale_upstream(spark, tmp_path):
    def publish(n_rows, **options):
        output = OutputFolder(spark, str(tmp_path), **options)
        upstream_df = output.table("first", ["id"], lambda: spark.range(n_rows))
        return output.table("second", ["id"], lambda: upstream_df).count()

    publish(1, stamp="old")
    assert publish(2, stamp="new", keep=["first"]) == 1
    assert publish(2, stamp="new", resume=True) == 2


@pytest.mark.parametrize(
    "foreign", ["part-list.txt", "a=b.txt", ".hidden", "day=1/notes.txt"]
)
def test_does_not_overwrite_table_containing_unrelated_file(spark, tmp_path, foreign):
    write_table(spark.range(1), str(tmp_path))
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path))
    assert (tmp_path / foreign).exists()


def test_does_not_overwrite_non_table_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (write_table, write_delimited):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    schema_ddl = "key INT, value INT"
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(schema_ddl), max_layers=3
    )
    rng, expected = random.Random(10), {}
    for version in range(8):
        assert_rows_equal(keyed_table.read(), expected.items())
        deleted_key, *upserted_keys = rng.sample([None, 1, 2, 3, 4, 5], 4)
        upserts_df = table(spark, schema_ddl, [(key, version) for key in upserted_keys])
        keyed_table.merge(upserts_df, deletes=table(spark, "key INT", [(deleted_key,)]))
        assert_rows_equal(keyed_table.read(before=version), expected.items())
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(upserted_keys, version)
    assert_rows_equal(keyed_table.read(), expected.items())
    # Version 3 is the latest full snapshot; 4 and 5 were compacted into 6 without rewriting it.
    assert [
        int(path[-2:]) for path in list_superseded_folders(spark, str(tmp_path))
    ] == [0, 1, 2, 4, 5]


def test_point_lookup_scans_small_fraction_of_table(spark, tmp_path):
    df = spark.range(0, 400_000, numPartitions=2).selectExpr(
        "string(id div 4) AS file", "id"
    )
    keyed_table = KeyedTable(spark, str(tmp_path), ["file", "id"], df.schema)
    keyed_table.merge(df)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = keyed_table.rows_for(table(spark, "file STRING", [("7",)]))
        assert_rows_equal(matched_df, [("7", n) for n in range(28, 32)])
    assert (
        0
        < sum_operator_metric(matched_df, "Scan parquet", "numOutputRows")
        < 400_000 / 200
    )
    assert (
        keyed_table.rows_for(df.filter("id % 100 = 0").select("file")).count() == 16_000
    )


def test_lookup_skips_rows_for_many_keys_and_prunes_files_for_few_keys(spark, tmp_path):
    df = spark.range(6_000_000).selectExpr("string(id) AS file", "id")
    keyed_table = KeyedTable(spark, str(tmp_path), ["file"], df.schema)
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "128", ADVISORY_PARTITION_SIZE_KEY: "2m"},
    ):
        keyed_table.merge(df)
    keyed_table.merge(table(spark, "file STRING, id LONG", [("0", -1)]))

    def look_up_keys(step: int):
        with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
            matched_df = keyed_table.rows_for(
                spark.range(0, 6_000_000, step).selectExpr("string(id) AS file")
            )
            assert_rows_equal(
                matched_df, [(str(n), n or -1) for n in range(0, 6_000_000, step)]
            )
        return matched_df

    assert (
        sum_operator_metric(look_up_keys(3000), "Scan parquet", "numOutputRows")
        < 6_000_000 / 10
    )
    assert len(keyed_table.read().inputFiles()) > 30
    assert (
        sum_operator_metric(look_up_keys(2_000_000), "Scan parquet", "numFiles")
        <= 3 + 2
    )


def test_hot_key_spans_files_and_lookup_falls_back_above_key_limit(
    spark, tmp_path, monkeypatch
):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, NULL, string(id)) AS file", "id"
    )
    keyed_table = KeyedTable(spark, str(tmp_path), ["file", "id"], df.schema)
    with session_conf(spark, {ADVISORY_PARTITION_SIZE_KEY: "256k"}):
        keyed_table.merge(df)
    assert (
        keyed_table.read()
        .filter("file IS NULL")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 2
    )
    keys_df = table(spark, "file STRING", [(None,), ("1",), ("absent",)])
    assert keyed_table.rows_for(keys_df).count() == 200_001
    assert keyed_table.rows_for(keys_df.limit(0)).count() == 0
    monkeypatch.setattr(key_index, "MAX_SOUGHT_KEYS", 2)
    assert keyed_table.rows_for(keys_df).count() == 200_001


def test_keyed_table_merge_is_atomic_and_idempotent(spark, tmp_path):
    df = spark.range(4).withColumn("value", F.lit(1))
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], df.schema)
    keyed_table.merge(df, version=0)
    keyed_table.merge(df.withColumn("value", F.lit(2)), version=0)
    failing_expr = F.expr("IF(id < 3, 3, raise_error('stopped midway'))")
    with pytest.raises(Exception, match="stopped midway"):
        keyed_table.merge(df.withColumn("value", failing_expr))
    assert_rows_equal(keyed_table.read(), [(n, 1) for n in range(4)])
    keyed_table.merge(df.filter("id = 0").withColumn("value", F.lit(4)))
    assert_rows_equal(keyed_table.rows_for(spark.range(2)), [(0, 4), (1, 1)])
    with pytest.raises(ValueError, match="beyond version 0"):
        keyed_table.merge(df, version=0)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_report_labels_accept_yymm_extraction_month(spark, small_sample):
    for month_args, expected in [
        ((), "01 octobre 2023"),
        (("2402",), "01 février 2024"),
    ]:
        labels_df = unit_report_labels(spark, small_sample, *month_args)
        assert_rows_equal(labels_df.select("as_of_text").distinct(), [(expected,)])


@pytest.mark.parametrize("text", ["231", "2313", "2300", "23-10", "202310", ""])
def test_rejects_malformed_extraction_month(text):
    with pytest.raises(ValueError, match="YYMM"):
        parse_extraction_month(text)


def test_settings_are_read_from_json():
    settings = Settings.from_json(
        '{"extraction_date": "2024-02-01", "report_months": [1, 2]}'
    )
    assert settings == Settings(
        extraction_date=parse_extraction_month("2402"), report_months=(1, 2)
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"extraction": "2024-02-01"}',
        '{"report_year": "2023"}',
        '{"report_months": [3, 13]}',
        '{"hospital_facilities": [7100101]}',
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_json(text)
