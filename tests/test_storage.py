"""Tests for atomic folder publishing and replacement, file systems and the CSV dialect."""

import csv
import itertools
from types import SimpleNamespace

import pytest

from doorstep.plans.follow_up import report_workbooks
from doorstep.sources import storage
from doorstep.sources.storage import LOSSLESS_CSV_READ, LOSSLESS_CSV_WRITE
from tests.comparing import assert_rows_equal


def test_run_is_published_only_on_success(spark, tmp_path):
    folder = f"{tmp_path}/result [1] 100%"
    assert storage.get_last_published_run(spark, folder) is None
    for number in range(11):
        with storage.publishing(spark, folder, number=number) as run_dir:
            assert (storage.get_last_published_run(spark, folder) or {}).get(
                "path"
            ) != run_dir
    with pytest.raises(RuntimeError), storage.publishing(spark, folder, number=-1):
        raise RuntimeError("simulated crash")
    (tmp_path / "result [1] 100%/_commits/.draft-of-a-stopped-run").write_text(
        '{"run": "ha'
    )
    assert (
        storage.get_last_published_run(spark, folder).items()
        >= {"path": run_dir, "number": 10}.items()
    )


def test_commit_is_never_overwritten(spark, tmp_path):
    log = storage.CommitLog(spark, str(tmp_path))
    log.write(1, {"by": "the first run é"})
    with pytest.raises(OSError, match="another run"):
        log.write(1, {"by": "the second"})
    assert log.read(log.last_number()) == {"by": "the first run é"}


def test_fingerprint_changes_with_files_and_settings(spark, tmp_path):
    def get_fingerprint(setting="a"):
        return storage.source_fingerprint(spark, [str(tmp_path)], setting)

    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1/part").write_text("one")
    baseline = get_fingerprint()
    assert get_fingerprint() == baseline != get_fingerprint("b")
    (tmp_path / "day=1/part").write_text("three")
    assert get_fingerprint() != baseline


def test_folder_is_replaced_only_on_success(spark, tmp_path):
    folder = f"{tmp_path}/result"
    for row_count in 1, 2:
        with storage.replacing(spark, folder) as staging_dir:
            spark.range(row_count).write.parquet(staging_dir)
    with pytest.raises(RuntimeError), storage.replacing(spark, folder) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise RuntimeError("simulated crash")
    assert spark.read.parquet(folder).count() == 2
    assert len(list(tmp_path.glob(".superseded-result-*/_SUCCESS"))) == 1


def test_list_files_supports_hadoop_only_file_systems(spark, tmp_path):
    names = ["empty.xlsx", "_hidden", "two\nlines", "é 100%"]
    for name in names:
        (tmp_path / name).touch()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./drop", tmp_path.as_uri())
    assert_rows_equal(storage.list_files(spark, "viewfs://remote/drop"), zip(names))


def test_hadoop_schemes_are_translated_for_arrow(spark, monkeypatch):
    monkeypatch.setattr(
        storage, "FileSystem", SimpleNamespace(from_uri=lambda uri: None)
    )
    assert storage.arrow_uri(spark, "s3a://made-up/a b") == "s3://made-up/a%20b"


def test_unsupported_output_scheme_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="can't write files to tape://"):
        report_workbooks(spark, f"{tmp_path}/no tables here", "tape://made-up/reports")


def test_csv_round_trips_special_characters_in_spark_and_python(spark, tmp_path):
    tokens = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é", "\ufeff", "0"]
    texts = [
        None,
        "null",
        *sorted({"".join(combo) for combo in itertools.product(tokens, repeat=3)}),
    ]
    rows = list(zip(texts, range(len(texts)), reversed(texts)))
    source_df = spark.createDataFrame(rows, "first string, number int, last string")
    source_df.write.options(**LOSSLESS_CSV_WRITE).csv(str(tmp_path / "csv"))

    reader = spark.read.schema(source_df.schema).options(**LOSSLESS_CSV_READ)
    assert_rows_equal(reader.csv(str(tmp_path / "csv")), rows)
    actual = {}
    for part_path in (tmp_path / "csv").glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            actual |= {
                int(row["number"]): (row["first"], row["last"])
                for row in csv.DictReader(csv_file)
            }
    assert actual == {number: (first or "", last or "") for first, number, last in rows}
