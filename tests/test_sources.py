"""Test table I/O, CSV deliveries, JSON documents and the shared scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    append_rows,
    assert_same_rows,
    patient,
    collect_rows,
)
from wardlens.errors import MissingInputError, SchemaError, WardlensError
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.schemas import PATIENTS
from wardlens.sources.scratch import materialize, releases_scratch, shared_folder
from wardlens.sources.tables import read_table
from wardlens.sources.text_files import read_delivered_csv, write_csv
from wardlens.sources.workspace import Workspace

HEADER = ",".join(PATIENTS.columns)


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "#",
        "NULL",
        "\N{SNOWMAN}",
    ]

    def generate_cell() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    rows = [
        {column: generate_cell() for column in PATIENTS.columns} for _ in range(500)
    ]
    rows += [dict.fromkeys(PATIENTS.columns, text) for text in (None, "", "x" * 5_000)]
    rows += [{column: column for column in PATIENTS.columns}]
    raw_df = read_table(spark, append_rows(tmp_path, raw_patients=rows), "raw_patients")
    write_csv(raw_df.repartition(3), str(tmp_path / "patients.csv"))
    actual = collect_rows(read_delivered_csv(spark, str(tmp_path), PATIENTS))
    assert_same_rows(actual, [row | {"malformed_row": None} for row in rows])


def test_reads_spreadsheet_export_with_byte_order_mark(spark, tmp_path):
    text = f'{HEADER}\r\n1,40,F,"North, by",,0,2020-01-01\r\n'
    (tmp_path / "patients.csv").write_bytes(text.encode("utf-8-sig"))
    (row,) = read_delivered_csv(spark, str(tmp_path), PATIENTS).collect()
    assert tuple(row) == ("1", "40", "F", "North, by", None, "0", "2020-01-01", None)


@pytest.mark.parametrize(
    "text", ["", "1,40,F,Northby,,0,2020-01-01\n", HEADER.upper() + "\n"]
)
def test_rejects_missing_or_invalid_header(spark, tmp_path, text):
    (tmp_path / "patients.csv").write_text(text)
    with pytest.raises(SchemaError, match="header"):
        read_delivered_csv(spark, str(tmp_path), PATIENTS)


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="patients.csv"):
        read_delivered_csv(spark, str(tmp_path), PATIENTS)
    with pytest.raises(MissingInputError, match="visits"):
        read_table(spark, str(tmp_path), "visits")


def test_read_table_enforces_declared_schema(spark, tmp_path):
    patients_df = read_table(
        spark, append_rows(tmp_path, patients=[patient(1)]), "patients"
    )
    wider_df = patients_df.selectExpr(
        "1 AS note", "* EXCEPT (age)", "bigint(age) AS age"
    )
    wider_df.write.parquet(str(tmp_path / "wider/patients.parquet"))
    patients_df.drop("city").write.parquet(str(tmp_path / "narrower/patients.parquet"))

    assert (
        read_table(spark, str(tmp_path / "wider"), "patients").dtypes
        == patients_df.dtypes
    )
    with pytest.raises(SchemaError, match="city"):
        read_table(spark, str(tmp_path / "narrower"), "patients")


def test_edit_json_preserves_other_keys_and_discards_failed_edits(spark, tmp_path):
    path = tmp_path / "new" / "document.json"
    files.write_json(spark, str(path), {"a": 1})
    path.write_text('{"by hand": "\xe9"}', "utf-8")
    with files.edit_json(spark, str(path)) as document:
        document["b"] = 2
    with pytest.raises(KeyError), files.edit_json(spark, str(path)) as document:
        document["b"] = document.pop("by hand") + document["absent"]
    assert files.read_json(spark, str(path)) == {"by hand": "\xe9", "b": 2}
    assert list(path.parent.iterdir()) == [path]


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5))
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    assert df.count() == 5
    assert all(
        Path(f.removeprefix("file:")).is_relative_to(shared_dir)
        for f in df.inputFiles()
    )


def test_job_cleans_up_only_its_own_scratch_files(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    @releases_scratch
    def run_job(session) -> list[Path]:
        return [write_scratch_file(), *run_concurrently(session, [write_scratch_file])]

    before = write_scratch_file()
    job_files = run_job(spark)
    after = write_scratch_file()
    assert (
        before.exists()
        and after.exists()
        and not any(path.exists() for path in job_files)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_session({"spark.checkpoint.dir": "hdfs:/work/"}))
        == "hdfs:/work/wardlens"
    )
    with pytest.raises(WardlensError, match="spark.checkpoint.dir"):
        shared_folder(make_session({}))


def test_workspace_rejects_directory_with_unmanaged_outputs(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(WardlensError, match="no workspace but has reports"):
        Workspace.for_run(spark, tmp_path, "reports")


def test_default_model_workspace_is_reused_until_data_changes(spark, tmp_path):
    data_dir = append_rows(tmp_path, patients=[], visits=[], billing=[])
    workspace = Workspace.for_models(spark, None, data_dir, "serving")
    assert Workspace.for_models(spark, None, f"{data_dir}/", "serving") == workspace
    append_rows(tmp_path, patients=[patient(1)])
    assert Workspace.for_models(spark, None, data_dir, "serving") != workspace
