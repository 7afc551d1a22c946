"""Tests that text exports are committed through a manifest and tolerate failed task attempts."""

import json
import zlib
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows_equal
from triplemill.filesystem import FileSystem
from triplemill.sources import text_sink
from triplemill.sources.files import FileSet


def write_numbers(spark, output_dir, before_each_task=lambda: None):
    def render(batches):
        before_each_task()
        return (("", batch["id"].cast("string")) for batch in batches)

    text_sink.write_parts(
        spark.range(6, numPartitions=3), str(output_dir), ".txt", render
    )


def test_part_files_are_listed_in_manifest_and_never_renamed(
    spark, tmp_path, monkeypatch
):
    move_targets = []
    original_move = FileSystem.move
    output_dir = tmp_path / "out"
    monkeypatch.setattr(
        FileSystem,
        "move",
        lambda *args: move_targets.append(args[2]) or original_move(*args),
    )
    write_numbers(spark, output_dir)
    contents = {path.name: path.read_bytes() for path in output_dir.glob("part-*")}
    assert contents["part-0000001.txt"] == b"2\n3\n" and len(contents) == 3
    assert [Path(target).name for target in move_targets] == ["_parts.json"]
    assert json.loads((output_dir / "_parts.json").read_text()) == {
        name: {"size_bytes": 4, "text_crc32": zlib.crc32(content)}
        for name, content in contents.items()
    }
    with pytest.raises(FileExistsError):
        write_numbers(spark, output_dir)


def test_partial_files_from_failed_attempts_are_never_read(spark, tmp_path):
    def write_partial_file():
        output_dir.mkdir(exist_ok=True)
        (output_dir / "part-0000001.txt").write_text("2\n")

    output_dir = tmp_path / "out"
    write_numbers(spark, output_dir, write_partial_file)
    assert "".join(
        path.read_text() for path in sorted(output_dir.glob("*.txt"))
    ).split() == [*"012345"]

    write_partial_file()
    assert_rows_equal(
        FileSet(spark, str(output_dir)).lines().select("line_text"), zip("012345")
    )
    (output_dir / "part-0000002.txt").write_text("4\n")
    with pytest.raises(PySparkException, match="part-0000002.txt is not as"):
        FileSet(spark, str(output_dir))


def test_task_retry_writes_to_attempt_specific_file(tmp_path, monkeypatch):
    task_context = SimpleNamespace(
        partitionId=lambda: 7, attemptNumber=lambda: 1, taskAttemptId=lambda: 42
    )
    monkeypatch.setattr(
        text_sink, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    text_sink._write_part(str(tmp_path), ".txt", [pa.array(["a"])])
    assert [path.name for path in tmp_path.iterdir()] == ["part-0000007-42.txt"]
