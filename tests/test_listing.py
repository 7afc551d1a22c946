"""Parallel directory listing, glob-based pruning and native scans of large files."""

import bz2
import gzip
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import write_tree
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.plans.dumps import ingest_ntriples
from triplemill.scratch import materialize
from triplemill.sources import files
from triplemill.sources.files import BYTE_ORDER_MARK, FileSet, add_line_numbers


def test_deeply_nested_tree_is_listed_in_parallel(spark, tmp_path, monkeypatch):
    def materialize_spy(entries):
        materialized = materialize(entries)
        task_counts = (
            materialized.dropna(subset="size_bytes")
            .groupBy(F.input_file_name())
            .count()
        )
        files_per_task.append([n_files for _, n_files in task_counts.collect()])
        return materialized

    files_per_task = []
    names = [f"only/one/{n // 8}/{n % 8}/deep/f.csv" for n in range(64)]
    monkeypatch.setattr(files, "FOLDERS_PER_TASK", 6)
    monkeypatch.setattr(files, "materialize", materialize_spy)
    file_set = FileSet(spark, write_tree(tmp_path, dict.fromkeys(names, "ab")))
    assert_rows_equal(file_set.listing(), [(name, 2) for name in names])
    assert file_set.total_bytes == 128 and max(sum(files_per_task[:-1], [])) <= 6


@pytest.mark.parametrize(
    ("glob", "recursive", "opened"),
    [
        ("", False, [""]),
        ("/2026-*/in", False, ["", "/2026-01", "/2026-01/in"]),
        ("/2026-*/in", True, ["", "/2026-01", "/2026-01/in", "/2026-01/in/late"]),
        ("/*/out/*.csv", True, ["", "/2025-12", "/2026-01", "/2026-01/out"]),
        ("/2025-12/{in/a.csv,x}", False, ["", "/2025-12", "/2025-12/in"]),
    ],
)
def test_listing_prunes_folders_that_cannot_match_glob(
    tmp_path, monkeypatch, glob, recursive, opened
):
    names = (
        "2025-12/in/a.csv",
        "2026-01/in/b.csv",
        "2026-01/in/late/c.csv",
        "2026-01/out/d.csv",
    )
    root = write_tree(tmp_path, dict.fromkeys(names, ""))
    seen = []
    list_folder = files.list_folder
    monkeypatch.setattr(
        files, "list_folder", lambda path: seen.append(path) or list_folder(path)
    )
    root_batch = pa.record_batch({"location": [root], "size_bytes": [None]})
    list(
        files._walk_folders(
            [root_batch], files._build_folder_regex(root + glob, root, recursive), 99
        )
    )
    assert sorted(folder.removeprefix(root) for folder in seen) == opened


def test_native_scan_matches_python_reader(spark, tmp_path, monkeypatch, settings):
    text = f"{BYTE_ORDER_MARK}a\r\n\r\nbü\rc\n\nthe last".encode()
    names = (
        "plain",
        "x=1/a b+100%ü.nt",
        "_in/plain",
        "_hidden",
        "a:b",
        "[1].nt",
        "a.snappy",
    )
    tree = dict.fromkeys(names, text) | {
        "a.gz": gzip.compress(text),
        "a.bz2": bz2.compress(text),
    }
    file_set = FileSet(spark, write_tree(tmp_path, tree))
    expected = collect_rows(
        add_line_numbers(materialize(file_set.lines()), F.lit(True))
    )

    monkeypatch.setattr(files, "MIN_SCANNED_BYTES", 1)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "5",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert len(file_set._scanned_files()) == 5 and len(expected) == 6 * len(tree)
    assert_rows_equal(
        add_line_numbers(materialize(file_set.lines()), F.lit(True)), expected
    )


def test_bzip2_dump_is_scanned_natively_in_multiple_partitions(
    spark, tmp_path, output, settings, capsys
):
    rng = random.Random(0)
    bad_line_nos = (7, 5_000, 19_999)
    # The malformed lines are synthetic test data.
    lines = [f'<n:{n}> <n:p> "{rng.getrandbits(128):x}" .' for n in range(1, 20_001)]
    text = "\n".join(
        "cut" if n in bad_line_nos else line for n, line in enumerate(lines, start=1)
    )
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    dump = FileSet(
        spark, write_tree(tmp_path / "in", {"a.nt.bz2": bz2.compress(text.encode(), 1)})
    )

    assert dump.lines().select(F.spark_partition_id()).distinct().count() >= 3
    dump.lines().explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    outcome = ingest_ntriples(dump, output)
    expected = [(f"n:{n}", 1) for n in range(1, 20_001) if n not in bad_line_nos]
    assert_rows_equal(outcome.result.select("s", "n_lines"), expected)
    assert_rows_equal(
        outcome.run.read_table("invalid_lines"),
        [("a.nt.bz2", n, "cut") for n in bad_line_nos],
    )
