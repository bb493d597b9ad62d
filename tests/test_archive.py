"""Reading an archive folder of CSV files: header skip and replay order.

The files are made up for the test.
"""

from __future__ import annotations

import os

from tests.test_golden import LINES
from tripflow.sources.archive import keyed_records, read_archive_folder, skip_file_headers


def write_files(folder: str, files: dict[str, list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(lines) + "\n")


def test_header_skip_per_file(spark, scratch):
    write_files(f"{scratch}/a", {"trips.csv": LINES, "short.csv": LINES[:5]})
    lines = read_archive_folder(spark, f"{scratch}/a")
    kept = skip_file_headers(lines, 5)
    by_file = {}
    for r in kept.collect():
        by_file.setdefault(os.path.basename(r.file_path), []).append(r.line_no)
    assert sorted(by_file["trips.csv"]) == list(range(6, 17))
    assert "short.csv" not in by_file


def test_replay_order_is_by_name(spark, scratch):
    write_files(f"{scratch}/b", {"part-1": ["a1\r", "a2"], "part-10": ["b1"], "part-2": ["c1", "\r"]})
    records = keyed_records(read_archive_folder(spark, f"{scratch}/b")).orderBy("seq").collect()
    assert [r.value for r in records] == ["a1", "a2", "b1", "c1", ""]
    assert [r.seq for r in records] == [1, 2, 3, 4, 5]


def test_lines_of_split_files_are_numbered(spark, scratch):
    # Made-up lines with all three endings, empty ones and letters of several bytes.
    endings = ["\n", "\r\n", "\r"]
    expected = []
    os.makedirs(f"{scratch}/c/deep er")
    for name, count in (("c/a+1.csv", 700), ("c/b.csv", 3), ("c/deep er/z.csv", 300)):
        lines = ["é" * (i % 9) + (f"line {i}" if i % 7 else "") for i in range(count)]
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as handle:
            # A carriage return before an empty line ended by a newline would be one ending.
            handle.write("".join(line + endings[i % 3 if i % 7 and (i + 1) % 7 else 1] for i, line in enumerate(lines)))
        expected += [(os.path.basename(name), i + 1, line) for i, line in enumerate(lines) if i >= 5]
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "101")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = read_archive_folder(spark, f"{scratch}/c", skip=5, recursive=True)
        rows = lines.orderBy("seq").collect()
        assert lines.rdd.getNumPartitions() > 20
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [r.seq for r in rows] == list(range(1, len(expected) + 1))
    assert [(os.path.basename(r.file_path), r.line_no, r.line) for r in rows] == expected
    assert read_archive_folder(spark, f"{scratch}/c").count() == 703
