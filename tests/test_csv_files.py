"""CSV releases on disk: columns by header name, records over several lines, and text kept as it is."""

from __future__ import annotations

import csv

from crashscope.schema import ACCIDENT_COLUMNS, CSV_HEADER_NAMES
from crashscope.sources.csv_files import load_csv_release

NAMES = {column: name for name, column in CSV_HEADER_NAMES.items()}


def write_file(path, records: list[dict], order: list[str], ending: str = "\n") -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator=ending)
        out.writerow([NAMES.get(c, c) for c in order])
        out.writerows([[r.get(c, "") for c in order] for r in records])


def test_columns_follow_each_header_and_text_stays(spark, tmp_path):
    texts = ['said "stop", then left', "two\nlines\r\nand a third", "  outer spaces ", "back\\slash \\", "Ünïcode 🚗", "a,b", '"', "#5", "N/A "]
    first = [{"id": f"A-{i}", "description": t, "city": t, "severity": "3", "start_lat": "1e-05", "stop": "True"} for i, t in enumerate(texts)]
    write_file(tmp_path / "one file.csv", first + first[:2], ACCIDENT_COLUMNS)
    missing = [{"id": "B-1", "severity": "2.0", "city": t, "start_lat": t, "bump": t, "street": "x"} for t in ("", "NA", "N/A", "null", "NaN")]
    write_file(tmp_path / "other.csv", missing + [{"id": "B-2", "severity": "high", "stop": "False"}], ["extra", *reversed(ACCIDENT_COLUMNS[:-1])], "\r\n")
    rows = load_csv_release(spark, str(tmp_path))
    assert rows.columns == ACCIDENT_COLUMNS
    found = rows.where("id like 'A%'").orderBy("id").collect()
    assert sorted(r.description for r in found) == sorted(r.city for r in found) == sorted(texts + texts[:2])
    assert {(r.severity, r.start_lat, r.stop, r.bump) for r in found} == {(3, 1e-5, True, None)}
    found = rows.where("id like 'B%'").collect()
    assert len(found) == 6 and all(r.city is None and r.start_lat is None and r.bump is None for r in found)
    assert sorted((r.id, r.severity, r.street, r.stop) for r in found if r.id == "B-2" or r.severity) == [("B-1", 2, "x", None)] * 5 + [("B-2", None, None, False)]
    assert load_csv_release(spark, str(tmp_path / "other.csv")).count() == 6


def test_folders_and_files_without_records(spark, tmp_path):
    write_file(tmp_path / "header only.csv", [], ACCIDENT_COLUMNS)
    (tmp_path / "empty.csv").write_text("")
    assert load_csv_release(spark, str(tmp_path)).collect() == []
