"""Readers and writers: exports, JSON dumps, dated backups, mirror plans."""

import hashlib
import json
import os
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rosterflow.schemas import CONTACT_CHANGE_SCHEMA
from rosterflow.sources.dumps import expand_records, load_json_dump
from rosterflow.sources.exports import read_exports
from rosterflow.sources.mirror import file_manifest, mirror_action_counts, plan_mirror
from rosterflow.sources.snapshots import read_snapshot, write_snapshot


def test_csv_export_headers_rows_and_cells(spark, tmp_path):
    # Made-up export rows for the test.
    text = (' Full Name ,Gender,Shoe Size,Gender,Preferred Name,Address - Postal Code\r\n'
            '"Doe, Ann",F,9,X,,02134\r\n'
            '\r\n'
            ',,,,,\r\n'
            '"Roe, ""Bo""",M,,Y," Bo\nRoe ",\r\n')
    (tmp_path / "exp").mkdir()
    (tmp_path / "exp" / "week one.csv").write_text(text, encoding="utf-8", newline="")
    rows = read_exports(spark, str(tmp_path / "exp"), sheet="Membership").orderBy("row_number").collect()
    assert [(r.source_file, r.sheet, r.row_number) for r in rows] == [
        ("week one.csv", "Membership", 2), ("week one.csv", "Membership", 5)]
    ann, bo = rows
    assert (ann.full_name, ann.gender, ann.preferred_name, ann.address_postal_code) == ("Doe, Ann", "X", None, "02134")
    assert (bo.full_name, bo.gender, bo.preferred_name) == ('Roe, "Bo"', "Y", " Bo\nRoe ")
    assert ann.head_of_house_and_spouse is None


def _xlsx(path, sheets, active=0):
    """A minimal workbook: sheets is a list of (name, xml rows)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} {rel_ns}><bookViews><workbookView activeTab="{active}"/></bookViews><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Full Name</t></si><si><t>Birth Date (1 Jan 1990)</t></si>'
                   '<si><r><t>Doe, </t></r><r><t>Ann</t></r></si><si><t>Address - Postal Code</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{rows}</sheetData></worksheet>")


def test_xlsx_export_reads_active_sheet(spark, tmp_path):
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>3</v></c></row>'
    data = ('<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>40609</v></c><c r="C2"><v>33556</v></c></row>'
            '<row r="4"><c r="A4" t="inlineStr"><is><t>Roe, Bo</t></is></c><c r="C4" t="str"><v>x1</v></c></row>')
    folder = tmp_path / "xl"
    folder.mkdir()
    _xlsx(folder / "roster.xlsx", [("Other", '<row r="1"><c r="A1" t="inlineStr"><is><t>Full Name</t></is></c></row>'),
                                   ("Membership", header + data)], active=1)
    rows = read_exports(spark, str(folder)).orderBy("row_number").collect()
    assert [(r.sheet, r.row_number, r.full_name, r.birth_date_1_jan_1990, r.address_postal_code) for r in rows] == [
        ("Membership", 2, "Doe, Ann", "2011-03-07", "33556"), ("Membership", 4, "Roe, Bo", None, "x1")]
    named = read_exports(spark, str(folder), sheet="Other").collect()
    assert named == []


def test_files_are_read_as_streams_in_batches(spark, tmp_path):
    from rosterflow.sources.exports import BATCH_ROWS, decode_export

    # Made-up names; Spark hands over no file of over 1000 bytes as one value here.
    n = 2 * BATCH_ROWS + 5
    (tmp_path / "long 100%.csv").write_text("Full Name\n" + "".join(f"Doe {i}\n" for i in range(n)))
    _xlsx(tmp_path / "long.xlsx", [("Membership", '<row r="1"><c r="A1" t="s"><v>0</v></c></row>' + "".join(
        f'<row r="{i + 2}"><c r="A{i + 2}" t="str"><v>Doe {i}</v></c></row>' for i in range(n)))])
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        rows = read_exports(spark, str(tmp_path)).select("source_file", "row_number", "full_name").collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted(map(tuple, rows)) == [(f, i + 2, f"Doe {i}") for f in ("long 100%.csv", "long.xlsx") for i in range(n)]
    for name in ("long 100%.csv", "long.xlsx"):
        with open(tmp_path / name, "rb", buffering=0) as file:
            assert [len(b) for b in decode_export(name, file, None)] == [BATCH_ROWS, BATCH_ROWS, 5]


def test_unreadable_export_names_the_file(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "broken.xlsx").write_bytes(b"PK\x03\x04 not really a zip")
    with pytest.raises(Exception, match="broken.xlsx"):
        read_exports(spark, str(folder)).collect()


def test_json_dump_bare_and_wrapped(spark, tmp_path):
    # Made-up change records for the test.
    recs = [{"id": "c1", "member_id": "m1", "field_name": "city", "old_value": None, "new_value": "Ely",
             "changed_by": "p1", "changed_at": "2026-08-01T10:00:00.123456Z", "synced_to_lcr": False,
             "synced_at": None, "synced_by": None},
            {"id": "c2", "member_id": "m2", "field_name": "zip", "old_value": "1", "new_value": "2",
             "changed_by": "p2", "changed_at": "2026-08-02T00:00:00+00:00", "synced_to_lcr": True,
             "synced_at": "2026-08-03T00:00:00Z", "synced_by": "lcr-import"}]
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "bare.json").write_text(json.dumps(recs, indent=1))
    (tmp_path / "d" / "wrapped.json").write_text(json.dumps({"snapshot": recs}))
    rows = load_json_dump(spark, str(tmp_path / "d"), CONTACT_CHANGE_SCHEMA).collect()
    assert len(rows) == 4
    c1 = [r for r in rows if r.id == "c1"]
    assert {r.changed_at for r in c1} == {datetime(2026, 8, 1, 10, 0, 0, 123456)}
    assert all(r.synced_to_lcr is False and r.old_value is None for r in c1)


def test_expand_records(spark):
    from pyspark.sql import types as T
    schema = T.StructType([f for f in CONTACT_CHANGE_SCHEMA.fields if f.name != "member_id"])
    df = spark.createDataFrame([
        ("m1", '[{"id": "c1", "field_name": "city", "changed_at": "2026-08-01T00:00:00Z", "synced_to_lcr": null}]'),
        ("m2", "[]"), ("m3", None)], "member_id string, records string")
    rows = expand_records(df, "records", schema, keep=["member_id"]).collect()
    assert [(r.member_id, r.id, r.changed_at) for r in rows] == [("m1", "c1", datetime(2026, 8, 1))]


def test_backups_pick_latest_complete_date(spark, tmp_path):
    root = str(tmp_path / "backups")
    a = spark.range(5).withColumnRenamed("id", "n")
    write_snapshot({"members": a, "households": a.limit(2)}, root, date(2026, 8, 1))
    write_snapshot({"members": a.limit(3), "households": a.limit(2)}, root, date(2026, 9, 1))
    a.limit(1).write.parquet(f"{root}/2026-09-10/members")  # a backup whose manifest was never written
    manifest = write_snapshot({"members": a.limit(3), "households": a.limit(2)}, root, date(2026, 9, 1))
    assert {r.table_name: r.row_count for r in manifest.collect()} == {"members": 3, "households": 2, "total": 5}
    _, s = read_snapshot(spark, root, date(2026, 9, 13), ["members", "households"])
    assert {r.table_name: (r.snapshot_date, r.row_count) for r in s.collect()} == {
        "members": (date(2026, 9, 1), 3), "households": (date(2026, 9, 1), 2)}
    _, s = read_snapshot(spark, root, date(2026, 8, 15), ["members"])
    assert [(r.snapshot_date, r.row_count) for r in s.collect()] == [(date(2026, 8, 1), 5)]
    _, s = read_snapshot(spark, root, date(2026, 7, 1), ["members"])
    assert s.count() == 0


def test_mirror_plan_rules(spark):
    rows = [("source", "a.txt", "1"), ("target", "a.txt", "1"),
            ("source", "b.txt", "1"), ("target", "b.txt", "2"),
            ("source", "c.txt", "1"), ("target", "c.txt", None),
            ("source", "d/e.txt", "1"),
            ("target", "only.txt", "9"),
            ("source", ".git/config", "1"), ("source", "x/node_modules/y.js", "1"),
            ("source", "x/.DS_Store", "1"), ("source", "x/.git_notes", "1")]
    files = spark.createDataFrame([(s, p, m, 1, datetime(2026, 9, 1)) for s, p, m in rows],
                                  "side string, path string, md5 string, size long, modified_at timestamp")
    plan = {r.path: r.action for r in plan_mirror(files).collect()}
    assert plan == {"a.txt": "skip", "b.txt": "updated", "c.txt": "updated", "d/e.txt": "created",
                    "x/.git_notes": "created"}
    counts = {r.action: r.files for r in mirror_action_counts(plan_mirror(files)).collect()}
    assert counts == {"created": 2, "updated": 2, "skip": 1}


def test_file_manifest_checksums(spark, tmp_path):
    (tmp_path / "m" / "sub").mkdir(parents=True)
    (tmp_path / "m" / "sub" / "f.bin").write_bytes(b"hello")
    rows = file_manifest(spark, str(tmp_path / "m"), "source").collect()
    assert [(r.path, r.md5, r.size) for r in rows] == [("sub/f.bin", hashlib.md5(b"hello").hexdigest(), 5)]


def test_file_manifest_of_odd_names(spark, tmp_path):
    folder = tmp_path / "it's a folder"
    (folder / "sub dir").mkdir(parents=True)
    files = {"sub dir/o'ne 100%.bin": b"x" * 9_000_000, "plain": b"a", "ünï#code": b"?"}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    rows = file_manifest(spark, str(folder), "source").collect()
    assert {r.path: (r.md5, r.size) for r in rows} == {n: (hashlib.md5(c).hexdigest(), len(c)) for n, c in files.items()}


def test_dates_of_workbooks(tmp_path):
    """Made-up workbooks: times of day, custom formats, days counted from 1904, and cells without a position."""
    from rosterflow.sources.exports import xlsx_rows

    formats = ["General", "d mmm yyyy hh:mm", '[$-409]yyyy\\-mm\\-dd;@', "h:mm", '0.0" days"', "[Red]0"]
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts>' + "".join(
        f'<numFmt numFmtId="{170 + i}" formatCode="{f.replace(chr(34), "&quot;")}"/>' for i, f in enumerate(formats))
        + "</numFmts><cellXfs>" + "".join(f'<xf numFmtId="{n}"/>' for n in [*range(170, 176), 22]) + "</cellXfs></styleSheet>")
    cells = "".join(f'<c s="{s}"><v>{v}</v></c>' for s, v in [(0, 40619.5), (1, 40619.5), (2, 40619), (3, 0.25), (4, 3), (5, 7), (6, 40619.75)])
    _xlsx(tmp_path / "a.xlsx", [("S", f'<row>{cells}</row><row r="5"><c r="C5"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>')])
    for name, old, new in (("b", "<bookViews>", "<bookViews>"), ("c", "<bookViews>", '<workbookPr date1904="1"/><bookViews>')):
        with zipfile.ZipFile(tmp_path / "a.xlsx") as source, zipfile.ZipFile(tmp_path / f"{name}.xlsx", "w") as z:
            for part in source.namelist():
                z.writestr(part, styles if part == "xl/styles.xml" else source.read(part).decode().replace(old, new))
    rows = list(xlsx_rows((tmp_path / "b.xlsx").read_bytes())[1])
    assert rows == [(1, ["40619.5", "2011-03-17", "2011-03-17", "6:00:00", "3", "7", "2011-03-17"]), (5, ["", "", "1", "2"]), (6, ["3"])]
    assert list(xlsx_rows((tmp_path / "c.xlsx").read_bytes())[1])[0][1][1:3] == ["2015-03-18", "2015-03-18"]


def test_a_cell_of_any_length_is_read():
    from rosterflow.sources.exports import csv_rows

    assert list(csv_rows(b"h\n" + b"x" * 200_000)) == [(1, ["h"]), (2, ["x" * 200_000])]


def test_a_truncated_dump_stops_the_load(spark, tmp_path):
    import pytest
    from pyspark.sql import types as T

    from rosterflow.sources.dumps import load_json_dump

    (tmp_path / "cut.json").write_text('[{"id": "a"}, {"id": ')
    with pytest.raises(Exception, match="cut.json"):
        load_json_dump(spark, str(tmp_path), T.StructType([T.StructField("id", T.StringType())])).collect()
