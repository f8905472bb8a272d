"""The workbook decoder on small hand-written .xlsx files.

Labels and values in these workbooks are made up for the test.
"""

import datetime as dt
import io
import os
import re
import zipfile
from decimal import Decimal

from tests.sheets import write_sheets
from tradeflow.plans.revisions import refresh_from_workbook_files
from tradeflow.sources.sheets import EXPORT
from tradeflow.sources.workbooks import decode_workbook, decode_workbooks, header_key, landed_workbooks, read_workbooks

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PNS = "http://schemas.openxmlformats.org/package/2006/relationships"


def xlsx(title, sheets, shared=()):
    """A minimal workbook; ``sheets`` maps sheet name -> worksheet body XML."""
    buf = io.BytesIO()
    names = list(sheets)
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("docProps/core.xml", '<cp:coreProperties xmlns:cp="x" xmlns:dc="http://purl.org/dc/elements/1.1/">'
                   f"<dc:title>{title}</dc:title></cp:coreProperties>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PNS}">' + "".join(
            f'<Relationship Id="rId{i}" Type="{RNS}/worksheet" Target="worksheets/s{i}.xml"/>'
            for i in range(1, len(names) + 1)) + "</Relationships>")
        for i, n in enumerate(names, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{NS}"><sheetData>{sheets[n]}</sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">' + "".join(
                f'<si><t xml:space="preserve">{s}</t></si>' if not s.startswith("<") else f"<si>{s}</si>"
                for s in shared) + "</sst>")
    return buf.getvalue()


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def shared(ref, i):
    return f'<c r="{ref}" t="s"><v>{i}</v></c>'


def num(ref, v):
    return f'<c r="{ref}"><v>{v}</v></c>'


EXPORT_SHEET = (
    '<row r="1">' + shared("A1", 0) + shared("B1", 1) + inline("C1", "Exported value, total")
    + inline("D1", "Exported value in 2021") + inline("E1", "Exported_value_in_2022") + inline("F1", "Notes") + "</row>"
    + '<row r="2">' + shared("A2", 2) + shared("B2", 3) + num("C2", 9) + num("E2", "12.5") + inline("F2", "x") + "</row>"
    + '<row r="4">' + inline("A4", "\tYland") + num("D4", "-3") + num("E4", "0") + "</row>"
)
IMPORT_SHEET = (
    '<row r="1">' + inline("A1", "Exporters") + inline("B1", "Product Description")
    + inline("C1", "Imported value in 2022") + "</row>"
    + '<row r="2">' + inline("A2", "Zland") + inline("B2", "Buds") + num("C2", "1234567.8") + "</row>"
)
STRINGS = ["Importers", "Product Description", "Xland ", "<r><t>Vanilla </t></r><r><t>pods</t></r>"]


def test_header_key():
    assert header_key(" Exported value in 2017 ") == "exported_value_in_2017"
    assert header_key("exported_value_in_2017") == "exported_value_in_2017"


def test_decode_one_workbook_by_sheet_name_and_header():
    content = xlsx("Vland", {"notes": "", "supplying_markets": IMPORT_SHEET, "importing_markets": EXPORT_SHEET},
                   STRINGS)
    rows = decode_workbook(content)
    by_key = {(r["flow"], r["sheet_row"]): r for r in rows}
    assert set(by_key) == {("export", 2), ("export", 4), ("import", 2)}
    x = by_key["export", 2]
    assert (x["partner"], x["product"], x["reporter"]) == ("Xland ", "Vanilla pods", "Vland")
    assert x["values"] == {2021: None, 2022: Decimal("12.50")}
    y = by_key["export", 4]
    assert (y["partner"], y["product"], y["values"]) == ("\tYland", None, {2021: Decimal("-3.00"), 2022: Decimal("0.00")})
    z = by_key["import", 2]
    assert (z["partner"], z["values"]) == ("Zland", {2022: Decimal("1234567.80")})


def test_missing_trade_sheet_gives_no_rows():
    content = xlsx("Vland", {"cover": "", "notes": ""})
    assert list(decode_workbook(content)) == []


def test_rows_and_cells_without_a_reference_follow_each_other():
    bare = re.sub(r' r="[A-Z]*[0-9]+"', "", (
        '<row r="1">' + inline("A1", "Importers") + inline("B1", "Product Code") + inline("C1", "EXPORTED VALUE IN 2023")
        + '</row><row r="2">' + inline("A2", "Xland") + num("B2", "90611") + num("C2", "1234.5599999999999") + "</row>"
    ))
    rows = list(decode_workbook(xlsx("Vland", {"Exports": bare}), sheets={"Exports": EXPORT}))
    assert [(r["sheet_row"], r["partner"], r["product_code"], r["values"]) for r in rows] == [
        (2, "Xland", "090611", {2023: Decimal("1234.56")})
    ]


def test_cells_that_cannot_be_read_are_reported():
    header = '<row r="1">' + inline("A1", "Importers") + "".join(
        inline(f"{c}1", f"Exported value in {y}") for c, y in zip("BCDEFGH", range(2014, 2021))
    ) + "</row>"
    cells = num("B2", "NaN") + inline("C2", "1,234") + num("D2", "1e30") + shared("E2", 99) + '<c r="F2" t="e"><v>#N/A</v></c>'
    body = header + '<row r="2">' + shared("A2", 7) + cells + num("G2", "5") + "</row>"
    (row,) = decode_workbook(xlsx("Vland", {"importing_markets": body}, STRINGS))
    assert row["values"] == {2014: None, 2015: None, 2016: None, 2017: None, 2018: None, 2019: Decimal("5.00"), 2020: None}
    assert row["unread"] == {
        "partner": "missing string 7", "2014": "NaN", "2015": "1,234", "2016": "1e30", "2017": "missing string 99", "2018": "#N/A",
    }


def test_refresh_merges_workbooks_with_sheet_tables(spark, scratch):
    folder = write_sheets(spark, f"{scratch}/data", [("Xland", "Whole", [1, 2, 3, 4])], [], reporter="Vland")
    header = "".join(inline(f"{c}1", t) for c, t in zip("ABCD", ["Importers", "Product Code", "Exported value in 2022", "Exported value in 2023"]))
    body = f'<row r="1">{header}</row><row r="2">' + inline("A2", "Xland ") + num("B2", 90610) + num("C2", 9) + inline("D2", "n/a") + "</row>"
    files = [("new.xlsx", xlsx("Vland", {"importing_markets": body})), ("cut.xlsx", b"PK")]
    landed = [(path, "Vland", dt.datetime(2026, 1, 1), content) for path, content in files]
    schema = "file_path string, reporter string, published_at timestamp, content binary"
    spark.createDataFrame(landed, schema).write.parquet(f"{folder}/raw_workbooks.parquet")
    for _ in range(2):
        rows = refresh_from_workbook_files(spark, folder, f"{scratch}/table").collect()
        got = {r["year"]: (r["value"], r["source_file"] == "new.xlsx") for r in rows}
        assert len(rows) == len(got) == 11
        assert got[2021] == (3, False) and got[2022] == (9, True) and got[2023] == (None, True)
        assert {(r["partner"], r["product_code"]) for r in rows} == {("Xland", "090610")}
    problems = spark.read.parquet(f"{scratch}/table/run=*/problems").collect()
    assert len(problems) == 4 and {r["source_file"]: r["unread"] for r in problems} == {"new.xlsx": {"2023": "n/a"}, "cut.xlsx": None}


def test_landed_workbooks_are_decoded_without_a_shuffle(spark, scratch):
    body = '<row r="1">' + inline("A1", "Importers") + '</row><row r="2">' + inline("A2", "Xland") + "</row>"
    days = {name: dt.datetime(2026, 1, day) for day, name in enumerate(["a.xlsx", "b.xlsx", "cut.xlsx"], 1)}
    landed = [(name, "Listed", day, b"PK" if name == "cut.xlsx" else xlsx("Vland", {"importing_markets": body})) for name, day in days.items()]
    schema = "file_path string, reporter string, published_at timestamp, content binary"
    spark.createDataFrame(landed, schema).write.parquet(f"{scratch}/raw_workbooks.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were many files
    try:
        rows = landed_workbooks(spark, scratch)
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        got = {(r["source_file"], r["reporter"], r["partner"], r["published_at"]) for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {
        ("a.xlsx", "Vland", "Xland", days["a.xlsx"]), ("b.xlsx", "Vland", "Xland", days["b.xlsx"]),
        ("cut.xlsx", "Listed", None, days["cut.xlsx"]),
    }


def test_decode_a_folder_of_workbooks(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "v"))
    with open(os.path.join(root, "v", "one.xlsx"), "wb") as fh:
        fh.write(xlsx("Vland", {"importing_markets": EXPORT_SHEET}, STRINGS))
    with open(os.path.join(root, "v", "two.xlsx"), "wb") as fh:
        fh.write(xlsx("Vland", {"supplying_markets": IMPORT_SHEET}))
    with open(os.path.join(root, "v", "cut.xlsx"), "wb") as fh:
        fh.write(xlsx("Vland", {"supplying_markets": IMPORT_SHEET})[:200])
    rows = decode_workbooks(read_workbooks(spark, root)).collect()
    assert sorted((r["source_file"], r["flow"] or "", r["sheet_row"]) for r in rows if not r["error"]) == [
        ("v/one.xlsx", "export", 2), ("v/one.xlsx", "export", 4), ("v/two.xlsx", "import", 2),
    ]
    assert [r["source_file"] for r in rows if r["error"]] == ["v/cut.xlsx"]
