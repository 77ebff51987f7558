"""Test export files with synthetic contacts. Some files are deliberately malformed."""

import csv
import io
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

MESSAGE_HEADER = "phone_number,msg_id,language,requested_on,sent_on,delivery_status"
VOICE_CSV = f"""{MESSAGE_HEADER},duration,response_value,tag1,tag2,tag3,tag4,tag5
101,V1,en,2024-01-01,2024-01-01 09:00:00,Reached,10,1,a,b,c,d,e
101,V2,en,2024-01-01,2024-01-08 09:00:00,Reached,20,2,a,b,c,d,e
101,V3,en,2024-01-01,2024-01-09 09:00:00,Not Reached,0,0,a,b,c,d,e
102,V4,fr,2024-01-01,2024-01-07 09:00:00,Reached,30,1,a,b,c,d,
103,V5,en,2024-01-01,2024-01-06 09:00:00,Reached,40,1,a,b,c,d,e
104,V6,en,2024-01-01,2024-01-05 09:00:00,reached,50,1,a,b,c,d,e
105,V7,en,2024-01-01,2024-01-05 09:00:00,Reached,60,1,a,b,c,d,e
106,V8,en,2024-01-01,2024-01-05 09:00:00,Reached,70,1,a,b,c,d,e
107,V9,en,2024-01-01,,Reached,80,1,a,b,c,d,e
107,V10,en,2024-01-01,2024-01-02 09:00:00,Reached,90,3,a,b,c,d,e
108,V11,en,2024-01-01,2024-01-05 09:00:00,Reached,15,1,a,b,c,d,e
"""
SMS_CSV = f"""{MESSAGE_HEADER},tag1,tag2,tag3,tag4,tag5
101,S1,de,2024-02-01,2024-02-02 10:00:00,Delivered,s,s,s,s,s
102,S2,de,2024-02-01,2024-02-02 10:00:00,Undelivered,s,s,s,s,s
103,S0,de,2024-02-01,2024-02-02 10:00:00,Undelivered,s,s,s,s,s
103,S3,de,2024-02-01,2024-02-02 10:00:00,Delivered,s,s,s,s,s
104,S4,de,2024-02-01,2024-02-02 10:00:00,Delivered,s,s,s,s,s
105,S5,de,2024-02-01,2024-02-02 10:00:00,Delivered,s,s,s,s,s
106,S6,de,2024-02-01,2024-02-02 10:00:00,Delivered,s,s,s,s,s
107,S7,de,2024-02-01,2024-02-02 10:00:00,Delivered,s,s,s,s,s
"""
PAYMENT_CSV = """phone_number,URL,Amount,Status,Payment Amount
101,u1,1,clicked,100
101,u2,2,clicked,250
101,u1,3,payment_successful,100.0
102,u1,4,payment_successful,60
102,u1,5,clicked,60
103,u3,6,payment_failed,75
103,u4,7,payment_failed,85
104,u5,8,clicked,10
105,u6,9,clicked,10
107,u7,10,clicked,
107,u7,11,payment_failed,
108,u8,12,clicked,10
"""
FIRST_IMPORTS_CSV = 'phone_number,id,name\n101,S1,Ada\n102,S2,"Bo, Jr."\n104,S4,Dee\n'
LATER_IMPORTS_CSV = """id,name,phone_number,batch
S1,Ada again,101,2
S3,Cy,103,2
V7,Eli,105,2
S6,Flo,106,2
S7,Gus,999,2
"""
REPORT_HEADER = (
    "phone_number,name,language,requested_on,sent_on,delivery_status,duration,response_value,"
    "tag1,tag2,tag3,tag4,tag5,SMS Status,Clicked,payment_success,payment_failed,Payment Amount\n"
)
# Expected report for the files above, calculated manually.
REPORT_CSV = REPORT_HEADER + (
    "101,Ada,en,2024-01-01,2024-01-08 09:00:00,Reached,20,2,a,b,c,d,e,"
    "Delivered,2,Success,#N/A,100.00\n"
    "101,Ada,en,2024-01-01,2024-01-08 09:00:00,Reached,20,2,a,b,c,d,e,"
    "Delivered,1,#N/A,#N/A,250.00\n"
    '102,"Bo, Jr.",fr,2024-01-01,2024-01-07 09:00:00,Reached,30,1,a,b,c,d,,'
    "Undelivered,2,#N/A,#N/A,60.00\n"
    "103,Cy,en,2024-01-01,2024-01-06 09:00:00,Reached,40,1,a,b,c,d,e,"
    "Delivered,#N/A,#N/A,Failed,#N/A\n"
    "107,Gus,en,2024-01-01,2024-01-02 09:00:00,Reached,90,3,a,b,c,d,e,"
    "Delivered,1,#N/A,Failed,#N/A\n"
)

_DIRTY_VOICE_CSV = (
    VOICE_CSV + """101,V12,en,10/03/2024 02:30,31/01/2024 09:00,Reached,-3
101,V13,en,2024-03-10 02:30:00,01/02/2024 09:00,Reached,007,"1,2"," a ","b
b"

102,V14,NA,30/02/2024 09:00,pending,Reached,12s,1,a,b,c,d,e,surplus
103,V15,en,0000-01-01 00:00:00,2024-01-06 24:00:00,Reached,1234567890123456789
103,V16,en,2024-1-6 09:00:00,"2024-01-06 09:00:00
",Reached,+1
105,V17,en,,05/01/2024 09:00,Reached,1.0
109,V18,en,,,Reached
,V19,en,,2024-01-06 09:00:00,Reached
"""
)
_DIRTY_PAYMENT_CSV = PAYMENT_CSV + """101,u2,0.005,clicked,"1,250.00"
101,u2,-0.005,clicked,19.995
101,u2,1e3,clicked,-0.001
101,,1234567890123456,clicked,pending
102,u9,.5,,5.
103,u3, 5,payment_successful,+5
"""


def make_edge_case_files():
    """Build ``export_files`` rows covering valid edge-case runs and each failure mode."""
    voice = ("voice", "v.csv", VOICE_CSV)
    sms = ("sms", "s.csv", SMS_CSV)
    payment = ("payment", "p.csv", PAYMENT_CSV)
    imports = ("imports", "i.csv", FIRST_IMPORTS_CSV)
    runs = [
        [voice, sms, payment, imports, ("imports", "j.csv", LATER_IMPORTS_CSV)],
        [
            ("voice", "v.2.CSV", "\ufeff" + _DIRTY_VOICE_CSV.replace("\n", "\r\n")),
            ("sms", "s é.XLSX", csv_to_workbook(SMS_CSV)),
            ("payment", "p.csv", _DIRTY_PAYMENT_CSV),
            (
                "payment",
                "more.csv",
                "Status,URL,Amount,phone_number,URL\nclicked,u1,1,101,u2",
            ),
            ("imports", "skipped.xls", FIRST_IMPORTS_CSV),
            ("imports", "j.xlsx", csv_to_workbook(LATER_IMPORTS_CSV)),
            ("imports", "no names.csv", "id,phone_number\nS2,102\n,\n,\nS0,\n"),
        ],
        [("voice", "v.csv", VOICE_CSV.splitlines()[0]), sms, payment, imports],
        [voice, sms, payment],
        [
            voice,
            ("sms", "s.csv", SMS_CSV.replace("msg_id", "MSG_ID")),
            payment,
            imports,
        ],
        [
            voice,
            sms,
            payment,
            imports,
            ("imports", "no id.csv", "phone_number,name,z,a\n5,Ed\n"),
        ],
        [voice, sms, payment, imports, ("fax", "f.csv", SMS_CSV)],
        [
            ("voice", "v.txt", VOICE_CSV),
            ("sms", "s.csv", SMS_CSV.encode("utf-16")),
            ("payment", "p.xlsx", csv_to_workbook(PAYMENT_CSV)[:700]),
            ("imports", "empty.csv", ""),
            ("imports", "blank.csv", "\ufeff\n\r\n"),
            ("imports", "lost.csv", None),
            ("imports", "lost.txt", None),
            ("imports", "text.xlsx", FIRST_IMPORTS_CSV),
            ("imports", "cut.csv", 'phone_number,id,name\n1,S1,"Bo, J'),
            ("imports", "csv", FIRST_IMPORTS_CSV),
        ],
    ]
    return [
        {
            "file_id": 100 * run_id + file_index,
            "run_id": run_id,
            "kind": kind,
            "file_name": name,
            "content": content.encode() if isinstance(content, str) else content,
        }
        for run_id, files in enumerate(runs, 1)
        for file_index, (kind, name, content) in enumerate(files)
    ]


def csv_to_workbook(csv_text):
    """Convert CSV text to an XLSX workbook of inline strings, omitting empty cells."""
    return make_workbook(
        [
            "".join(
                f'<c r="{chr(ord("A") + column)}{row_number}" t="inlineStr">'
                f'<is><t xml:space="preserve">{escape(cell)}</t></is></c>'
                for column, cell in enumerate(row)
                if cell
            )
            for row_number, row in enumerate(csv.reader(io.StringIO(csv_text)), 1)
        ]
    )


def make_workbook(rows, shared_strings=(), counts_from_1904=False):
    """Build an XLSX workbook whose first tab, stored as ``sheet2.xml``, holds the given row XML.

    Cell styles 1 and 2 are date formats; 3 and 4 are number formats.
    """
    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_namespace = f"{base_uri}/officeDocument/2006/relationships"

    def build_relationships_xml(*entries):
        entries_xml = "".join(
            f'<Relationship Id="r{index}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(entries)
        )
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{entries_xml}</Relationships>'

    def build_sheet_xml(rows):
        rows_xml = "".join(f"<row>{row}</row>" for row in rows)
        return f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"

    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 22, 164, 4, 165)
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><workbookPr date1904="{counts_from_1904:d}"/>'
            '<sheets><sheet name="Data" sheetId="2" r:id="r1"/>'
            '<sheet name="About" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": build_sheet_xml(['<c r="A1"><v>0</v></c>']),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def read_csv_folder_text(folder):
    """Concatenate a folder's CSV part files in filename order under their shared header."""
    parts = [
        path.read_bytes().decode().partition("\n")
        for path in sorted(folder.glob("*.csv"))
    ]
    (header,) = {header for header, _, _ in parts}
    return header + "\n" + "".join(rows for _, _, rows in parts)


def parse_csv_rows(text):
    return list(csv.reader(io.StringIO(text, newline="")))
