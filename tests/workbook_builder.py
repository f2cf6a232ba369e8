"""Builders for small XLSX test files, and a simple reference reader."""

import html
import io
import re
import zipfile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(sheets, shared_strings=True):
    """Build XLSX bytes from {sheet name: rows}. A leading "#" marks an error cell and a leading "<" marks raw XML."""
    strings = []

    def render_cell(address, value):
        if value is None:
            return ""
        if not isinstance(value, str):
            type_attr = ' t="b"' if isinstance(value, bool) else ""
            return f'<c r="{address}"{type_attr}><v>{value + 0}</v></c>'
        if value.startswith("<"):
            return value
        if value.startswith("#"):
            return f'<c r="{address}" t="e"><v>{value}</v></c>'
        strings.append(f'<t xml:space="preserve">{html.escape(value)}</t>')
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{strings[-1]}</is></c>'

    def render_row(row_number, values):
        cells = [
            render_cell(f"{chr(ord('A') + column_index)}{row_number}", value)
            for column_index, value in enumerate(values)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    buffer, sheets_xml = io.BytesIO(), ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/strings.xml"/>'
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            # Number the ZIP members in reverse so readers cannot rely on file names for sheet order.
            member = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(rows, 1)
                if values
            )
            archive.writestr(
                f"xl/{member}",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
            sheets_xml += f'<sheet name="{name}" sheetId="{9 - sheet_index}" r:id="r{sheet_index}"/>'
            rels_xml += f'<Relationship Id="r{sheet_index}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{member}"/>'
        archive.writestr(
            "xl/strings.xml",
            f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{text}</si>' for text in strings)}</sst>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
    return buffer.getvalue()


def build_respiration_workbook(jars, readings):
    header = ["jar_ID", "unique_ID", "pedon_id", "horizon", "soil_g", "soil_c"]
    return build_workbook(
        {"notes": [], "jars": [header, *jars], "standards": [], "CO2": readings}
    )


def build_single_jar_workbook(*daily_co2_ml):
    days = range(1, len(daily_co2_ml) + 1)
    return build_respiration_workbook(
        [[1, 7, 3, "a", 10, 0.2]], [["jar_ID", *days], [1, *daily_co2_ml]]
    )


def reference_read_workbook(content):
    """Parse a test dataset workbook into {sheet name: {(row, column): (cell type, value)}}, or {} if corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return {}
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    strings = re.findall(
        r"<t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    members = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="(.*?)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        cells = sheets[html.unescape(name)] = {}
        pattern = r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>.*?<(?:v|t[^>]*)>(.*?)</[vt]>'
        for column_letter, row, cell_type, value in re.findall(
            pattern, parts[f"xl/{members[rel_id]}"], re.S
        ):
            value = (
                html.unescape(strings[int(value)] if cell_type == "s" else value)
                if cell_type
                else float(value)
            )
            cells[int(row), ord(column_letter) - 64] = {"": "number", "e": "error"}.get(
                cell_type, "text"
            ), value
    return sheets
