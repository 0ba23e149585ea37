"""Test HTML table parsing using synthetic pages, several of which are deliberately malformed."""

from html import unescape
from html.parser import HTMLParser

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.functions.markup import decode_entities, extract_table_html
from tallyhouse.plans.schedules.jobs import extract_html_tables
from tallyhouse.sources import html_tables
from tests.awkward_tables import make_table_page
from tests.support import (
    SAMPLE_DIR,
    arrow_to_rows,
    assert_maps,
    assert_rows,
    make_df,
    get_physical_plan,
)


class ReferenceTableParser(HTMLParser):
    """Reference implementation that parses a table with Python's built-in HTML parser."""

    def __init__(self, table_id):
        super().__init__()
        self.table_id, self.state = table_id, "before"
        self.sections = {"thead": [], "tbody": []}
        self.section = None
        self.cell = None

    def handle_starttag(self, tag, attributes):
        attributes = dict(attributes)
        if tag == "table" and self.state == "before":
            self.state = (
                "inside" if self.table_id in (None, attributes.get("id")) else "before"
            )
        elif self.state == "inside" and tag in self.sections:
            self.section = self.sections[tag]
        elif self.section is not None and tag == "tr":
            self.section.append([])
        elif self.section is not None and tag in ("td", "th"):
            span = attributes.get("colspan", "1")
            self.cell, self.span = "", max(int(span), 1) if span.isdigit() else 1

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None:
            self.section[-1] += [self.cell.strip() or None] * self.span
            self.cell = None
        elif tag in self.sections:
            self.section = None
        elif tag == "table" and self.state == "inside":
            self.state = "after"


def expected_cells(url, page, table_id):
    parser = ReferenceTableParser(table_id)
    parser.feed(page or "")
    headers = dict(enumerate((parser.sections["thead"] or [[]])[-1]))
    rows = [row for row in parser.sections["tbody"] if row]
    cells = [
        (url, row_no, col_no, headers.get(col_no), cell, False)
        for row_no, row in enumerate(rows, 1)
        for col_no, cell in enumerate(row)
    ]
    return cells or [(url, 0, 0, None, None, True)]


DECOY_PAGE = make_table_page(["no"], [["no"]])
TRICKY_PAGES = [
    None,
    "",
    "<table id=games><thead><tr><th>only this</th></tr></thead><tbody><tr></tr></tbody></table>",
    f"<!-- {DECOY_PAGE} --><script>'{DECOY_PAGE}'</script>"
    + make_table_page(["a"], [["1 < 2", "a<!-- b -->c"]]),
    make_table_page(["x"], [["x"]], "games_playoffs")
    + make_table_page(["y"], [["y"]], "GAMES")
    + DECOY_PAGE,
    DECOY_PAGE.replace(" id=", " data-id=")
    + DECOY_PAGE.replace(' id="games"', " title=' id=\"games\"'"),
    """<TABLE title="a > b" hidden ID = 'games'>
       <THEAD><TR><TH colspan=3>over</TH></TR><TR><TH COLSPAN='2'>A</TH><TH></TH></TR></THEAD>
       <TBODY><TR class="x"><TD title='>'> <a href="?a=1&b=2">one</a>\n</TD> stray <TD>&nbsp;</TD>
       <TD colspan="0"> z </TD><TD colspan="x" data-colspan="4">&lt;b&gt;</TD></TR></TBODY>
       <tbody><tr></tr><tr><td colspan="2"><track>two<br/>lines</td></tr></tbody>
       <tfoot><tr><td>foot</td></tr></tfoot></TABLE>""",
    f"<table id='games'><tbody><tr><td>{'long <b>text</b> ' * 20_000}</td></tr></tbody></table>",
    make_table_page(["n"], [[str(n), "&amp;amp;"] for n in range(5000)]),
    "<table id=games><tbody><tr><td colspan='1500'>wide</td><td>last</td></tr></tbody></table>",
    """<p title='<table id="games">'><table id="games"><tbody><tr>
       <td title="<!--" alt='</table>' colspan="2">a="<!-- b -->"</td>
       <td>&nbsp12</td></tr></table>""",
]


def parse_pages(spark, pages, table_id="games"):
    pages_df = make_df(spark, "url int, html string", enumerate(pages))
    return html_tables.extract_tables(
        pages_df, extract_table_html(F.col("html"), table_id)
    )


def test_edge_case_pages_match_reference_parser(spark):
    cells = html_tables.explode_cells(parse_pages(spark, TRICKY_PAGES))
    expected = []
    for url, page in enumerate(TRICKY_PAGES):
        expected += expected_cells(url, page, "games")
    assert_rows(
        cells.select("url", "row_no", "col_no", "header", "cell", "failed"), expected
    )


def test_sample_pages_match_reference_parser_without_python_udfs(spark):
    expected = set()
    for page in pq.read_table(f"{SAMPLE_DIR}/schedule_pages.parquet").to_pylist():
        table_id = "games" if page["sport"] == "football" else None
        table_id = "attendance" if page["page_kind"] == "attendance" else table_id
        expected.update(expected_cells(page["url"], page["html"], table_id))
    cells = extract_html_tables(spark, SAMPLE_DIR)
    assert "Python" not in get_physical_plan(cells)
    actual = arrow_to_rows(cells.toArrow())
    assert len(actual) == len(expected) and set(actual) == expected


def test_many_unterminated_tags_are_parsed_in_linear_time(spark):
    links = "<a " * 100_000
    page = "<table " * 100_000 + make_table_page(
        ["x"], [["1", links + "<td " * 100_000]]
    )
    cells = html_tables.explode_cells(parse_pages(spark, [page]))
    assert_rows(cells.select("cell"), [("1",), (links.strip(),)])


def test_decode_entities_matches_html_unescape(spark):
    texts = [
        "&Eacute;&eacute; &ccaron; &apos; &amp;lt; &nbsp x",
        "&#39;&#x27;&#X1F600;&#128512; &#150; &#065",
        "&#0; &#xD800; &#99999999999999999999; &#xFFFFFFFFFFFFFFFFFFFF;",
        "&nbsp12 &copy2020; &notit; &notin; &ampere",
        "AT&T & &; &#; &#x; &unknown; &",
    ]
    assert_maps(
        spark, "string", decode_entities, {text: unescape(text) for text in texts}
    )


def test_data_row_numbering_skips_header_rows(spark):
    tables = parse_pages(spark, [make_table_page(["a", "b"], [["a"], ["x", "1"]])])
    assert_rows(
        html_tables.explode_data_rows(tables).select("row_no", "cells"),
        [(1, ["x", "1"])],
    )
    all_rows = html_tables.explode_rows(tables)
    assert_rows(all_rows.select("row_no", "has_data"), [(1, False), (2, True)])


def test_unsectioned_table_header_ends_at_first_row_with_data_cell(spark):
    page = """<table><tr><th>only a header</th></tr></table>
        <!-- <table><tr><td>no</td></tr></table> -->
        <table><tr><th colspan=2>over</th></tr><tr><th>a</th></tr><tr></tr>
        <tr><th>1</th><td>2</td></tr><tr><th>a</th></tr></table>
        <TABLE><TR><TD>x</TD></TR></TABLE>"""
    pages = make_df(
        spark, "url int, html string", [(1, page), (2, None), (3, "<table></table>")]
    )
    cells = html_tables.explode_cells(html_tables.extract_unsectioned_tables(pages))
    assert_rows(
        cells.select("url", "table_no", "row_no", "col_no", "header", "cell", "failed"),
        [
            (1, 1, 1, 0, "a", "1", False),
            (1, 1, 1, 1, None, "2", False),
            (1, 1, 2, 0, "a", "a", False),
            (1, 2, 1, 0, None, "x", False),
            (2, 0, 0, 0, None, None, True),
            (3, 0, 0, 0, None, None, True),
        ],
    )


def test_column_mapping_preserves_extra_cells(spark):
    tables = parse_pages(
        spark, [make_table_page(["b", "a", "a", "a.1"], [["1", "2", "3", "4", "5"]])]
    )
    rows = html_tables.explode_rows(html_tables.with_column_names(tables))
    by_position = rows.select(*html_tables.cells_by_position(["x", "y", "z"]))
    assert_rows(by_position, [("1", "2", "3", '["4","5"]')])
    by_name = rows.select(*html_tables.cells_by_name(["a", "b", "a.1", "other"]))
    extra_cells = '[{"name":"a.1","cell":"4"},{"name":"Unnamed: 4","cell":"5"}]'
    assert_rows(by_name, [("2", "1", "3", None, extra_cells)])
