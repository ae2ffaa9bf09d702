"""Tests for PDF and XLSX text extraction. The corrupt files are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from storefolio.sources.pdf import pdf_text
from storefolio.sources.xlsx import xlsx_text
from tests.helpers import pdf, make_pdf_from_streams, make_xlsx


@given(st.text(st.characters(codec="cp1252")), st.booleans())
def test_pdf_text_round_trips(text, compress):
    assert pdf_text(pdf(text, compress)) == text


@pytest.mark.parametrize(
    ("stream", "text"),
    [
        (rb"BT (caf\351 \(a\) \\ \101\60x\tb) Tj ET", "café (a) \\ A0x\tb"),
        (
            b"BT (a (nested) pair) Tj (split \\\nline) ' ET",
            "a (nested) pair\nsplit line",
        ),
        (b"BT [(ker) -20 (ned)] TJ <4869 2> Tj ET", "kerned\nHi "),
        (
            b"/Span << /Alt (not shown) >> BDC % (nor this) Tj\nBT (shown) Tj ET",
            "shown",
        ),
        (b"BI /W 1 ID (\xff) Tj EI BT (after the image) Tj ET", "after the image"),
        (
            b"BT (endstream endobj 9 0 obj /Root) Tj ET",
            "endstream endobj 9 0 obj /Root",
        ),
    ],
)
def test_decodes_pdf_strings(stream, text):
    assert pdf_text(make_pdf_from_streams(stream)) == text


def test_pdf_pages_follow_page_tree_order():
    assert (
        pdf_text(make_pdf_from_streams(b"(one) Tj", b"", b"(two) Tj", compress=True))
        == "one\ntwo"
    )


def test_cyclic_page_tree_is_rejected():
    with pytest.raises(ValueError, match="page tree"):
        pdf_text(pdf("text").replace(b"[3 0 R]", b"[2 0 R]"))


def test_xlsx_cells_are_read_in_column_order():
    rows_xml = (
        '<row><c r="AA1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1"><v>7</v></c><c r="D1"/></row><row/>'
        '<row><c r="A3" t="inlineStr"><is><r><t> a &lt; </t></r><r><t>b</t></r></is></c></row>'
    )
    assert xlsx_text(make_xlsx(rows_xml, shared=["R&D", ""])) == "7 R&D\n\n a < b"
