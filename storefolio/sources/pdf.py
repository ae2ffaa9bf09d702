"""Text extraction for simple PDF files: uncompressed or Flate content streams with Windows-1252 strings.

Anything more complex, such as embedded font encodings, encryption or scans, requires a caller-supplied decoder.
"""

import re
import zlib
from collections.abc import Iterator

OBJECT_START_PATTERN = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b")
HEADER_END_PATTERN = re.compile(rb"\bstream\r?\n|\bendobj\b")
DIRECT_LENGTH_PATTERN = re.compile(rb"/Length\s+(\d+)\b(?!\s+\d+\s+R)")
INDIRECT_REFERENCE_PATTERN = re.compile(rb"(\d+)\s+\d+\s+R\b")
CONTENT_TOKEN = re.compile(
    rb"""(?P<literal>\() | <(?P<hex>[0-9A-Fa-f\s]*)>
    | << | %[^\r\n]* | /[^\s()<>\[\]/%]* | \bID\s.*?\sEI\b  # skipped: dictionaries, comments, names, inline images
    | (?P<operator>[A-Za-z'"*]+)""",
    re.DOTALL | re.VERBOSE,
)
STRING_ESCAPE_OR_PAREN = re.compile(rb"\\.|[()]", re.DOTALL)
ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)

# String escapes and text-showing operators of the PDF format.
ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
SHOW_OPERATORS = (b"Tj", b"TJ", b"'", b'"')

Objects = dict[int, tuple[bytes, bytes]]


def pdf_text(content: bytes) -> str:
    """Extract one line per displayed string, in page and drawing order. Raise ``ValueError`` for a corrupt file."""
    if not content.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    if not content.rstrip(b" \t\r\n\0").endswith(b"%%EOF"):
        raise ValueError("the PDF file is cut short")
    objects = _parse_objects(content)
    lines = []
    for page in _iter_pages(
        objects, _parse_references(content[content.rfind(b"/Root") :], b"Root")
    ):
        lines.extend(
            _extract_text_strings(
                b"\n".join(
                    _decompress_stream(*objects[obj_num])
                    for obj_num in _parse_references(page, b"Contents")
                )
            )
        )
    return b"\n".join(lines).decode("cp1252", errors="replace")


def _parse_objects(content: bytes) -> Objects:
    """Map each object number to its dictionary and stream. Later revisions override earlier ones."""
    objects, position = {}, 0
    while (start := OBJECT_START_PATTERN.search(content, position)) and (
        end := HEADER_END_PATTERN.search(content, start.end())
    ):
        header = content[start.end() : end.start()]
        position = end.end()
        if end[0] != b"endobj":
            length_match = DIRECT_LENGTH_PATTERN.search(header)
            position = (
                position + int(length_match[1])
                if length_match
                else content.index(b"endstream", position)
            )
        objects[int(start[1])] = header, content[end.end() : position]
    return objects


def _parse_references(header: bytes, key: bytes) -> list[int]:
    match = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", header)
    return (
        [int(obj_num) for obj_num in INDIRECT_REFERENCE_PATTERN.findall(match[1])]
        if match
        else []
    )


def _iter_pages(objects: Objects, roots: list[int]) -> Iterator[bytes]:
    stack, visited = roots[::-1], set()
    while stack:
        obj_num = stack.pop()
        if obj_num in visited or obj_num not in objects:
            raise ValueError("the PDF page tree is broken")
        visited.add(obj_num)
        header = objects[obj_num][0]
        stack.extend(
            reversed(
                _parse_references(header, b"Pages") + _parse_references(header, b"Kids")
            )
        )
        yield header


def _decompress_stream(header: bytes, stream: bytes) -> bytes:
    filters = re.findall(rb"/(\w+Decode)\b", header)
    if filters not in ([], [b"FlateDecode"]):
        raise ValueError("a PDF page uses an unsupported filter")
    return zlib.decompress(stream) if filters else stream


def _extract_text_strings(stream: bytes) -> Iterator[bytes]:
    operands, position = [], 0
    while token := CONTENT_TOKEN.search(stream, position):
        position = token.end()
        if token.lastgroup == "literal":
            end = _find_closing_paren(stream, position)
            operands.append(ESCAPE.sub(_decode_escape, stream[position:end]))
            position = end + 1
        elif token.lastgroup == "hex":
            digits = b"".join(token["hex"].split()).decode()
            operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token.lastgroup == "operator":
            if token[0] in SHOW_OPERATORS:
                yield b"".join(operands)
            operands = []


def _find_closing_paren(stream: bytes, start: int) -> int:
    depth = 1
    for match in STRING_ESCAPE_OR_PAREN.finditer(stream, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if depth == 0:
            return match.start()
    raise ValueError("a PDF string is not closed")


def _decode_escape(escape: re.Match) -> bytes:
    code = escape[1]
    return (
        bytes([int(code, 8) % 256])
        if code[:1] in b"01234567"
        else ESCAPES.get(code, code)
    )
