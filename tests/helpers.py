"""Helpers for building test tables and files, comparing results and inspecting query execution."""

import io
import json
import re
import uuid
import zipfile
import zlib
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from storefolio.plans.sqltext import build_sql_query
from storefolio.session import temporary_settings
from storefolio.sources.schemas import SCHEMAS

START_TIME = datetime(2026, 1, 1)
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

INPUT_TABLES = (
    "library_changes library_folders site_groups site_users docs_perms staged_files file_hashes docs_chunks "
    "doc_classify_raw doc_extract_raw search_requests questions concept_requests mailed_letters letter_reviews "
    "task_history"
).split()

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def append_rows(data_dir, name, rows):
    """Append rows, given as tuples in column order, to a table as a new Parquet file."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    table_path = Path(data_dir) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_path / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_change(change_id, file_id, path, content, minute=None, deleted=False):
    return (
        change_id,
        file_id,
        path,
        START_TIME + timedelta(minutes=change_id if minute is None else minute),
        deleted,
        content,
    )


def make_staged_file(path, text):
    return path, START_TIME, text


def chunk(chunk_id, file_id, path, text="text", embedding=None, metadata=None):
    metadata = metadata or json.dumps({"id": file_id, "fullName": path})
    return (
        chunk_id,
        (path or "store-0").split("/")[0],
        metadata,
        0,
        text,
        START_TIME + timedelta(hours=chunk_id),
        embedding,
    )


def make_classification(file_id, doc_type, path=None, name="a.pdf"):
    return file_id, name, path or f"{file_id}_a.pdf", doc_type, None, START_TIME


def extracted(file_id, doc_type, payload, error=None, name="a.pdf", path=None):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return (
        file_id,
        name,
        path or f"{file_id}_a.pdf",
        doc_type,
        text,
        None,
        error,
        "v1",
        START_TIME + timedelta(seconds=90.5),
    )


def make_request(
    request_id, service, query, limit=5, where=None, embedding=None, columns=None
):
    columns = columns or ["chunk" if service == "chunks" else "search_text"]
    return (
        request_id,
        service,
        json.dumps(
            {"query": query, "columns": columns, "limit": limit, "filter": where}
        ),
        embedding,
    )


def make_pdf_from_streams(*streams, compress=False):
    """Build a PDF with one page per content stream, stored in reverse so readers must follow the page tree."""
    page_ids = [3 + 2 * i for i in range(len(streams))]
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    objects[2] = b"<< /Type /Pages /Kids [%b] >>" % b" ".join(
        b"%d 0 R" % page_id for page_id in page_ids
    )
    for page_id, stream in reversed(list(zip(page_ids, streams))):
        data, filter_entry = (
            (zlib.compress(stream), b"/Filter /FlateDecode")
            if compress
            else (stream, b"")
        )
        objects[page_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            page_id + 1
        )
        objects[page_id + 1] = b"<< /Length %d %b >>\nstream\n%b\nendstream" % (
            len(data),
            filter_entry,
            data,
        )
    body = b"".join(b"%d 0 obj\n%b\nendobj\n" % item for item in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def pdf(text, compress=False):
    escaped = (
        text.encode("cp1252")
        .replace(b"\\", b"\\\\")
        .replace(b"(", b"\\(")
        .replace(b")", b"\\)")
    )
    return make_pdf_from_streams(
        b"\n".join(b"BT /F1 10 Tf (%b) Tj ET" % line for line in escaped.split(b"\n")),
        compress=compress,
    )


def make_xlsx(rows_xml, shared=()):
    """Build a workbook whose first sheet contains the given rows but is not the first sheet file in the archive."""
    parts = {
        "xl/workbook.xml": '<workbook xmlns:r="links"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": (
            '<all><one Id="a" Target="worksheets/sheet1.xml"/><one Id="b" Target="worksheets/sheet2.xml"/></all>'
        ),
        "xl/worksheets/sheet1.xml": "<worksheet><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="main"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": "<sst>"
        + "".join(f"<si><t>{escape(text)}</t></si>" for text in shared)
        + "</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = (
            [*table.glob("*.parquet"), *table.glob("key_bucket=*/*.parquet")]
            if table.is_dir()
            else [table]
        )
        if files:
            conn.read_parquet(
                list(map(str, files)), hive_partitioning=False
            ).create_view(table.stem)
    return conn


def run_sql(data_dir, name):
    """Run the named library query in DuckDB on the tables in ``data_dir`` and return its column names and rows."""
    with connect_duckdb(data_dir) as conn:
        result = conn.execute(build_sql_query(name))
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats and making lists hashable."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        return round(value, 9) if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_matches_sql(actual_df, data_dir, name):
    columns, rows = run_sql(data_dir, name)
    assert actual_df.columns == columns
    assert to_multiset(actual_df.collect()) == to_multiset(rows)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the total size in bytes of the new shuffle files left on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    result = action()
    return result, sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def count_scanned_rows(df, column):
    """Count the rows output by Parquet scans that read ``column``. ``df`` must already have been executed."""

    def iter_scan_row_counts(plan):
        leaves = plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "AdaptiveSparkPlan":
                yield from iter_scan_row_counts(leaf.executedPlan())
            elif leaf.nodeName().endswith("QueryStage"):
                yield from iter_scan_row_counts(leaf.plan())
            elif "parquet" in leaf.nodeName() and column in leaf.schema().fieldNames():
                yield leaf.metrics().apply("numOutputRows").value()

    return sum(iter_scan_row_counts(df._jdf.queryExecution().executedPlan()))


def count_table_scans(spark, action):
    """Run ``action`` and count its scans of each Parquet table, keyed by ``<directory name>/<table name>``."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()

    def iter_scala_seq(seq):
        return map(seq.apply, range(seq.size()))

    def get_last_execution_id():
        bus.waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_last_execution_id()
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        action()
    execution_ids = (
        i
        for i in range(previous_id + 1, get_last_execution_id() + 1)
        if store.execution(i).isDefined()
    )
    plan_text = "\n".join(
        node.desc()
        for i in execution_ids
        for node in iter_scala_seq(store.planGraph(i).allNodes())
    )
    return Counter(re.findall(r"FileScan parquet .*?/(\w+/\w+)\.parquet", plan_text))
