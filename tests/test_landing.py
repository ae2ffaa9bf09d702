"""Tests for classification and extraction: reruns, failure handling and custom components."""

import json
import logging

import pytest

from storefolio.operators.classify import Label, model_classifier
from storefolio.operators.extract import model_extractor
from storefolio.operators.forms import (
    RepeatingBlocks,
    Form,
    LabelledField,
    SectionField,
)
from storefolio.plans.landing import jobs
from storefolio.plans.structured.jobs import rebuild_derived
from storefolio.retail.documents import CLASSIFY_TASK, EXTRACT_TASKS
from storefolio.retail.landing import CLASSIFIED_TABLE, EXTRACTED_TABLE, DocumentReader
from storefolio.sources.tables import Tables
from tests.awkward import INCIDENT, INSPECTION, WORK_ORDER
from tests.helpers import (
    to_multiset,
    chunk,
    make_classification,
    run_sql,
    make_staged_file,
    write_tables,
)

TEXTS = {"a": INSPECTION, "b": WORK_ORDER.replace("HIGH", "SOON"), "c": "A memo"}


@pytest.fixture
def input_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        docs_chunks=[
            chunk(i, file_id, "store-7/a.pdf") for i, file_id in enumerate(TEXTS)
        ],
        file_hashes=[(f"{file_id}-a.pdf", None) for file_id in TEXTS],
        staged_files=[
            make_staged_file(f"{file_id}_a.pdf", text)
            for file_id, text in (TEXTS | {"old": INCIDENT}).items()
        ],
        doc_classify_raw=[
            make_classification("old", "INCIDENT"),
            make_classification("lost", "INCIDENT"),
        ],
    )


@pytest.fixture
def output(spark, tmp_path):
    return Tables(spark, str(tmp_path / "out"))


def broken(*_):
    raise RuntimeError("the model is down")


def test_task_cycle_logs_failures_and_recovers(spark, input_dir, output):
    for reader in (DocumentReader(classifier=broken), DocumentReader(extractor=broken)):
        with pytest.raises(RuntimeError):
            jobs.run_task_cycle(spark, input_dir, output.folder, reader)
    assert to_multiset(
        jobs.run_task_cycle(spark, input_dir, output.folder).collect()
    ) == to_multiset(
        [
            ("INSPECTION", 0, 1, 0, 1, 1),
            ("MAINTENANCE", 0, 1, 0, 1, 1),
            ("INCIDENT", 0, 2, 1, 2, 2),
            ("UNKNOWN", 0, 0, 0, 1, 0),
        ]
    )

    history = sorted(output.read("task_history").collect())
    assert [row.run_id for row in history] == list(range(1, 16))
    assert [row.task_name for row in history] == [CLASSIFY_TASK, *EXTRACT_TASKS] * 3
    assert [row.state for row in history] == [
        "FAILED",
        *["SKIPPED"] * 4,
        "SUCCEEDED",
        *["FAILED"] * 4,
        *["SUCCEEDED"] * 5,
    ]
    assert (history[0].error_code, history[0].error_message) == (
        "RuntimeError",
        "the model is down",
    )


def test_in_place_task_cycle_is_idempotent(spark, input_dir):
    jobs.run_task_cycle(spark, input_dir, input_dir)
    rerun_rows = jobs.run_task_cycle(spark, input_dir, input_dir).collect()
    assert {(row.classified_added, row.extracted_added) for row in rerun_rows} == {
        (0, 0)
    }

    extractions = {
        row.file_id: row
        for row in Tables(spark, input_dir).read(EXTRACTED_TABLE).collect()
    }
    assert json.loads(extractions["a"].extracted)["findings"] == {
        "Severity": ["Critical", "Minor"],
        "Description": ["Freezer held 40°F overnight.", "Dusty shelf."],
        "Corrective Action": ["Stock thrown out.", None],
    }
    scores = json.loads(extractions["b"].scores)
    assert (scores["status"], scores["priority"]) == (1.0, 0.5)
    assert (extractions["lost"].extracted, extractions["lost"].extract_error) == (
        None,
        "file is not in the stage",
    )
    assert all(row.extract_ts and row.model_version for row in extractions.values())


def test_python_models_can_classify_and_extract(spark, input_dir, output):
    def classify(text, labels):
        return labels[0] if "memo" in text else "Something else"

    def extract(text, fields):
        return dict.fromkeys(fields, text), dict.fromkeys(fields, 0.9)

    reader = DocumentReader(
        labels=[Label("Memo", "MEMO", "")],
        classifier=model_classifier(lambda: classify),
        forms={"MEMO": Form((LabelledField("subject", "Subject"),))},
        extractor=model_extractor(lambda: extract, "echo-1"),
    )
    jobs.run_task_cycle(spark, input_dir, output.folder, reader)
    labels = {
        row.file_id: (row.doc_type, row.classify_label)
        for row in output.read(CLASSIFIED_TABLE).collect()
    }
    assert (labels["a"], labels["c"]) == (
        ("UNKNOWN", "Something else"),
        ("MEMO", "Memo"),
    )
    assert output.read(EXTRACTED_TABLE).select(
        "extracted", "scores", "model_version"
    ).collect() == [('{"subject": "A memo"}', '{"subject": 0.9}', "echo-1")]


def test_custom_schema_labels_and_headings_match_literally(spark, tmp_path):
    text = "Costx: 1\ncost ($).*: 2\nWhy?\nfirst\nsecond\n\\E[End]\nrest"
    form = Form(
        (
            LabelledField("cost", "Cost ($).*"),
            SectionField("why", "Why?"),
            SectionField("end", "\\E[End]"),
        )
    )
    result_df = jobs.extract_fields(
        spark, write_tables(tmp_path, staged_files=[make_staged_file("p", text)]), form
    )
    assert result_df.collect() == [("p", "2", "first second", "rest")]


def test_custom_schema_supports_repeating_blocks(spark, tmp_path):
    text = "Step 01 (open)\nUnlock\nthe door\nNote: key 4\nStep 002 (no head)\nStep 03 (done)"
    steps = RepeatingBlocks(
        "steps", r"Step [0-9]{2} \({}\)", ("state", "task", "note"), tail_label="Note"
    )
    result_df = jobs.extract_fields(
        spark,
        write_tables(tmp_path, staged_files=[make_staged_file("p", text)]),
        Form((steps,)),
    )
    assert result_df.first().steps == (
        ["open", "done"],
        ["Unlock the door", None],
        ["key 4 Step 002 (no head)", None],
    )


def test_scores_indicate_which_fields_were_extracted(spark, awkward_dir):
    expected = {}
    for job in (
        "extract_inspections",
        "extract_maintenance",
        "extract_incidents",
        "extract_planograms",
    ):
        columns, rows = run_sql(awkward_dir, job)
        for record in (dict(zip(columns, row)) for row in rows):
            file_id = record.pop("file_id")
            if "finding_index" in record:
                subfields = (
                    "severity",
                    "compliance_status",
                    "finding_description",
                    "corrective_action",
                )
                record = {
                    name.replace("finding_index", "findings"): record[name]
                    for name in record
                    if name not in subfields
                }
            if not record.pop("failed"):
                expected |= {
                    (file_id, name): value is not None for name, value in record.items()
                }

    scores = jobs.extraction_scores(spark, awkward_dir).collect()
    assert {(row.file_id, row.field_name): row.found for row in scores} == expected
    assert len(scores) == len(expected)
    assert all(0 < row.score <= 1 if row.found else row.score == 0 for row in scores)


def test_model_errors_are_recorded(spark, awkward_dir, output):
    jobs.apply_model(spark, awkward_dir, output.folder)
    errors = dict(
        output.read("model_outputs").select("relative_path", "model_error").collect()
    )
    assert errors["long_a.pdf"] == "ValueError: the text exceeds 5000 code points"
    assert errors["plain1_a.pdf"] is None


def test_rebuild_overwrites_existing_output(
    spark, input_dir, awkward_dir, output, caplog
):
    rebuild_derived(spark, awkward_dir, output.folder)
    with caplog.at_level(logging.INFO, "storefolio"):
        result_df = rebuild_derived(spark, input_dir, output.folder)
    assert "3 ingested documents" in caplog.text
    assert sorted(result_df.collect()) == [
        ("a", "INSPECTION", "7", 2, 2),
        ("b", "MAINTENANCE", "7", 1, 1),
        ("c", "UNKNOWN", None, 0, 0),
    ]
    assert output.read("incident_reports").isEmpty()
    assert output.below("findings_index").read("entries").count() == 3
