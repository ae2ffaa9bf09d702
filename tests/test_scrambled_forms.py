"""Check classification and extraction of fuzzed forms against the line-by-line reference SQL."""

import random

import pytest

from storefolio.cli import get_all_jobs
from tests.awkward import TEXTS
from tests.helpers import (
    assert_matches_sql,
    make_classification,
    make_staged_file,
    write_tables,
)

DOC_TYPES = ("INSPECTION", "MAINTENANCE", "INCIDENT", "PLANOGRAM")
LINES = sorted(
    {
        line
        for _, text in TEXTS.values()
        for line in (text or "").split("\n")
        if len(line) < 100
    }
)
INSERTIONS = (
    " ",
    "\t",
    "\r",
    "\n",
    ":",
    "|",
    " -- ",
    "#",
    "]",
    "$",
    "\\",
    "\x0b",
    "\u00a0",
    "\u0130",
    "\u017f",
    "\u0663",
)


def make_fuzzed_line(rng):
    line = rng.choice([str, str, str.upper, str.lower])(rng.choice(LINES))
    while rng.random() < 0.3:
        position = rng.choice([0, len(line), rng.randint(0, len(line))])
        line = line[:position] + rng.choice(INSERTIONS) + line[position:]
    return line


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory):
    rng = random.Random(7)
    texts = [
        "\n".join(make_fuzzed_line(rng) for _ in range(rng.randrange(60)))
        for _ in range(3000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("scrambled"),
        staged_files=[
            make_staged_file(f"{i}_a.pdf", text) for i, text in enumerate(texts)
        ],
        doc_classify_raw=[
            make_classification(str(i), rng.choice(DOC_TYPES))
            for i in range(len(texts))
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "extract_inspections",
        "extract_maintenance",
        "extract_incidents",
        "extract_planograms",
        "extract_fields",
        "critical_stores_from_text",
    ],
)
def test_fuzzed_form_results_match_reference_sql(spark, scrambled_dir, name):
    assert_matches_sql(get_all_jobs()[name](spark, scrambled_dir), scrambled_dir, name)
