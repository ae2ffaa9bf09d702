"""Tests for the accuracy of trained models on held-out data."""

import json
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefolio.learning.concepts import ConceptModel, signature_embedder
from storefolio.learning.field_rules import FieldRules
from storefolio.operators.reshape import structured_table
from storefolio.plans.search.jobs import hybrid_search
from storefolio.retail.tables import MAINTENANCE_ORDERS
from storefolio.sources.tables import Tables
from tests.awkward import AUDIT, INSPECTION, WORK_ORDER
from tests.helpers import extracted


def make_synthetic_word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05}")


def embed_texts(model, texts):
    schema = "request_id bigint, query_text string"
    requests_df = model.vectors.sparkSession.createDataFrame(
        list(enumerate(texts)), schema
    )
    return [
        row.embedding for row in sorted(model.embed_requests(requests_df).collect())
    ]


def test_learns_field_rules_for_unknown_layout(spark, tmp_path):
    def make_example(number, town, fault):
        text = f"Auftrag A/{number} (Filiale {number % 7}) [offen]\nOrt = {town}\nMangel\n{fault}\nEnde\nGruß"
        label = {
            "code": f"A/{number}",
            "store": f"#{number % 7}",
            "town": town,
            "fault": fault.replace("\n", " "),
        }
        return text, json.dumps(label)

    rng = random.Random(4)
    towns = ["Ulm", "Bad Ems", "Hof"]
    faults = ["Tür klemmt", "Licht aus,\nseit Montag", "Rohr\ntropft"]
    examples = [
        make_example(rng.randrange(7777, 9999), rng.choice(towns), rng.choice(faults))
        for _ in range(40)
    ]
    fields = ["code", "store", "town", "fault", "never"]
    tables = Tables(spark, str(tmp_path))
    FieldRules.fit(
        spark.createDataFrame(examples, "text string, label string"), fields
    ).save(tables)

    unterminated_text = "Mangel\n" * 100_000
    texts = [
        make_example(12, "St. Goar", "Dach\nist\nundicht")[0],
        unterminated_text,
        "",
        None,
    ]
    test_df = spark.createDataFrame(texts, "string").toDF("text")
    assert FieldRules.load(tables).predict(test_df, fields).collect() == [
        ("A/12", "#5", "St. Goar", "Dach ist undicht", None),
        *[(None,) * 5] * 3,
    ]


def test_words_with_shared_context_have_similar_embeddings(spark, tmp_path):
    topics = [
        (["vermin", "rodent"], ["droppings", "traps", "gnawed", "bait"]),
        (["freezer", "chiller"], ["frost", "thawing", "compressor", "warm"]),
        (["ticket", "label"], ["price", "shelf", "till", "wrong"]),
    ]
    rng = random.Random(5)
    # A topic's two synonyms never co-occur in the same text.
    texts = [
        " ".join([rng.choice(synonyms), *rng.sample(context, 3)])
        for synonyms, context in topics
        for _ in range(60)
    ]
    tables = Tables(spark, str(tmp_path))
    train_df = spark.createDataFrame([*texts, None, "12"], "string").selectExpr(
        "value AS cue", "value AS text"
    )
    ConceptModel.fit(train_df, tables)

    queries = [*(word for synonyms, _ in topics for word in synonyms), "unheard", None]
    *known_embeddings, oov_embedding, null_embedding = embed_texts(
        ConceptModel.load(tables), queries
    )
    unit_vectors = known_embeddings / np.linalg.norm(
        known_embeddings, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    is_same_topic = np.kron(np.eye(3), np.ones((2, 2))) > 0
    assert (
        similarities[is_same_topic].min() > 0.4
        and similarities[~is_same_topic].max() < 0
    )
    assert oov_embedding is None and null_embedding is None


def test_learns_field_rules_for_many_layouts(spark):
    def make_example(number):
        text = f"Note\n{make_synthetic_word(number % 32)}: {make_synthetic_word(1000 + number)}\n{make_synthetic_word(100 + number % 32)}"
        return text, json.dumps({"town": make_synthetic_word(1000 + number)})

    train_df = spark.createDataFrame(
        map(make_example, range(320)), "text string, label string"
    )
    test_df = spark.createDataFrame(
        map(make_example, range(320, 384)), "text string, label string"
    )
    predictions = (
        FieldRules.fit(train_df, ["town"]).predict(test_df, ["town"]).collect()
    )
    assert [row.town for row in predictions] == [
        json.loads(row.label)["town"] for row in predictions
    ]


def test_category_embedding_matches_held_out_orders_that_omit_category_name(
    spark, sample_dir, tmp_path
):
    categories = ["HVAC", "Plumbing", "Electrical", "Refrigeration"]
    orders_df = structured_table(
        Tables(spark, sample_dir).read("doc_extract_raw"), MAINTENANCE_ORDERS
    )
    is_held_out = F.sha2("file_id", 256) < "4"
    train_df = orders_df.where(~is_held_out).selectExpr(
        "category AS cue", "problem_description AS text"
    )
    model = ConceptModel.fit(train_df, Tables(spark, str(tmp_path)))

    test_df = orders_df.where(is_held_out & F.col("category").isin(categories))
    paraphrases_df = test_df.where(
        "NOT contains(lower(problem_description), lower(category))"
    )
    rows = paraphrases_df.select(
        "category", signature_embedder(F.col("problem_description"))
    ).collect()
    category_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in embed_texts(model, categories)]
    )
    accuracy = np.mean(
        [
            categories[np.argmax(category_vectors @ vector)] == category
            for category, vector in rows
        ]
    )
    assert len(rows) >= 50 and accuracy >= 0.8
