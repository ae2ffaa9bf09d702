"""Parse questions into structured requests for metrics or records.

Question tokens are joined to the vocabulary. When a noun matches several tables, the table with the highest evidence
score is selected, and its phrases determine the measure, dimensions and conditions. The parser has no grammar and
instead requires every token to be recognized: any other token is reported in ``unread``, and no metric may be returned
for its question.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once
from storefolio.operators.joins import with_hash_join_hint, bloom_filter_rows
from storefolio.operators.metrics import TableModel
from storefolio.questions import wording
from storefolio.questions.vocabulary import (
    DIMENSION,
    MANNER,
    MEASURE,
    MONTH,
    TABLE,
    TOPIC,
    VALUE,
    vocabulary,
)
from storefolio.session import checkpoint

QUERY_SYNTAX_WORDS = [
    *wording.FILLER_WORDS,
    *wording.GROUPING_WORDS,
    *wording.LISTING_WORDS,
    *wording.AGGREGATION_WORDS,
]


def interpret_questions(
    questions: DataFrame, records: DataFrame, models: Sequence[TableModel]
) -> DataFrame:
    """Add ``requests`` and ``unread`` columns to questions with a unique ``question_id`` and tokenized ``words``.

    One request is built for each table a question references, directly or through one of the table's phrases. It
    contains ``table_name``, ``measure_name``, ``dimensions``, ``conditions`` (name, values, is_negated) combined with
    AND, and the ``topic`` words that must all appear in a record's text.
    """
    phrase_columns = {"word": F.col("phrase")[0], "length": F.size("phrase")}
    phrases = checkpoint(vocabulary(records, models).withColumns(phrase_columns))
    words = questions.select(
        "question_id", "words", F.posexplode("words").alias("start", "word")
    )
    match = F.struct(
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        "role",
        "name",
        "value",
        "evidence",
    )
    precedence = F.array_position(
        F.lit([model.layout.name for model in models]), F.col("table_name")
    )
    # Spark estimates the exploded words at the size of the stored questions and would broadcast them without the hint.
    candidates = (
        bloom_filter_rows(words, phrases, ["word"])
        .join(with_hash_join_hint(phrases), "word")
        .where(F.slice("words", F.col("start") + 1, F.col("length")) == F.col("phrase"))
        .groupBy("question_id", "words", "table_name")
        .agg(F.collect_set(match).alias("matches"))
        .withColumn(
            "matches",
            evaluate_once(
                F.sort_array(
                    F.concat(
                        _drop_nested_matches(F.col("matches")),
                        _store_and_period_matches(),
                    )
                )
            ),
        )
        .withColumn("negations", evaluate_once(_negations()))
        .withColumn("request", evaluate_once(_build_request(models)))
        .select(
            "question_id",
            (-_evidence_score()).alias("weakness"),
            precedence.alias("precedence"),
            "matches",
            "request",
            _consumed_word_positions(models).alias("read"),
        )
    )
    candidate = F.when(F.col("weakness") < 0, F.struct(candidates.columns[1:]))
    ranked = candidates.groupBy("question_id").agg(
        F.sort_array(F.collect_list(candidate)).alias("readings")
    )
    selected = ranked.select(
        "question_id", F.filter("readings", _has_own_subject).alias("readings")
    )

    def is_unrecognized(word: Column, at: Column) -> Column:
        is_consumed = F.coalesce(
            F.array_contains(F.flatten("readings.read"), at), F.lit(False)
        )
        return (
            ~is_consumed
            & ~word.isin(QUERY_SYNTAX_WORDS)
            & wording.extract_prefixed_number("(?:top|store)", word).isNull()
        )

    output_columns = {
        "requests": F.col("readings.request"),
        "unread": F.array_distinct(F.filter("words", is_unrecognized)),
    }
    return (
        questions.join(selected, "question_id", "left")
        .withColumns(output_columns)
        .drop("readings")
    )


def _has_own_subject(reading: Column, rank: Column) -> Column:
    """Check whether a candidate ranks first or references its table by a word no higher-ranked candidate uses."""
    prior_matches = F.filter(
        F.flatten(F.slice("readings", 1, rank)["matches"]),
        lambda match: match["role"] != TOPIC,
    )

    def is_unused_subject(match: Column) -> Column:
        return match["role"].isin(TABLE, MEASURE) & ~F.exists(
            prior_matches, lambda other: _covers_position(other, match["end"] - 1)
        )

    return (rank == 0) | F.exists(reading["matches"], is_unused_subject)


def _drop_nested_matches(matches: Column) -> Column:
    """The matches that no longer one covers: "non-compliant" is not also "compliant". A topic yields to any other."""

    def supersedes(outer: Column, inner: Column) -> Column:
        is_longer = outer["end"] - outer["start"] > inner["end"] - inner["start"]
        has_priority = is_longer | ((inner["role"] == TOPIC) & (outer["role"] != TOPIC))
        return (
            has_priority
            & (outer["start"] <= inner["start"])
            & (outer["end"] >= inner["end"])
        )

    return F.filter(
        matches,
        lambda inner: ~F.exists(matches, lambda outer: supersedes(outer, inner)),
    )


def _store_and_period_matches() -> Column:
    def parse_literal(word: Column, at: Column) -> Column:
        store = wording.extract_prefixed_number("store", word)
        period = F.when(
            F.get("words", at - 1).isin(wording.DATE_PREPOSITIONS),
            wording.parse_period(word),
        )
        name = F.when(store.isNull(), MONTH).otherwise("store_number")
        value = F.coalesce(store, period)
        fields = {
            "start": at,
            "end": at + 1,
            "role": F.lit(VALUE),
            "name": name,
            "value": value,
            "evidence": F.lit(0),
        }
        return F.struct(*(expr.alias(field) for field, expr in fields.items()))

    return F.filter(
        F.transform("words", parse_literal), lambda match: match["value"].isNotNull()
    )


def _evidence_score() -> Column:
    """Sum the evidence over all words, counting only the highest-weighted match for each word."""

    def max_evidence(_: Column, at: Column) -> Column:
        return F.array_max(
            F.filter("matches", lambda match: _covers_position(match, at))["evidence"]
        )

    return F.aggregate(
        F.array_compact(F.transform("words", max_evidence)),
        F.lit(0),
        lambda acc, score: acc + score,
    )


def _covers_position(match: Column, at: Column) -> Column:
    return (match["start"] <= at) & (at < match["end"])


def _matches_with_role(role: str) -> Column:
    return F.filter("matches", lambda match: match["role"] == role)


def _negations() -> Column:
    """Return the position and target column of each negation that directly precedes a value, ignoring connectors.

    A negation also applies to all later values of that column.
    """

    def parse_negation(word: Column, at: Column) -> Column:
        def is_next_value(match: Column) -> Column:
            words_between = F.slice(
                "words", at + 2, F.greatest(match["start"] - at - 1, F.lit(0))
            )
            return (match["start"] > at) & F.forall(
                words_between, lambda other: other.isin(wording.NEGATION_CONNECTORS)
            )

        name = F.when(
            word.isin(wording.NEGATION_WORDS),
            F.get(F.filter(_matches_with_role(VALUE), is_next_value), 0)["name"],
        )
        return F.struct(at.alias("at"), name.alias("name"))

    return F.filter(
        F.transform("words", parse_negation),
        lambda negation: negation["name"].isNotNull(),
    )


def _build_request(models: Sequence[TableModel]) -> Column:
    """Build the request struct. The measure defaults to the last noun's count, then to the table's first measure."""
    default_measures = (
        F.when(F.col("table_name") == model.layout.name, model.measures[0].name)
        for model in models
    )
    explicit_measure = F.get(_matches_with_role(MEASURE), 0)
    last_noun = F.try_element_at(_matches_with_role(TABLE), F.lit(-1))
    return F.struct(
        "table_name",
        F.coalesce(
            explicit_measure["name"], last_noun["name"], *default_measures
        ).alias("measure_name"),
        F.array_distinct(
            F.filter(_matches_with_role(DIMENSION), _follows_grouping_word)["name"]
        ).alias("dimensions"),
        _build_conditions().alias("conditions"),
        F.array_distinct(F.filter("words", _is_topic)).alias("topic"),
    )


def _follows_grouping_word(dimension: Column) -> Column:
    """Check whether a dimension follows a grouping word, or an "and" that continues a grouping.

    In a phrase like "which findings", the noun is the subject rather than a grouping dimension.
    """
    previous_word = F.get("words", dimension["start"] - 1)
    preceding_words = F.slice("words", 1, dimension["start"])
    continues_grouping = (previous_word == "and") & F.exists(
        preceding_words, lambda word: word.isin(wording.GROUPING_WORDS)
    )
    is_subject = F.exists(
        _matches_with_role(TABLE), lambda noun: noun["end"] == dimension["end"]
    )
    return previous_word.isin("by", "per", "each") | (
        (previous_word.isin(wording.GROUPING_WORDS) | continues_grouping) & ~is_subject
    )


def _build_conditions() -> Column:
    """Group the matched values of each column into IN and NOT IN conditions."""

    def condition_key(match: Column) -> Column:
        is_negated = F.exists(
            "negations",
            lambda neg: (neg["name"] == match["name"]) & (neg["at"] < match["start"]),
        )
        return F.struct(match["name"].alias("name"), is_negated.alias("is_negated"))

    def with_values(key: Column) -> Column:
        values = F.filter(
            _matches_with_role(VALUE), lambda match: condition_key(match) == key
        )["value"]
        return key.withField("values", F.sort_array(F.array_distinct(values)))

    return F.transform(
        F.sort_array(
            F.array_distinct(F.transform(_matches_with_role(VALUE), condition_key))
        ),
        with_values,
    )


def _is_topic(word: Column, at: Column) -> Column:
    """Check for an unknown word after a topic marker, or a type word before a table noun, as in "theft incidents"."""
    is_known = F.exists(
        "matches", lambda match: _covers_position(match, at) & (match["role"] != TOPIC)
    )
    follows_topic_marker = F.exists(
        F.slice("words", 1, at), lambda other: other.isin(wording.TOPIC_WORDS)
    )
    is_type = F.array_contains(
        _matches_with_role(TOPIC)["start"], at
    ) & F.array_contains(_matches_with_role(TABLE)["start"], at + 1)
    is_content_word = ~word.isin(
        *QUERY_SYNTAX_WORDS, *wording.TOPIC_WORDS, *wording.NEGATION_WORDS
    )
    return ~is_known & is_content_word & (follows_topic_marker | is_type)


def _consumed_word_positions(models: Sequence[TableModel]) -> Column:
    """Return the positions of the words consumed by the request."""
    request = F.col("request")
    date_columns = [model.layout.date for model in models]

    def is_used(match: Column) -> Column:
        name = match["name"]
        filter_columns = request["conditions"]["name"]
        is_column_used = F.array_contains(
            F.concat(request["dimensions"], filter_columns), name
        )
        is_date_used = name.isin(date_columns) & F.array_contains(filter_columns, MONTH)
        return (
            F.when(match["role"] == DIMENSION, is_column_used | is_date_used)
            .when(match["role"].isin(MEASURE, MANNER), name == request["measure_name"])
            .otherwise(match["role"] != TOPIC)
        )

    def position_if_consumed(word: Column, at: Column) -> Column:
        is_matched = F.exists(
            "matches", lambda match: _covers_position(match, at) & is_used(match)
        )
        is_topic_marker = word.isin(wording.TOPIC_WORDS) & (
            F.size(request["topic"]) > 0
        )
        is_topic = F.array_contains(request["topic"], word) | is_topic_marker
        return F.when(is_matched | is_topic | F.array_contains("negations.at", at), at)

    return F.array_compact(F.transform("words", position_if_consumed))
