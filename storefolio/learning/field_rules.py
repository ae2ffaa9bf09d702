"""A field extractor trained on previous extractions using wrapper induction (Kushmerick, 2000).

Each labelled value is located in its text, and candidate rules are generated from its left context and right delimiter.
The candidates with the highest support per field are evaluated on all examples, and a decision list (Rivest, 1987) is
built from the outcome counts. This repeats on the uncovered examples until no reliable rule remains, so rare layouts
also get rules. No labels, headings or layouts are hard-coded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once, sql_string
from storefolio.functions.jsontext import is_object, get_variant_value, with_parsed_json
from storefolio.learning.splits import TEST, data_split
from storefolio.operators.extract import with_lines
from storefolio.operators.joins import broadcast_if_small
from storefolio.session import checkpoint, rebalance_and_checkpoint
from storefolio.sources.tables import Tables, create_literal_df

RULES_TABLE = "field_rules"
RULES_SCHEMA = (
    "field string, precedence int, pattern string, prefix string, is_upper boolean"
)
RULE_COLUMNS = ("pattern", "prefix", "is_upper")

CONTEXT_WORDS = (1, 2)
MIN_PRECISION = 0.7
# A single supporting example is not enough for a rule to reach MIN_PRECISION after smoothing.
MIN_SUPPORT = 2
# Initial number of candidate rules evaluated per field. The limit doubles whenever none reaches MIN_PRECISION.
RULES_PER_TRIAL = 20


def labelled_documents(
    staged: DataFrame, classified: DataFrame, extracted: DataFrame, doc_type: str
) -> DataFrame:
    """Return the staged texts of ``doc_type``, each with its minimum valid payload as ``label`` and its ``data_split``."""
    matches_type = F.col("doc_type") == doc_type
    payloads = with_parsed_json(
        extracted.where(matches_type), "extracted", "payload"
    ).where(is_object("payload"))
    combined = (
        classified.where(matches_type)
        .select(F.col("staged_file_path").alias("relative_path"))
        .unionByName(
            payloads.select("relative_path", "extracted"), allowMissingColumns=True
        )
    )
    labels = (
        combined.groupBy("relative_path")
        .agg(
            F.min("extracted").alias("label"),
            F.bool_or(F.isnull("extracted")).alias("is_classified"),
        )
        .where("is_classified")
    )
    texts = staged.where(F.isnotnull("text")).join(labels, "relative_path")
    return texts.select(
        "relative_path",
        data_split("relative_path", "label").alias("data_split"),
        "label",
        "text",
    )


@dataclass(frozen=True)
class FieldRules:
    """Learned field extraction rules, stored as dictionaries matching ``RULES_SCHEMA``."""

    rules: list[dict]

    @classmethod
    def fit(cls, examples: DataFrame, fields: Sequence[str]) -> "FieldRules":
        """Learn extraction rules for ``fields`` from examples with a ``text`` and a JSON ``label``."""
        labels = (
            F.struct(
                F.lit(name).alias("field"),
                get_variant_value("label", name).alias("value"),
            )
            for name in fields
        )
        documents = with_parsed_json(with_lines(examples), "label", "label").select(
            "lines", F.array(*labels).alias("known")
        )
        uncovered = rebalance_and_checkpoint(documents).select(
            "lines", F.inline("known")
        )
        rules: list[dict] = []
        while new_rules := _learn_rules(uncovered):
            rules += (
                {**rule, "precedence": precedence}
                for precedence, rule in enumerate(new_rules, start=len(rules))
            )
            predictions = (
                F.when(F.col("field") == name, _first_rule_match(new_rules, name))
                for name in fields
            )
            uncovered = checkpoint(uncovered.where(F.coalesce(*predictions).isNull()))
        return cls(rules)

    @classmethod
    def load(cls, tables: Tables) -> "FieldRules":
        """Load the rules written by ``save``."""
        return cls(
            [row.asDict() for row in tables.read(RULES_TABLE, RULES_SCHEMA).collect()]
        )

    def save(self, tables: Tables) -> None:
        """Overwrite the rules table with these rules."""
        tables.replace(
            RULES_TABLE,
            create_literal_df(tables.spark, self.rules, RULES_SCHEMA).coalesce(1),
        )

    def predict(self, documents: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Replace ``text`` with one column per field, extracted by the field's first matching rule."""
        rules = sorted(self.rules, key=itemgetter("precedence"))
        passthrough_cols = [column for column in documents.columns if column != "text"]
        return with_lines(documents).select(
            *passthrough_cols,
            *(_first_rule_match(rules, field).alias(field) for field in fields),
        )


def field_accuracy(predictions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the number of labelled test values and the exact-match accuracy for each field."""
    pairs = (
        F.struct(
            F.lit(name).alias("field"),
            get_variant_value("label", name).alias("known"),
            F.col(name).alias("predicted"),
        )
        for name in fields
    )
    test_pairs = with_parsed_json(
        predictions.where(F.col("data_split") == TEST), "label", "label"
    ).select(F.inline(F.array(*pairs)))
    is_correct = F.col("predicted").eqNullSafe(F.col("known")).cast("int")
    return (
        test_pairs.dropna(subset="known")
        .groupBy("field")
        .agg(F.count("*").alias("test_values"), F.avg(is_correct).alias("accuracy"))
    )


def _apply_rule_sql(pattern: str, prefix: str, is_upper: str) -> str:
    match_sql = rf"trim(replace(regexp_extract(lines, {pattern}, 1), '\n', ' '))"
    return f"({prefix} || get(array_remove(array(if({is_upper}, upper({match_sql}), {match_sql})), ''), 0))"


def _first_rule_match(rules: Sequence[dict], field: str) -> Column:
    rule_exprs = [
        _apply_rule_sql(
            sql_string(rule["pattern"]),
            sql_string(rule["prefix"]),
            str(rule["is_upper"]),
        )
        for rule in rules
        if rule["field"] == field
    ]
    return F.expr(f"coalesce({', '.join([*rule_exprs, 'string(NULL)'])})")


def _learn_rules(examples: DataFrame) -> list[dict]:
    """Learn decision lists from the highest-support candidate rules; empty only if none reaches ``MIN_PRECISION``."""
    support_counts = (
        _generate_candidate_rules(examples).groupBy("field", *RULE_COLUMNS).count()
    )
    frequent_rules = checkpoint(support_counts.where(F.col("count") >= MIN_SUPPORT))
    max_candidates = (
        frequent_rules.groupBy("field").count().select(F.max("count")).first()[0] or 0
    )
    support_window = Window.partitionBy("field").orderBy(F.desc("count"), *RULE_COLUMNS)
    ranked = frequent_rules.withColumn("place", F.row_number().over(support_window))
    n_evaluated, rank_limit = 0, RULES_PER_TRIAL
    while n_evaluated < max_candidates:
        rule_batch = ranked.where(F.col("place") <= rank_limit).where(
            F.col("place") > n_evaluated
        )
        candidates = rule_batch.groupBy("field").agg(
            F.sort_array(F.collect_list(F.struct("place", *RULE_COLUMNS))).alias(
                "rules"
            )
        )
        if rules := list(_build_decision_lists(_count_outcomes(examples, candidates))):
            return rules
        n_evaluated = rank_limit
        rank_limit = 2 * rank_limit
    return []


def _count_outcomes(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count examples by field and ``outcomes``, the list of matching rules and whether each is correct."""
    prediction_sql = _apply_rule_sql("rule.pattern", "rule.prefix", "rule.is_upper")
    evaluation_sql = f"transform(rules, rule -> named_struct('rule', rule, 'is_right', {prediction_sql} = coalesce(value, '')))"
    outcomes = F.expr(
        f"filter({evaluation_sql}, outcome -> outcome.is_right IS NOT NULL)"
    ).alias("outcomes")
    return checkpoint(
        examples.join(broadcast_if_small(candidates), "field")
        .groupBy("field", outcomes)
        .count()
    )


def _build_decision_lists(outcome_counts: DataFrame) -> Iterator[dict]:
    """Greedily select the highest-precision rule on the remaining uncovered examples, for all fields at once."""
    # Laplace smoothing ranks a rule with few correct matches below one with many.
    smoothed_precision = F.expr(
        "(sum(if(is_right, count, 0)) + 1) / (sum(count) + 2)"
    ).alias("reliability")
    while True:
        eligible_rules = (
            outcome_counts.select("field", "count", F.inline("outcomes"))
            .groupBy("field", "rule")
            .agg(smoothed_precision)
            .where(F.col("reliability") >= MIN_PRECISION)
            .collect()
        )
        best_rules = {
            row.field: row.rule
            for row in sorted(
                eligible_rules, key=lambda row: (row.reliability, -row.rule.place)
            )
        }
        if not best_rules:
            return
        for field, rule in best_rules.items():
            yield {"field": field, **{column: rule[column] for column in RULE_COLUMNS}}
        when_clauses = " ".join(
            f"WHEN {sql_string(field)} THEN {rule.place}"
            for field, rule in best_rules.items()
        )
        outcome_counts = outcome_counts.where(
            f"NOT array_contains(outcomes.rule.place, CASE field {when_clauses} END)"
        )


def _generate_candidate_rules(examples: DataFrame) -> DataFrame:
    """Generate candidate rules that extract each value from its first occurrence in the text.

    The value may appear in a different case or without its leading symbols; the rule then restores them.
    """
    leading_symbols = F.regexp_extract("value", r"^[^\p{L}\p{N}]*", 0)
    normalized = examples.withColumn(
        "flat", F.lower(F.replace("lines", F.lit("\n"), F.lit(" ")))
    )
    matches = (
        normalized.withColumn(
            "prefix",
            F.when(F.contains("flat", F.lower("value")), "").otherwise(leading_symbols),
        )
        .withColumn("core", F.substr("value", F.length("prefix") + 1))
        .withColumn("start", evaluate_once(F.position(F.lower("core"), "flat")))
        .where((F.col("start") > 0) & (F.col("core") != ""))
        .select(
            "field",
            "prefix",
            "core",
            (F.substr("lines", "start", F.length("core")) != F.col("core")).alias(
                "is_upper"
            ),
            F.reverse(F.left("lines", F.col("start") - 1)).alias("backwards"),
            F.substr("lines", F.col("start") + F.length("core")).alias("after"),
        )
    )
    left_contexts = (
        _generalise_digits(
            F.reverse(F.regexp_extract("backwards", rf"^(?:\s*\S++){{0,{n_words}}}", 0))
        )
        for n_words in CONTEXT_WORDS
    )
    next_word = _generalise_digits(F.regexp_extract("after", r"^\s*\S*\s?", 0))
    capture_patterns = (
        F.when(F.col("after").rlike(r"^(?:\n|\z)"), r"([^\n]+)"),
        # The group is optional so a missing right delimiter doesn't cause a rescan at every later left-context match.
        F.when(F.col("after") == "", "(.+)").otherwise(
            F.format_string("(?:(.*?)%s)?", next_word)
        ),
    )
    shape_pattern = F.when(
        F.col("core").rlike(r"^\S*[0-9]\S*\z"),
        F.concat(F.lit("("), _generalise_digits(F.col("core")), F.lit(")")),
    )
    flags = F.when(F.col("backwards") == "", r"(?is)\A").otherwise("(?is)")
    patterns = [
        F.concat(flags, context, capture)
        for context in left_contexts
        for capture in capture_patterns
    ]
    return matches.withColumn(
        "pattern", F.explode(F.array(shape_pattern, *patterns))
    ).dropna(subset="pattern")


def _generalise_digits(text: Column) -> Column:
    """Escape ``text`` as a regex in which each run of digits matches any run of digits."""
    return F.regexp_replace(
        F.regexp_replace(text, r"[\\^$.|?*+()\[\]{}]", r"\\$0"), "[0-9]+", r"\\d+"
    )
