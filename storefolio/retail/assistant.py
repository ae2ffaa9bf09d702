"""Answer a table of questions about the stores with predefined reports, records, metrics and passages."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefolio.functions.text import empty_to_null, tokenize
from storefolio.operators.joins import broadcast_if_small, left_join_skewed_right
from storefolio.operators.reshape import case_by_doc_type
from storefolio.questions import measure, statements, wording
from storefolio.questions.interpret import QUERY_SYNTAX_WORDS, interpret_questions
from storefolio.questions.verified import match_verified_report
from storefolio.retail.model import MODELS, VERIFIED_QUESTIONS
from storefolio.retail.search import (
    SecureChunkIndex,
    library_of,
    store_number_from_library,
)
from storefolio.retail.tables import LAYOUTS, search_text
from storefolio.session import checkpoint, rebalance_and_checkpoint, run_concurrently

# Question intents, stored in the ``kind`` column.
REPORT = "report"
ROWS = "rows"
FIGURE = "figure"
OVERVIEW = "overview"
PASSAGES = "passages"
UNCLEAR = "unclear"

# The search query used for overviews, and stop words that only name the source to search.
OVERVIEW_QUERY = "critical major emergency high"
SOURCE_WORDS = (
    "report reports document documents audits inspector auditor mentions".split()
)
PASSAGES_PER_QUESTION = 3

# Returns a chunk index that can serve the given search requests.
IndexOpener = Callable[[DataFrame], SecureChunkIndex]


@dataclass(frozen=True)
class Assistant:
    """Answers parsed questions (``read``), each classified by ``kind``, from the unioned structured ``records``."""

    read: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, questions: DataFrame, records: DataFrame) -> "Assistant":
        """Parse questions with a unique ``question_id`` and a ``question``. ``records`` is scanned several times."""
        tokenized = checkpoint(
            rebalance_and_checkpoint(questions).withColumn(
                "words", wording.tokenize_question("question")
            )
        )
        parsed = interpret_questions(tokenized, records, MODELS).withColumns(
            {
                "report_name": match_verified_report(
                    F.col("words"), VERIFIED_QUESTIONS
                ),
                "stores": wording.extract_prefixed_numbers("store", "words"),
            }
        )
        return cls(checkpoint(parsed.withColumn("kind", _classify_question())), records)

    def figures(self) -> DataFrame:
        """Return each question's interpretation, with one row per result group and measure.

        Listing questions return their record count. Questions without a metric keep a single row, which lists the
        ``unread_words`` if the question is unclear.
        """
        results = _union_by_name(
            *run_concurrently(
                self.read.sparkSession,
                [self._report_figures, partial(self._measured, ROWS)],
            )
        )
        unrecognized_words = F.when(
            F.col("kind") == UNCLEAR, F.array_join("unread", " ")
        ).alias("unread_words")
        metrics = results.select(
            "question_id",
            "source_name",
            "measure_name",
            "conditions",
            F.array_join("dimensions", " | ").alias("dimensions"),
            F.array_join("dimension_values", " | ", "(none)").alias("dimension_values"),
            "measure_value",
        )
        return self._beside_questions(metrics).select(
            "question_id", "question", "kind", *metrics.columns[1:], unrecognized_words
        )

    def listed_records(self) -> DataFrame:
        """Return all report rows for verified questions and all matching records for listing questions."""
        record = case_by_doc_type(
            (layout.doc_type, statements.format_record(layout.columns[:-1]))
            for layout in LAYOUTS
        )
        requests = self._of_kind(ROWS).select("question_id", F.inline("requests"))

        def find_matching_records() -> DataFrame:
            output_columns = F.col("store_number"), record.alias("record")
            matches = measure.matching_rows(
                requests, self.records, search_text(), MODELS, *output_columns
            )
            return matches.withColumnRenamed("table_name", "source_name")

        results = _union_by_name(
            *run_concurrently(
                self.read.sparkSession, [find_matching_records, self._report_rows]
            )
        )
        return results.select("question_id", "source_name", "store_number", "record")

    def answers(
        self, open_index: IndexOpener, max_passages: int = PASSAGES_PER_QUESTION
    ) -> DataFrame:
        """Return one row per answer line, with its ``tool``, source and store number.

        Passages are retrieved by keywords and the question's ``embedding``, only from documents that its
        ``user_email`` may read. Metrics and records are not filtered by permissions.
        """

        def build_metric_answers() -> DataFrame:
            store = F.get(
                "dimension_values",
                (F.array_position("dimensions", "store_number") - 1).cast("int"),
            )
            return _to_answer_rows(
                self._measured(),
                "metrics",
                statements.format_figure(),
                F.coalesce(store, "only_store"),
            )

        def build_record_answers() -> DataFrame:
            return _to_answer_rows(
                self.listed_records(), "records", F.col("record"), F.col("store_number")
            )

        def build_passage_answers() -> DataFrame:
            requests = checkpoint(
                _search_requests(self._of_kind(PASSAGES, OVERVIEW), max_passages)
            )
            hits = (
                open_index(requests)
                .search(requests)
                .withColumnRenamed("request_id", "question_id")
            )
            store = store_number_from_library(F.substring_index("full_name", "/", 1))
            hits_with_source = hits.withColumn("source_name", F.col("full_name"))
            return _to_answer_rows(
                hits_with_source, "search", statements.format_passage(), store
            )

        answer_rows = _union_by_name(
            *run_concurrently(
                self.read.sparkSession,
                [build_metric_answers, build_record_answers, build_passage_answers],
            )
        )
        unclear_message = F.concat_ws(
            ": ", F.lit("Not understood"), empty_to_null(F.array_join("unread", " "))
        )
        answer = F.coalesce(
            "answer",
            F.when(F.col("kind") == UNCLEAR, unclear_message).otherwise(
                "Nothing found"
            ),
        )
        return self._beside_questions(answer_rows).select(
            "question_id",
            "question",
            "tool",
            "source_name",
            "store_number",
            answer.alias("answer"),
        )

    def _beside_questions(self, rows: DataFrame) -> DataFrame:
        return left_join_skewed_right(
            self.read.select("question_id", "question", "kind", "unread"),
            rows,
            "question_id",
        )

    def _of_kind(self, *kinds: str) -> DataFrame:
        return self.read.where(F.col("kind").isin(*kinds))

    def _report_rows(self) -> DataFrame:
        """Join each verified question to the rows of its report. Only requested reports are computed."""
        questions = self._of_kind(REPORT).select(
            "question_id", F.col("report_name").alias("source_name")
        )
        requested_reports = questions.select(F.collect_set("source_name")).first()[0]
        reports = []
        for verified in VERIFIED_QUESTIONS:
            if verified.name in requested_reports or not reports:
                report = verified.answer(
                    self.records
                    if verified.name in requested_reports
                    else self.records.limit(0)
                )
                keys = [
                    name for name in report.columns if name not in verified.measures
                ]
                measure_entries = (
                    expr
                    for name in verified.measures
                    for expr in (F.lit(name), F.col(name))
                )
                output_columns = {
                    "source_name": F.lit(verified.name),
                    "store_number": F.col("store_number"),
                    "record": statements.format_record(report.columns),
                    "dimensions": F.lit(keys),
                    "dimension_values": F.array(*keys),
                    "figures": F.create_map(*measure_entries).cast(
                        "map<string, double>"
                    ),
                }
                reports.append(
                    report.select(
                        *(value.alias(name) for name, value in output_columns.items())
                    )
                )
        return _union_by_name(*reports).join(
            broadcast_if_small(questions), "source_name"
        )

    def _report_figures(self) -> DataFrame:
        return self._report_rows().select(
            "*", F.explode_outer("figures").alias("measure_name", "measure_value")
        )

    def _measured(self, *extra_kinds: str) -> DataFrame:
        """Compute metrics for ``FIGURE`` and ``OVERVIEW`` questions, plus any ``extra_kinds``.

        Questions naming several stores are grouped by store unless they say "together". "Which stores have findings
        and orders?" keeps only groups with a positive value for every request, and "top 3" keeps the largest groups.
        No other results are filtered.
        """
        is_comparison = (F.size("stores") > 1) & ~F.array_contains("words", "together")
        context = {
            "only_store": F.when(F.size("stores") == 1, F.col("stores")[0]),
            "by_store": is_comparison
            | ((F.col("kind") == OVERVIEW) & (F.size("stores") == 0)),
            "n_joint": F.when(
                F.get("words", 0) == "which", F.size("requests")
            ).otherwise(1),
            "top": F.get(wording.extract_prefixed_numbers("top", "words"), 0).try_cast(
                "bigint"
            ),
        }
        questions = self._of_kind(FIGURE, OVERVIEW, *extra_kinds).withColumns(context)
        overview = _overview_requests().cast(
            questions.schema["requests"].dataType.simpleString()
        )
        request_array = F.when(F.col("kind") == OVERVIEW, overview).otherwise(
            F.col("requests")
        )
        dimensions = F.array_union(
            F.array_compact(F.array(F.when(F.col("by_store"), "store_number"))),
            "dimensions",
        )
        requests = questions.select(
            "question_id", *context, F.inline(request_array)
        ).withColumn("dimensions", dimensions)
        results = checkpoint(
            measure.compute_request_measures(
                requests, self.records, search_text(), MODELS
            )
        )

        needs_filter = F.coalesce(
            (F.col("n_joint") > 1) | F.isnotnull("top"), F.lit(False)
        )
        measure_window = Window.partitionBy("question_id", "table_name", "measure_name")
        rank = F.row_number().over(
            measure_window.orderBy(F.desc("measure_value"), "dimension_values")
        )
        positive_count = F.count_if(F.col("measure_value") > 0).over(
            Window.partitionBy("question_id", "dimension_values")
        )
        passes_filter = (
            (F.col("n_joint") == 1) | (positive_count >= F.col("n_joint"))
        ) & (rank <= F.coalesce("top", rank))
        filtered = (
            results.where(needs_filter)
            .withColumn("is_kept", passes_filter)
            .where("is_kept")
            .drop("is_kept")
        )
        display_columns = {
            "source_name": F.col("table_name"),
            "conditions": measure.format_conditions(),
        }
        return results.where(~needs_filter).union(filtered).withColumns(display_columns)


def _classify_question() -> Column:
    def has_any(words: list[str]) -> Column:
        return F.exists("words", lambda word: word.isin(words))

    first_request = F.get("requests", 0)
    amount_names = [amount.name for model in MODELS for amount in model.amounts]
    is_fully_parsed = (F.size("requests") > 0) & (F.size("unread") == 0)
    is_grouped = F.size(first_request["dimensions"]) > 0
    is_aggregation = (
        has_any(wording.AGGREGATION_WORDS)
        | first_request["measure_name"].isin(amount_names)
        | is_grouped
    )
    is_listing = (has_any(wording.LISTING_WORDS) | (F.get("words", 0) == "which")) & (
        F.size("requests") == 1
    )
    return (
        F.when(F.isnotnull("report_name"), REPORT)
        .when(
            is_fully_parsed,
            F.when(is_listing & ~is_aggregation, ROWS).otherwise(FIGURE),
        )
        .when(F.array_join("words", " ").rlike(wording.OVERVIEW_PATTERN), OVERVIEW)
        .when(has_any(wording.QUOTING_WORDS), PASSAGES)
        .otherwise(UNCLEAR)
    )


def _overview_requests() -> Column:
    """Build a request for every count measure of every table, filtered to the question's stores if it names any."""
    store_filter = F.when(
        F.size("stores") > 0, F.struct(F.lit("store_number"), F.lit(False), "stores")
    )
    conditions = F.array_compact(F.array(store_filter))
    return F.array(
        *(
            F.struct(
                F.lit(model.layout.name),
                F.lit(count_measure.name),
                F.array(),
                conditions,
                F.array(),
            )
            for model in MODELS
            for count_measure in model.measures
        )
    )


def _search_requests(questions: DataFrame, max_passages: int) -> DataFrame:
    """Build a search request from each question's keywords, scoped to its stores' libraries if it names any stores."""
    stop_words = [
        *QUERY_SYNTAX_WORDS,
        *wording.TOPIC_WORDS,
        *wording.QUOTING_WORDS,
        *SOURCE_WORDS,
    ]
    without_stores = F.regexp_replace(
        F.regexp_replace("question", r"\s+", " "), wording.STORE_MENTION_PATTERN, " "
    )
    keywords = F.array_join(
        F.filter(tokenize(without_stores), lambda word: ~word.isin(stop_words)), " "
    )
    return questions.select(
        F.col("question_id").alias("request_id"),
        F.when(F.col("kind") == OVERVIEW, OVERVIEW_QUERY)
        .otherwise(keywords)
        .alias("query_text"),
        F.lit(max_passages).alias("max_hits"),
        F.lower("user_email").alias("filter_value"),
        F.transform("stores", library_of).alias("libraries"),
        "embedding",
    )


def _to_answer_rows(
    rows: DataFrame, tool: str, answer: Column, store: Column
) -> DataFrame:
    return rows.select(
        "question_id",
        F.lit(tool).alias("tool"),
        "source_name",
        store.alias("store_number"),
        answer.alias("answer"),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
