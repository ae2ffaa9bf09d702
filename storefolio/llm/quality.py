"""Quality rules as a short-circuit cascade, in built-in functions only.

A document goes as soon as one rule rejects it, so the order of the rules changes the work but never the verdict. Each
rule is timed and tried on a sample, and the rules are then ordered by rejections per cost (Hellerstein and
Stonebraker, 1993), counting only the documents that earlier rules let through.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import bind, evaluate_once
from storefolio.llm.corpus import WORD_PATTERN, or_empty, words
from storefolio.session import checkpoint

SAMPLE_ROWS = 1000
WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Differences below this many seconds are the noise of starting a job.
MIN_COST = 0.01


def count_duplicate_lines(text: Column) -> Column:
    """The number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda filled: F.size(filled) - F.size(F.array_distinct(filled)))


def count_repeated_words(all_words: Column, width: int = WINDOW_WORDS) -> Column:
    """The number of words inside windows of ``width`` words that occur twice or more, the first time included.

    Windows are compared by a 64-bit hash. Most texts repeat none, and only the others pay for a sort.
    """

    def window_hashes(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items) - width)
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(items[start + step] for step in range(width))),
        )

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["hash"].isin(
                F.get(ranked, place - 1)["hash"], F.get(ranked, place + 1)["hash"]
            )

        return F.sort_array(F.filter(ranked, has_twin)["start"])

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, place: F.least(
                F.get(starts, place + 1) - start, F.lit(width)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            repeats, bind(bind(F.sort_array(windows), repeated_starts), covered)
        ).otherwise(0)

    return bind(
        all_words,
        lambda items: F.when(
            F.size(items) > width, bind(window_hashes(items), count)
        ).otherwise(0),
    )


# What rules can ask about a document, each as a function of its text and its words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, all_words: F.size(all_words),
    "word_chars": lambda text, all_words: F.length(F.concat_ws("", all_words)),
    "n_symbols": lambda text, all_words: F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
    "n_dup_lines": lambda text, all_words: count_duplicate_lines(text),
    "n_repeat_words": lambda text, all_words: count_repeated_words(all_words),
    "n_lines": lambda text, all_words: F.size(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    ),
    "n_shouted": lambda text, all_words: F.regexp_count(
        text, F.lit(r"\p{Lu}\p{Lu}\S*")
    ),
    "n_digits": lambda text, all_words: F.regexp_count(text, F.lit("[0-9]")),
}

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document, as a condition on its ``text`` and its ``MEASURES``. Null does not reject."""

    name: str
    rejects: Callable[[Metrics], Column]


@dataclass(frozen=True)
class Step:
    """A rule in a cascade, with its seconds on the sample and the share of that which it is the first to reject."""

    rule: Rule
    cost: float
    rejected_share: float


TOO_SHORT = Rule("too_short", lambda of: of["n_words"] < 10)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda of: 100 * of["n_repeat_words"] > 20 * of["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines",
        lambda of: (of["n_dup_lines"] >= 3)
        & (100 * of["n_dup_lines"] > 50 * of["n_lines"]),
    ),
    Rule("many_symbols", lambda of: 100 * of["n_symbols"] > 20 * of["n_words"]),
    Rule(
        "odd_word_length",
        lambda of: ~of["word_chars"].between(2 * of["n_words"], 20 * of["n_words"]),
    ),
    Rule("shouting", lambda of: 100 * of["n_shouted"] > 50 * of["n_words"]),
    Rule("mostly_digits", lambda of: 100 * of["n_digits"] > 60 * of["word_chars"]),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Step]:
    """Measure the rules on about ``sample_rows`` documents, drawn from the whole table, and put them in order."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = checkpoint(
        _with_words(docs.select("text").sample(share, seed=0))
        .drop("row")
        .repartition(1)
    )
    measures = _metric_columns()
    verdicts = [F.coalesce(rule.rejects(measures), F.lit(False)) for rule in rules]
    outcomes = sample.groupBy(F.array(*verdicts)).count().collect()

    def seconds(verdict: Column) -> float:
        started = time.perf_counter()
        sample.select(F.count_if(verdict)).collect()
        return time.perf_counter() - started

    reading = min(seconds(F.col("text") == "") for _ in range(2))
    costs = [max(seconds(verdict) - reading, MIN_COST) for verdict in verdicts]
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[Step]:
    """Take the rule with the most new rejections per cost, again and again; on a tie the cheaper, then the earlier.

    ``outcomes`` holds each combination of the rules' verdicts with the number of documents that have it.
    """
    total = max(sum(count for _, count in outcomes), 1)
    waiting, steps = list(range(len(rules))), []
    while waiting:
        rejected = {
            number: sum(count for verdicts, count in outcomes if verdicts[number])
            for number in waiting
        }
        best = min(
            waiting,
            key=lambda number: (-rejected[number] / costs[number], costs[number]),
        )
        steps.append(Step(rules[best], costs[best], rejected[best] / total))
        waiting.remove(best)
        outcomes = [
            (verdicts, count) for verdicts, count in outcomes if not verdicts[best]
        ]
    return steps


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Step], report: Sequence[str] = ()
) -> DataFrame:
    """Add the measures named in ``report``, ``rejected_by`` (the first rule that rejects, or null) and ``kept``.

    A reported measure is computed for every document; any other only if the cascade reaches a rule that needs it.
    Every row is judged on its own, repeated rows and null ids too. A null text counts as empty. Input columns that
    have the name of an added column are replaced.
    """
    measures = _metric_columns()
    measured = _with_words(docs).withColumns({name: measures[name] for name in report})
    measures.update({name: F.col(name) for name in report})
    reasons = (F.when(step.rule.rejects(measures), step.rule.name) for step in cascade)
    verdict = F.struct(
        *report, F.coalesce(*reasons, F.lit(None).cast("string")).alias("rejected_by")
    )
    row = F.col("row")
    for name in (*report, "rejected_by"):
        row = row.withField(name, F.col("verdict")[name])
    judged = (
        measured.select("row", evaluate_once(verdict).alias("verdict"))
        .select(row.alias("row"))
        .select("row.*")
    )
    return judged.withColumn("kept", F.col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """The rows that no rule rejects, with their columns unchanged."""
    packed = docs.select("text", F.struct("*").alias("original"))
    return (
        apply_cascade(packed, plan_cascade(docs, rules))
        .where("kept")
        .select("original.*")
    )


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        or_empty("text").alias("text"),
        evaluate_once(words("text")).alias("words"),
    )


def _metric_columns() -> dict[str, Column]:
    text, all_words = F.col("text"), F.col("words")
    return {
        "text": text,
        **{
            name: measure(text, all_words).cast("bigint")
            for name, measure in METRICS.items()
        },
    }
