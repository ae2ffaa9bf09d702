"""Extraction schemas that define where each value appears in a form. Every field becomes a built-in Spark expression.

Fields are read from ``clean_lines`` text. Labels and headings match case-insensitively (ASCII only), values are kept
as written, and a missing or empty value is null.
"""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefolio.functions.columns import built_once
from storefolio.functions.text import (
    WHITESPACE_CHARS,
    LINE_FLAGS,
    any_of_pattern,
    empty_to_null,
    continuation_lines_pattern,
    join_lines,
    literal_pattern,
    skip_lines_pattern,
)

# Confidence scores rate the quality of a match; they are not probabilities.
SURE, DOUBTFUL, MISSING = 1.0, 0.5, 0.0


@dataclass(frozen=True)
class Field(ABC):
    """A field to extract. ``description`` is free text; ``usual`` is a regex that well-formed values match."""

    name: str
    _: KW_ONLY
    description: str = ""
    usual: str = ""

    @abstractmethod
    def read(self, lines: Column, form: "Form") -> Column:
        """Extract the field's value from ``lines``."""

    def score(self, value: Column) -> Column:
        """Return the confidence score for an extracted value."""
        return (
            F.when(value.isNull(), MISSING)
            .when(value.rlike(self.usual), SURE)
            .otherwise(DOUBTFUL)
        )


@dataclass(frozen=True)
class LabelledField(Field):
    """The rest of the first line that starts with ``label`` and a colon, or capture group 1 of ``keep`` within it."""

    label: str
    keep: str = ""

    def read(self, lines: Column, form: "Form") -> Column:
        value = _extract_from_first_matching_line(
            lines, literal_pattern(self.label + ":"), r"[ \t\r]*(.*)"
        )
        return empty_to_null(
            F.regexp_extract(value, "(?s)" + self.keep, 1) if self.keep else value
        )


@dataclass(frozen=True)
class BannerField(Field):
    """A pipe-delimited segment of the first line that starts with ``start``, as in ``WO-7 | Status: OPEN``.

    Extracts the value of the segment with the given ``label``, or the first segment if no label is set.
    """

    start: str
    label: str = ""

    def read(self, lines: Column, form: "Form") -> Column:
        segment = "[^|\\n]*"
        label = r"[ \t\r]*" + literal_pattern(self.label + ":")
        prefix = rf"(?:(?!{label}){segment}\|)*+{label}" if self.label else ""
        value = _extract_from_first_matching_line(
            lines, f"(?={literal_pattern(self.start)})", f"{prefix}({segment})"
        )
        return empty_to_null(F.btrim(value, F.lit(WHITESPACE_CHARS)))


@dataclass(frozen=True)
class SectionField(Field):
    """The text between the first line equal to ``heading`` and the form's next heading, joined into one line."""

    heading: str

    def read(self, lines: Column, form: "Form") -> Column:
        any_heading = any_of_pattern(
            field.heading for field in form.fields if isinstance(field, SectionField)
        )
        body = f"({continuation_lines_pattern(any_heading + '$')})"
        return empty_to_null(
            join_lines(
                _extract_from_first_matching_line(
                    lines, literal_pattern(self.heading) + "$", body
                )
            )
        )


@dataclass(frozen=True)
class KeywordLineField(Field):
    """The first line that contains ``term``."""

    term: str

    def read(self, lines: Column, form: "Form") -> Column:
        return empty_to_null(
            F.regexp_extract(
                lines, f"{LINE_FLAGS}^.*?{literal_pattern(self.term)}.*", 0
            )
        )


@dataclass(frozen=True)
class PatternField(Field):
    """The first match of ``pattern`` anywhere in the text. With no label to anchor it, a match scores ``DOUBTFUL``."""

    pattern: str

    def read(self, lines: Column, form: "Form") -> Column:
        return empty_to_null(F.regexp_extract(lines, self.pattern, 0))

    def score(self, value: Column) -> Column:
        return F.when(value.isNull(), MISSING).otherwise(DOUBTFUL)


@dataclass(frozen=True)
class RepeatingBlocks(Field):
    """A repeating block, extracted as a struct of equal-length parallel arrays with nulls for missing values.

    A block starts at a line that fully matches the regex ``head`` and runs to the next one. ``columns`` names the
    arrays for the value at the ``{}`` placeholder, the block's body and, if ``tail_label`` is set, the text after it.
    """

    head: str
    columns: tuple[str, ...]
    tail_label: str = ""

    def read(self, lines: Column, form: "Form") -> Column:
        head, capturing_head = (
            self.head.replace("{}", wildcard) + "$" for wildcard in (".*", "(.*)")
        )
        tail = literal_pattern(self.tail_label + ":") if self.tail_label else "(?!)"
        # Each match resumes where the previous one ended. It captures the head's value, the body and the tail.
        block_pattern = (
            rf"{LINE_FLAGS}\G{skip_lines_pattern(head)}{capturing_head}"
            rf"({continuation_lines_pattern(f'{head}|{tail}')})(?:\n{tail}(.*{continuation_lines_pattern(head)}))?"
        )

        def extract_group(group: int) -> Column:
            matches = F.regexp_extract_all(lines, F.lit(block_pattern), group)
            return F.transform(
                matches,
                lambda value: empty_to_null(value if group == 1 else join_lines(value)),
            )

        return F.struct(
            *(
                extract_group(group).alias(name)
                for group, name in enumerate(self.columns, start=1)
            )
        )

    def score(self, value: Column) -> Column:
        heads = value[self.columns[0]]
        all_valid = F.forall(heads, lambda head: head.rlike(self.usual))
        return F.when(
            F.array_size(heads) > 0, F.when(all_valid, SURE).otherwise(DOUBTFUL)
        ).otherwise(MISSING)


@dataclass(frozen=True)
class Form:
    """The fields of one document type, in payload order."""

    fields: tuple[Field, ...]

    @built_once
    def columns(self) -> list[Column]:
        """Return one aliased extraction expression per field, reading from the ``lines`` column."""
        return [
            field.read(F.col("lines"), self).alias(field.name) for field in self.fields
        ]

    def scores(self, values: Column) -> list[Column]:
        """Return one aliased score expression per field of the ``values`` struct."""
        return [
            field.score(values[field.name]).alias(field.name) for field in self.fields
        ]


def _extract_from_first_matching_line(
    lines: Column, prefix: str, value_pattern: str
) -> Column:
    """Extract group 1 of ``value_pattern`` after the first line start matching ``prefix``, or an empty string."""
    return F.regexp_extract(
        lines, rf"{LINE_FLAGS}\A{skip_lines_pattern(prefix)}{prefix}{value_pattern}", 1
    )
