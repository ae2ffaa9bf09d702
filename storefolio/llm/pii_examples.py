"""A small synthetic training set for the default PII tagger.

Each sentence mixes filler words with values in commonly used formats. The tagger uses only word shapes, so the filler
generalizes to any language that separates words with spaces.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from storefolio.sources.tables import create_literal_df

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Placeholders: # is a digit, ~ an integer up to 255, ^ a hex digit, ? an uppercase letter or digit, and * a word.
PII_FORMATS = {
    "email": (
        "*@*.com",
        "*.*@*.example.org",
        "*.##@*#.example.com",
        "*_*+*@*.net",
        "*####@*-*.co.uk",
        "*[at]*.org",
        "*(at)*.com",
        "* [at] * [dot] com",
        "*.* (at) *.org",
        "* @ *.com",
    ),
    "ip": (
        "~.~.~.~",
        "10.~.~.~",
        "192.168.#.~",
        "1##.##.#.#",
        "^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+###########",
        "+## ### #######",
        "#-###-###-####",
    ),
}
NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "########",
    "##########",
    "#############",
    "#.#",
    "#.#.#",
    "#.##.#",
    "v#.#.#",
    "##.##",
    "#,###",
    "#,###,###",
    "# ###",
    "## ### ###",
    "$##.##",
    "##%",
    "+##%",
    "+#",
    "-#.#",
    "(####)",
    "(##)",
    "[#]",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##",
    "##:##:##",
    "####-####",
    "###-###",
    "#-#",
    "##th",
    "#### ####",
    "####, ####, ####, ####",
    "# # # #",
    "###-#-##-######-#",
    "WO-######",
    "*.com",
    "*.*",
    "*.*.*",
    "*.* *.* *.* *.*",
    "*.com *.org *.net *.com *.org *.net *.com *.org",
    "*-*",
    "*_*",
    "*##",
    "@*",
    "# @ $#.##",
    "[*]",
    "(*)",
    "https://*.org/*/###",
    "* = *",
    "*=" + "^" * 18,
    "^" * 40,
    "?" * 20,
)
FILLER_WORDS = "a I to of at on the and for was call mail from with order paid server number yesterday information".split()
LEADING_PUNCTUATION = ("",) * 20 + ('"', "(", "<")
TRAILING_PUNCTUATION = ("",) * 20 + (
    ",",
    ",",
    ".",
    ".",
    ":",
    ";",
    '"',
    ")",
    ">",
    "!!",
    "?",
    "***",
    " |",
    " -",
)


def generate_example_table(
    spark: SparkSession, n_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Return the output of ``generate_example_rows`` as a DataFrame with ``LABELLED_SCHEMA``."""
    return create_literal_df(
        spark, generate_example_rows(n_rows, seed), LABELLED_SCHEMA
    )


def generate_example_rows(n_rows: int, seed: int) -> list[dict]:
    """Generate texts labelled with their PII ``spans``. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(n_rows)]


def _generate_example(rng: random.Random) -> dict:
    placeholder_values = {
        "#": string.digits,
        "~": range(256),
        "^": "0123456789abcdef",
        "?": string.ascii_uppercase + string.digits,
        "*": FILLER_WORDS,
    }
    text, spans = "", []
    for _ in range(rng.randint(1, 16)):
        kind = rng.choice(list(PII_FORMATS)) if rng.random() < 0.12 else None
        template = rng.choice(
            PII_FORMATS[kind]
            if kind
            else NON_PII_FORMATS if rng.random() < 0.2 else ["*"]
        )
        value = re.sub(
            r"[#~^?*]",
            lambda match: str(rng.choice(placeholder_values[match[0]])),
            template,
        )
        text += rng.choice(LEADING_PUNCTUATION)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += (
            rng.choices([value, value.capitalize(), value.upper()], [8, 1, 1])[0]
            + rng.choice(TRAILING_PUNCTUATION)
            + " "
        )
    return {"text": text, "spans": spans}
