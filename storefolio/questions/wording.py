"""Question tokenization and the English keyword lists used for parsing. All keywords are in singular form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefolio.functions.columns import ColumnOrName
from storefolio.functions.text import empty_to_null, tokenize
from storefolio.functions.values import MONTH_PATTERN, MONTHS

GROUPING_WORDS = "by per each every across which what".split()
TOPIC_WORDS = (
    "about mention mentioning involve involving concern concerning regarding".split()
)
NEGATION_WORDS = "not neither nor outside except excluding".split()
# Words allowed between a negation and its value, and words allowed before a date.
NEGATION_CONNECTORS = "a at during for in of rated the with".split()
DATE_PREPOSITIONS = "in during of for or and nor outside".split()
LISTING_WORDS = "list show display".split()
AGGREGATION_WORDS = "many much number count total sum add size big most compare".split()
MEAN_WORDS = "average mean".split()
QUOTING_WORDS = "find search look quote say said write wrote written describe".split()
FILLER_WORDS = (
    "a all also among an and any are at be been both break can could currently did do does down during for from get "
    "give had happen happened happening has have how i in is it me need occur occurred of on or our please rated s "
    "see split still tell that the there this to together up us want was we were whose with you"
).split()
OVERVIEW_PATTERN = r"(?i)\b(?:going on|overview|summary|brief me|briefing|up to date|how are thing|situation)\b"

# Matches "store 7", "#7", and the subsequent numbers in a list like "stores 7, 8 and 9".
STORE_MENTION_PATTERN = r"(?i)(?:\b(?:stores?|branch(?:es)?) (?:number )?#? ?|#|\G(?<=[0-9]),? (?:and |or )?#?)([0-9]+)\b"


def singular_tokens(text: ColumnOrName) -> Column:
    """Tokenize text and singularize regular English plurals."""

    def singularize(word: Column) -> Column:
        singular = F.regexp_replace(
            F.regexp_replace(word, "(?<=..)ies$", "y"), "(?<=..[^sui])(?<!^doe)s$", ""
        )
        return F.when(word.endswith("s"), singular).otherwise(word)

    return F.transform(tokenize(text), singularize)


def tokenize_question(question: ColumnOrName) -> Column:
    """Apply ``singular_tokens``, keeping each store, month and top-N limit as one token: store7, march2025, top3."""
    text = F.regexp_replace(
        F.regexp_replace(F.coalesce(question, F.lit("")), r"\s+", " "),
        STORE_MENTION_PATTERN,
        " store$1",
    )
    return singular_tokens(
        F.regexp_replace(text, rf"(?i)\b({MONTH_PATTERN}|top) ([0-9]+)\b", "$1$2")
    )


def extract_prefixed_number(prefix: str, word: Column) -> Column:
    """Extract the digits after ``prefix`` from a word like ``store7``; return null for any other word."""
    return empty_to_null(F.regexp_extract(word, f"^{prefix}([0-9]+)$", 1))


def extract_prefixed_numbers(prefix: str, words: ColumnOrName) -> Column:
    """Apply ``extract_prefixed_number`` to each word and return the distinct non-null results."""
    return F.array_distinct(
        F.array_compact(
            F.transform(words, lambda word: extract_prefixed_number(prefix, word))
        )
    )


def parse_period(word: Column) -> Column:
    """Parse a word like ``2025`` or ``march2025`` into ``2025`` or ``2025-03``; return null for any other word."""
    month, year = (
        F.regexp_extract(word, f"(?i)^({MONTH_PATTERN})?([12][0-9]{{3}})$", group)
        for group in (1, 2)
    )
    suffix = F.format_string("-%02d", F.array_position(F.lit(MONTHS), F.initcap(month)))
    return F.when(month != "", F.concat(year, suffix)).when(year != "", year)
