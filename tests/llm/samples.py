"""Small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    " \t\r\n\v\f",
    "one",
    "ends in two spaces  ",
    "  Two  spaces,\ttabs\r\nand CRLF\n\n\nthree breaks \n one each",
    "it's we'll they've I'm 'quoted' 'S x's's",
    "naïve café ÉCOLE straße 日本語のテキスト 🙂👩‍👩‍👧 é",
    "no-break  space   x   y　 z \u0085\n\u0085w \x1c\x1f v \x00 u",
    "<|endoftext|> <no piece> <unk> ▁ Ġ Ā",
    "12345 3.14 1,000,000 a1b2 #*$%&|<> ...!!!",
    "a" * 5000,
    "same same same same same same same same same same same same",
]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row words lines kept n_words verdict original text_hash row_hash id hash block epoch weight budget n_tokens node "
    "component label tile count cell role vector copies toxic part start sections spans score a.b"
).split()


def generate_text(n_words, seed, vocab_size=5000):
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("bcdfgklmns"[int(digit)] + "a" for digit in str(word_id))
        for word_id in word_ids
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows covering nulls, unusual and very long texts, and a duplicate row."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(30_000, seed=0), generate_text(50, seed=1)]
        )
    )
    return [*rows, rows[-1], (None, generate_text(40, seed=2))]


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame with up to three partitions, adding each conflicting column not already in the schema."""
    df = spark.createDataFrame(rows, schema)
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns).coalesce(3)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
