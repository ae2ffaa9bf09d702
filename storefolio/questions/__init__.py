"""Parse a table of natural-language questions by joining it to a vocabulary, and answer them in a single batch."""
