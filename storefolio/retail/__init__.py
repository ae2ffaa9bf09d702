"""The retail preset: four store document types, their tables and measures, and the reports built on them."""
