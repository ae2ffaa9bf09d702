"""The four structured tables, derived from the extraction table."""
