"""Search indexing and query jobs."""
