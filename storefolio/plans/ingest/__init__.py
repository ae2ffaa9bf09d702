"""Ingestion from the document library into the registry, staging and chunk tables."""
