"""Structured Streaming jobs that update tables incrementally.

Each job takes input, output and checkpoint directories, starts its queries and returns them. ``interval`` is the
trigger interval; with ``None``, the job processes the available data and stops. By default a job streams its source
table from the input directory, and ``arrivals`` overrides that with any stream of the same schema.

Late data is never dropped, so there are no watermarks. Restarts neither lose nor duplicate data, as long as each
output directory stays paired with its checkpoint directory.
"""
