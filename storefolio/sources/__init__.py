"""I/O for Parquet tables and directory trees, and text extraction from PDF and XLSX files."""
