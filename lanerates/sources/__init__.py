"""Inputs: Parquet bid tables (``tables``), single ``.xlsx`` workbooks
(``xlsx``) and resumable bulk ingest of a folder of workbooks (``workbooks``)."""
