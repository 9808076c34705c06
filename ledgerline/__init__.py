"""ledgerline: batch and streaming data jobs on Spark for a rental chain's operational
tables, school attendance feeds and lottery result pages.

Packages:

- ``sources``: readers and writers (Parquet tables, CSV dialects and encodings, JSON,
  Avro, text, JDBC, HTML tables);
- ``functions``: column expressions (names, URLs, opening hours, number lists);
- ``operators``: reusable DataFrame operators (latest versions, ranking, sketches,
  sampling, integrity checks, surrogate keys, previous rows within a key);
- ``plans``: the reports and analyses, each with a ``*_job(spark, tables_dir)`` entry;
- ``streaming``: Structured Streaming jobs that survive restarts;
- ``sqlapi``: views and user functions for SQL; ``cli``: the command-line runner.
"""
