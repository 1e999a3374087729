"""Jobs over a folder of input tables, each a function of ``(spark, tables_dir)``.

``daily`` holds the daily pipeline, views, reports and publishing;
``analysis`` the analyses, audits, approximate queries and models;
``ingest`` file ingest, decoding, text export, resumable and incremental
runs and the whole application run.  ``sql/`` holds SQL restatements of the
queries that SQL can state, used to cross-check them in DuckDB.
"""
