"""Jobs that audit and ingest landed files.

Each job reads the ``landed_files`` table, or the files under ``landing_dir`` if provided.
"""
