"""End-to-end jobs.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas and returns its result DataFrame.
Jobs that keep state (stores, checkpoints, landed files) put it under the
session's shared checkpoint folder.
"""
