"""genrepulse: genre mention analytics on Spark.

Posts are searched for music and a genre, split into lines and words, and the
words that match a counting vocabulary are counted per genre.  Counts are kept
in a keyed store through idempotent, atomic upserts, from batch jobs or from
Structured Streaming queries, and served as rankings and catalog lookups.

Subpackages:

* ``sources``    readers with declared schemas, landing and validation jobs
* ``functions``  column expressions (term matching, splitting, display text)
* ``operators``  DataFrame -> DataFrame transformations
* ``store``      the versioned counts store and the JDBC upsert writer
* ``streaming``  Structured Streaming queries and their sinks
* ``plans``      end-to-end jobs that take ``(spark, data_dir)``
"""

__version__ = "0.1.0"
