"""Statistical analysis of retail sales on Apache Spark.

Subpackages, from general to specific:

- ``functions``: column expressions and array routines that run on executors.
- ``storage``: scratch tables, result directories and incrementally maintained tables.
- ``operators``: statistics over any DataFrame, for the whole table or per group.
- ``sources``: the sales tables, delimited exports and store uploads.
- ``plans``: batch jobs over sales, and the multi-stage analysis that orchestrates them.
- ``streaming``: streaming jobs that consume the point-of-sale feed and the store uploads.
- ``queries``: one entry point per analytical question, run against a directory of tables.
"""

__version__ = "0.1.0"
