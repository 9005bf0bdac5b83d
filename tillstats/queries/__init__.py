"""Query entry points. Each takes a SparkSession and the directory containing the sales tables.

Every query reads the source tables and returns a DataFrame. Queries that also write results take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The queries share three kinds of input:

- *valid sales*: rows with positive units and amount, including duplicates.
- *cleaned sales*: deduplicated valid sales, with channel, time and birth date normalised.
- *prepared sales*: cleaned sales that have a birth date, with missing discounts imputed.
"""
