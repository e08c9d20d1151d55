"""tabfit: clean raw listing tables and select regression models on them, on Spark.

Every operator is a plain function over ``DataFrame`` or ``Column`` objects. The
caller owns the ``SparkSession``; nothing here starts one or changes its settings.

Subpackages:

- ``tabfit.sources``: CSV, parquet and range readers, text-file landing.
- ``tabfit.functions``: column expressions (parsers, name cleaning, keyed randomness).
- ``tabfit.operators``: table operators (cleaning, profiling, sampling, models,
  selection, reports).
- ``tabfit.plans``: end-to-end jobs and named queries over a folder of tables.
- ``tabfit.streaming``: Structured Streaming versions of the cleaning and
  monitoring jobs.
"""

__version__ = "0.1.0"
