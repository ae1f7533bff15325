"""tabwright: tabular data-science jobs expressed as Spark DataFrame plans.

The package is split by role:

* ``sources``   - table loading with explicit schemas, file writers and readers.
* ``functions`` - reusable Column expressions (hash-based uniforms, bins, safe division).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, profiling, sampling,
  windows, metrics, text, clustering, model helpers).
* ``plans``     - end-to-end jobs per data domain; each job takes ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming ingest and running aggregates with checkpoints.
"""

__version__ = "0.1.0"
