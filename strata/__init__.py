"""strata: batch and streaming analytics for crawler logs, repository catalogs,
word-pair counts, sparse integer matrices and k-means clustering, written as
Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- readers that turn raw line tables into typed DataFrames
* ``functions`` -- column expressions (log line splitting, time parsing,
  repository keys, tokenising, vector distances)
* ``operators`` -- DataFrame-to-DataFrame operators (counts, joins, indexes,
  matrix products, clustering)
* ``plans``     -- end-to-end jobs that read a data folder, write tables and
  return their result
* ``streaming`` -- Structured Streaming versions of the log jobs
"""

__version__ = "0.1.0"
