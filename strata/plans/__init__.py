"""End-to-end jobs.  Each public function takes (spark, data_dir), where
data_dir holds the raw line tables as ``<name>.parquet``, and returns a
DataFrame.  Jobs that must leave tables behind write them under the shared
storage root (``spark.checkpoint.dir``) and return a read of what they wrote."""
