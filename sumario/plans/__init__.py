"""End-to-end jobs.  Each ``*_job(spark, source_dir, ...)`` reads the tables of
a folder (``<source_dir>/<table>.parquet``), runs one report and returns its
DataFrame; jobs that deliver files write them under the session's output
folder (see ``sumario.session``)."""
