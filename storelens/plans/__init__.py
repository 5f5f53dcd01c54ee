"""End-to-end jobs. Every public job takes ``(spark, table_dir)``, reads the
raw tables it needs from ``table_dir`` and returns a DataFrame; jobs that
publish tables write them below the shared output folder first."""
