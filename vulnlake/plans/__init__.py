"""Named jobs and reports. Each ``*_query(spark, base_dir)`` function reads
the landed tables under ``base_dir`` and returns the lazy result; the
DataFrame-level functions beside them hold the logic and can be reused on
any table of the same shape."""
