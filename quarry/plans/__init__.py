"""End-to-end jobs.  Each ``*(spark, base_dir, ...)`` function reads the landed
tables under ``base_dir`` and returns its result table; the ``write_*`` and
``run_*`` functions also write their outputs."""
