"""Job entry points. Each job reads tables, applies operators, writes its outputs and returns its result.

Every job is called as ``job(spark, data_dir, ...)``, where ``data_dir`` contains one ``NAME.parquet``
per table. Jobs that write output also take ``out_dir``. Reusing an ``out_dir`` resumes from the
previous run; omitting it performs a dry run in a scratch directory.
"""
