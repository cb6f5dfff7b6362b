"""Jobs over the yearly ticket extracts.

Every public job takes ``(spark, data_dir)``, where ``data_dir`` holds the
``summons_<extract>.parquet`` tables, and returns a DataFrame. Jobs that
write tables, reports or models put them below
:func:`curbside.session.output_root`, replacing earlier output.
"""
