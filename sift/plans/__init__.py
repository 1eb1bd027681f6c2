"""Jobs over stored tables: each ``*_job(spark, tables_dir)`` reads the tables it needs and returns
the result DataFrame with the parameters the service uses."""
