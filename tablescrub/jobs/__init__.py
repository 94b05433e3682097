"""Jobs over the public-records tables: one function per job, taking ``(spark, data_dir)``."""
