"""Built-in reports: functions that take a SparkSession and an input folder and return a DataFrame.

Reports that publish intermediate tables write them to a scratch folder under
``spark.checkpoint.dir``. To keep the tables, run the job in ``plans`` or ``streaming`` instead.

Reports that can be expressed in SQL have an equivalent DuckDB query in ``sql/<name>.sql``, and the
tests compare the two results.
"""
