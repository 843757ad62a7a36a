"""Jobs: each public function takes (spark, tables_dir) - the folder holding the feed's
Parquet tables - runs one job of the warehouse and returns its result as a DataFrame.
Jobs that publish tables write them under the shared folder named by spark.checkpoint.dir.
"""
