"""Named jobs. Each job function takes a SparkSession and the folder that holds the tables
(``<root>/<table>.parquet``) and returns a DataFrame; the DataFrame-level functions beside them
do the work and can be reused on any panel or catalog with the same columns."""
