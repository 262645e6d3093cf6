"""End-to-end jobs over a folder of input tables.

Every job takes a SparkSession and the folder holding the Parquet tables (see
``feedloom.storage.TABLES``) and returns a DataFrame. Jobs that persist results write a
new snapshot under the session's shared folder and return the snapshot read back.
"""
