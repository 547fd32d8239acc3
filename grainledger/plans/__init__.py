"""Jobs: each reads the source tables from a folder and runs one operator over all companies.

Every job takes ``(spark, root)``, where ``root`` is the folder holding ``<table>.parquet`` for each view, and
returns a DataFrame. Jobs that maintain tables write them under the cluster's shared checkpoint folder.
"""
