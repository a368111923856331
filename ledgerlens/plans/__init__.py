"""Jobs over the payment star schema.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding
the tables, and returns a lazy DataFrame.  The table-level builders next to
them take DataFrames, so they also run on tables from elsewhere.
"""
