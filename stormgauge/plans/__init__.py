"""Jobs over the named tables of a data folder.

Each public job takes ``(spark, data_dir)`` (plus optional parameters), reads
the tables it needs from ``data_dir`` and returns a DataFrame.  Jobs that
write tables place them in a fresh folder under the session's shared work
folder and return what they wrote.
"""
