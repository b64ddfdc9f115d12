"""Jobs over the shop's tables.

Each job takes a Spark session and the folder holding the tables, and returns
a DataFrame; jobs that write (the lake, CSV, the warehouse, the topic) do so
under fresh folders below the session's shared checkpoint root and return
what they wrote, read back.
"""
