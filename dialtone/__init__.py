"""dialtone: telephone call-record analytics on Spark.

Call events arrive as JSON messages.  dialtone validates and types them,
keeps the latest record of every call (keyed by caller, callee and call
time), reports calls per caller per month and per caller-callee pair, looks
up a subscriber's calls over spans of months, and writes results to files,
tables or a JDBC database.  Everything is a DataFrame job: batch jobs over
Parquet tables and Structured Streaming jobs over the message stream.
"""

__version__ = "0.1.0"
