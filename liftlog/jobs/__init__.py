"""Ready-to-run jobs. Each takes a session and a folder of Parquet tables and returns a DataFrame.

The input folder is never modified. Jobs that write output take a directory `out`, which must not
exist yet and defaults to a new one in the session's checkpoint directory.
"""
