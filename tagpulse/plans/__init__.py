"""Runnable jobs: each reads the tables under a root folder, applies the
operators and returns a lazy DataFrame (sinks and streams return what they
wrote).  Every job has the signature ``job(spark, root)``; parameters that a
deployment would change are keyword arguments with documented defaults.
"""
