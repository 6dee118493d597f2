"""WARC archives (ISO 28500) of web pages, with a two-level index for random access to individual captures.

Executors open files directly through Arrow's filesystem API, so folders must be on shared storage that Arrow
supports, such as a mounted path, HDFS or S3.
"""
