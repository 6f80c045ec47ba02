"""Predefined queries. Each takes a SparkSession and the directory containing the shop's tables.

Queries that write output use a scratch workspace under `spark.checkpoint.dir` and return rows read
back from it. Streaming queries run until they have caught up with the recorded topic.
"""
