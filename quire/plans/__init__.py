"""Batch jobs and the query entry points that read tables from a folder.

Functions in ``quire.plans.queries`` take ``(spark, root)`` where ``root`` is
the folder holding the landing tables, and return a DataFrame.
"""
