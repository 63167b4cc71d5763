"""Predefined jobs and reports that run against an export of the service's tables.

Each takes ``(spark, folder)`` and returns a DataFrame. The export is read-only: jobs write to
working copies in the cluster's shared folder.
"""
