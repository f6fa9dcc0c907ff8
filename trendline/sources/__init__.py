"""Scans of stored tables, landed feed responses, and the date-partitioned table store."""
