"""Spark jobs for school billing and balance-ledger analytics.

Raw spreadsheet exports (bill listings and balance ledgers) are decoded,
normalized into typed tables and turned into collection, arrears and revenue
reports.  Every report is a lazy DataFrame transformation, so it runs for one
student or for all of them in one job.
"""

__all__ = ["rules"]
