"""Short operational queries for the front desk and back office.

Queries read the raw ingested rows and do not deduplicate them unless a job states otherwise.
"""
