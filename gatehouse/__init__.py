"""gatehouse: identity and access analytics on Spark.

Accounts, roles, permissions, sessions and the login journal as DataFrames: access decisions for
whole request batches, reports, data-quality audits, batch changes and streaming jobs.
"""
