"""Statistical models of subscribers, charges and traffic.

Spark first aggregates the raw tables into counts, and the models are fitted to those aggregates.
No fit scans the input more than once, regardless of its size.
"""
