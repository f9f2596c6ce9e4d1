"""Long-running migrations and monitors built on Structured Streaming.

Each function starts a query from a checkpoint folder and returns it. Without an `interval`, the
query processes the available data and stops; with one, such as "1 minute", it keeps running. Rows
may be late, duplicated or out of order, and a query can be stopped and restarted at any time.
"""
