"""docketflow: court-reminder analytics on Spark.

Turns case-management extracts (cases, parties, phones, hearings, sessions)
into reminder lists, audits and cleans those tables, and tracks the
messaging logs (sends, delivery callbacks, replies, webhook requests) with
batch and Structured Streaming jobs. Every job is a DataFrame plan.
"""

__version__ = "0.1.0"
