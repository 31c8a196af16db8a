"""Call-center analytics on Spark.

Turns dialer call tickets into an hourly call-metrics summary (volume,
answered and unanswered calls, abandonment by talk time, handle time and
after-call work) and keeps it current with full, incremental and streaming
loads, together with the reports and feed checks built on it.

Layout: ``schemas`` and ``functions`` hold the column rules, ``sources`` the
readers, the stored summary and dialer exports, ``operators`` the DataFrame
transformations, ``plans`` the runnable jobs, and ``streaming`` the
Structured Streaming queries and their sinks.
"""
