"""pulsewatch: product metrics, reports and anomaly alerts for a feed and a messenger, on Spark.

The library turns two raw event logs (feed views and likes, messages sent) into daily and
15-minute metrics, cohort and acquisition reports, report texts and chart series, and
interquartile-range anomaly alerts, in batch and with Structured Streaming.

Layout:

* ``sources``   declared schemas, readers for the logs and the alert rules, stored tables.
* ``functions`` column helpers: time buckets, safe division, half-even rounding, formatting.
* ``operators`` DataFrame-to-DataFrame operators over the tagged ``activity`` frame.
* ``plans``     runnable queries and jobs that read tables from a folder and compose operators.
* ``streaming`` streamed ingestion, 15-minute metrics and alerting.
"""

__version__ = "0.1.0"
