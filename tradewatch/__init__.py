"""tradewatch: trade anomaly detection on Spark.

Reads JSON trade events (from a Kafka topic or topic-shaped Parquet files),
computes per-ticker window statistics of price and volume, labels each trade
as a price outlier, a volume spike or normal, stores raw and labelled trades as
time-series points and answers the dashboard's recent-window queries.

Subpackages:

* ``functions``  column expressions: decoding, encoding, labels, line protocol
* ``operators``  DataFrame -> DataFrame building blocks (detection, points, views)
* ``sources``    readers and writers for topics, point tables and text exports
* ``streaming``  Structured Streaming jobs (live detection, point writers)
* ``plans``      end-to-end batch and streaming jobs over a folder of tables
"""

from tradewatch.config import Defaults

__all__ = ["Defaults"]
