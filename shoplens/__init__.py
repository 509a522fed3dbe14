"""shoplens: product-interest analytics over an online shop's access log, on Spark.

The library turns raw access-log lines into typed search, product-view and cart
events, derives each user's product interests from them, and publishes those
interests as keyed records. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code runs on a stored
table, on one Structured Streaming micro-batch, or on a whole archive.

Subpackages:

* ``functions`` - column expressions: log-line splitting, time parsing, JSON
  payload decoding, record encoding.
* ``sources``   - readers and writers: feed tables, text log files, record
  folders and Kafka topics.
* ``operators`` - the analyses: parsing, event tables, browsing gaps, detail
  views, cart interest, keyword tokens, interest records.
* ``plans``     - whole-table jobs (one query per callable) and stored-table writers.
* ``streaming`` - the continuous jobs: search, detail, cart, combined feed,
  access-log table and the topic consumer.
"""

__version__ = "0.1.0"
