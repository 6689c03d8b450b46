"""keelson: warehouse marts, stream metrics and data-quality checks as Spark jobs.

Three families of jobs share one library:

* warehouse: raw users, web events and orders become typed staging views, daily
  marts and a user dimension, guarded by data tests (``keelson.operators.staging``,
  ``keelson.operators.marts``, ``keelson.operators.datatests``, ``keelson.plans.warehouse``);
* stream metrics: broker messages are decoded, cut into tumbling windows, turned
  into event-rate and conversion metrics and tested against threshold rules, in
  batch or with Structured Streaming (``keelson.sources.messages``,
  ``keelson.operators.windows``, ``keelson.operators.alerts``, ``keelson.streaming``);
* data quality: declarative schema, null, range, freshness and drift checks
  roll up into weighted table scores and an append-only history
  (``keelson.operators.checks``, ``keelson.operators.drift``,
  ``keelson.operators.scoring``, ``keelson.plans.quality``).

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
