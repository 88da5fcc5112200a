"""promolab: Spark jobs that evaluate promotional (coupon) experiments.

Given an order change log, a test/control roster, coupon sends, a customer
table and a study calendar, the package cleans the inputs, builds a
customer-by-month panel and computes the comparisons a campaign study needs:
purchase frequency, order and GMV growth, ticket distributions, retention,
lifecycle segments, baseline balance, matching, longitudinal effects and
statistical tests.

Layout:
  sources/    readers with declared schemas and the cleaning rules
  functions/  column expressions and small vectorised helpers
  operators/  DataFrame-to-DataFrame building blocks
  plans/      named jobs that read a table folder and compose operators
  streaming/  Structured Streaming ingest and monitoring
"""

__version__ = "0.1.0"
