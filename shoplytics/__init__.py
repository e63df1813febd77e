"""shoplytics: customer and sales analytics for an online shop, built on Spark.

The library turns three raw CRM tables (users, orders and order items) into
audited, cleaned and joined views and into reporting tables: a customer
dimension with recency, frequency and value segments, sales and shipping
performance per country, monthly growth, churn and cohort reports.

Layout:

* ``sources``   declared input schemas, table loading and publishing.
* ``functions`` column expressions: text normalisation, UTC dates, exact
  money arithmetic and the business rules (age bands, segments, SLA).
* ``operators`` reusable DataFrame operators: top-k reports, grand-total
  shares, distributed ranking, connected components.
* ``plans``     the batch jobs, one DataFrame function per report.
* ``streaming`` Structured Streaming versions of the running reports.
* ``jobs``      one ``(spark, location)`` entry point per report.
"""

__version__ = "0.1.0"
