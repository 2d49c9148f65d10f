"""keepwise: subscription-retention analytics on Spark.

Stages subscriber exports and activity feeds, builds billing, support and usage
marts, derives customer health features, trains cancellation classifiers with MLlib and
turns scores into a capacity-limited outreach list, with what-if analysis, model
monitoring, data-quality checks and report queries.  Everything is a
``DataFrame -> DataFrame`` function, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
