"""churnwise: account-churn analytics for subscription businesses on Apache Spark.

The library turns five raw relational exports (accounts, subscriptions, product usage,
support tickets and churn events) into one point-in-time feature row per account,
profiles churn by segment, splits the rows reproducibly, trains Spark ML classifiers,
tunes decision thresholds and reports exact evaluation metrics and churn drivers.

Every step is a DataFrame-in, DataFrame-out function so that Catalyst plans the whole
job and the work spreads across a cluster; only fitted statistics, model parameters and
finished reports ever reach the Spark driver.
"""

__version__ = "0.1.0"
