"""requestlens: Spark analytics for municipal service requests.

Loads raw request exports, assigns boroughs by postal code, counts demand by
place, category and time, measures how long agencies take to close requests,
follows the status-change feed, and trains a random forest that predicts time
to close. Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
