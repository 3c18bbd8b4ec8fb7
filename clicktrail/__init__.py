"""clicktrail: clickstream journey analytics on Spark.

Given a browser click log and one destination site, the library cuts each
user's history into the sessions that lead to the site, splits them at
unusual time gaps, packs the last stretch into one journey row, and reports
the common paths, the searches behind them and the longest journeys.  For
clicks on the site itself it labels visits, summarises them and shows which
sections hold people and where they leave.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own windows, aggregates and array functions.
"""

from clicktrail.config import Settings

__all__ = ["Settings"]
