"""meteoframe: weather-station analytics on Spark.

Turns raw station feeds (saved JSON API responses and a CSV history archive)
into dashboard reports: yearly temperature and rainfall summaries set against
each calendar day's history, hourly conditions in US units, and a set of
data-quality and climate analytics. Every job is a DataFrame plan; the same
definitions serve batch backfills and Structured Streaming.
"""

DEFAULT_ZONE = "America/New_York"
DEFAULT_AS_OF = "2024-10-15T16:00:00Z"

__all__ = ["DEFAULT_ZONE", "DEFAULT_AS_OF"]
