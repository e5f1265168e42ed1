"""tagpulse: hashtag analytics on Spark.

Posts land from a social feed; tagpulse filters and flattens them into a
per-post table and a per-hashtag occurrence table, ranks hashtags and
languages over trailing periods, keeps a live feed of the newest hashtags,
searches stored posts, and counts trend locations by country.  The same
DataFrame transformations serve batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
