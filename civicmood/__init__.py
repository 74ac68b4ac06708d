"""civicmood: sentiment analytics for city community forums on Apache Spark.

Raw listings and comments land as files; the collection jobs deduplicate, gate,
normalize and score them with a lexicon-and-rules scorer written as DataFrame
operations, then merge them into keyed, date-partitioned tables. The analytics
read those tables and answer the dashboard's questions: city comparison, daily
and rolling trends, weekday-by-hour patterns, engagement, keywords and top lists.

Every operator takes and returns DataFrames and never collects rows to the
driver; clocks (``as_of``, ``written_at``) and paths are arguments.
"""

__version__ = "0.1.0"
