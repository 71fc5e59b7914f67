"""jobsight: a Spark-native job-posting tracker.

Landed search-API responses are flattened and deduplicated into a posting
store, posting pages from a crawl history fill in full text, each posting is
tagged against a fixed skill vocabulary, and reports summarise demand by role,
skill, category, company and pull week.  Every step is a DataFrame
transformation; the jobs that change the store write new snapshots instead of
updating files in place.
"""

__version__ = "0.1.0"
