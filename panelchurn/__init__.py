"""Customer-churn analytics on Apache Spark.

``functions`` holds column expressions, ``sources`` the readers, writers and
storage locations, ``operators`` the DataFrame-to-DataFrame steps, ``plans``
the jobs that a scheduler runs, and ``streaming`` the Structured Streaming
jobs that keep the panel, feature and score tables current.
"""
