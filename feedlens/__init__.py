"""feedlens: Spark jobs for a collected feed of short public posts.

The package turns raw JSON deliveries into stored tables (posts, accounts,
hashtags, mentions, links, raw payloads), tags posts with regular-expression
rules, resolves profile locations against a gazetteer, and computes the
campaign reports: tag trends, regional shares, activity and repost
leaderboards and live hashtag polls.

Layout:

- ``sources``   reading tables, feed lines and control inputs; the append store
- ``functions`` column expressions shared by the operators (time, text, regex)
- ``operators`` DataFrame-to-DataFrame transforms, one per job
- ``plans``     named jobs of ``(spark, data_dir)`` with the campaign's settings
- ``streaming`` the Structured Streaming forms of ingest, polls and filters

``python -m feedlens --list`` lists the named jobs; ``python -m feedlens JOB
DATA_DIR`` runs one.
"""

__version__ = "0.1.0"
