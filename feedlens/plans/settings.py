"""The campaign's report settings, shared by the named jobs.

The jobs never read the clock: every window is anchored on an explicit
instant, so a report over the same tables always gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedlens.session import apply_job_conf, ship_package
from feedlens.sources.tables import Tables

# Instant the campaign reports are computed for (UTC).
REPORT_AS_OF = "2025-03-01 06:00:00"
# Instant of the televised debate poll read-out (UTC).
POLL_AS_OF = "2025-02-17 06:00:00"
# Poll read-out window and bucket width, in seconds.
POLL_LENGTH = 84600
POLL_FREQ = 600
POLL_EVENT = "triell_0216"
LIVE_POLL_EVENT = "debatte_0228"
LANGUAGE = "de"
COUNTRY_CODE = "de"
PARTY_CATEGORY = "Parteien"
TOPIC_CATEGORY = "Themen"
PEOPLE_CATEGORY = "Personen"
RANKED_LIST = "politiker_ranking"
REGIONAL_LIST = "landtag_abgeordnete"
# Look-back of the classifier: statuses of the last four weeks.
CLASSIFY_DAYS = 28


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Pin the session settings the jobs rely on and open a data folder."""
    apply_job_conf(spark)
    ship_package(spark)
    return Tables(spark, data_dir)
