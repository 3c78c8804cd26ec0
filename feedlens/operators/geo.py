"""Profile locations: what is pending, coordinates in the text, gazetteer
lookup, the refreshed location table and the regional reports.

The location table is keyed by the trimmed, lower-cased profile text. A
location is resolved once: from coordinates written into it, else from the
gazetteer's best entry of exactly that name; a miss is stored as a row of
nulls so it is not looked up again.

The gazetteer stands in for a remote geocoder; it is an ordinary table
joined by name, so the lookup runs as one distributed join instead of one
request per location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.schemas import LOCATIONS_DDL, columns

LOCATION_COLUMNS = columns(LOCATIONS_DDL)

# Two whole signed decimals separated by a comma or slash, spaces allowed around it.
COORDINATE_PATTERN = r"(?<![0-9.])(-?[0-9]+(?:\.[0-9]+)?) *[,/] *(-?[0-9]+(?:\.[0-9]+)?)(?![0-9]|\.[0-9])"


def location_key(col: Column) -> Column:
    """The stored form of a profile location: spaces trimmed, lower-cased."""
    return F.lower(F.trim(col))


def locations_pending(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct normalised profile locations not yet in the location table."""
    keys = (accounts.select(location_key(F.col("location")).alias("location"))
            .filter(F.col("location").isNotNull()).distinct())
    known = locations.select(F.col("location").alias("_known"))
    return keys.join(known, keys["location"] == known["_known"], "left_anti")


def locations_coordinates(pending: DataFrame) -> DataFrame:
    """(location, lat, lon) for locations holding a coordinate pair; the first in range counts."""
    sides = [F.regexp_extract_all("location", F.lit(COORDINATE_PATTERN), F.lit(i)) for i in (1, 2)]
    pairs = F.zip_with(*sides, lambda a, b: F.struct(a.try_cast("double").alias("lat"), b.try_cast("double").alias("lon")))
    valid = F.filter(pairs, lambda p: p["lat"].between(-90.0, 90.0) & p["lon"].between(-180.0, 180.0))
    found = pending.select("location", F.get(valid, F.lit(0)).alias("at")).where(F.col("at").isNotNull())
    return found.select("location", "at.lat", "at.lon")


def best_places(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer entry per name: highest importance, then lowest place_id."""
    w = Window.partitionBy("name").orderBy(F.col("importance").desc(), F.col("place_id").asc())
    return (gazetteer.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def locations_geocode(pending: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Best gazetteer match per pending location, or a row of nulls on a miss."""
    best = best_places(gazetteer)
    joined = pending.join(best, pending["location"] == best["name"], "left")
    return joined.select("location", "importance", "lat", "lon", "city", "country",
                         "country_code", "state")


def locations_resolve(pending: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolved rows for pending locations: coordinates first, else the gazetteer."""
    coords = locations_coordinates(pending)
    rest = pending.join(coords.select(F.col("location").alias("_c")),
                        pending["location"] == F.col("_c"), "left_anti")
    from_coords = coords.select(
        "location", F.lit(None).cast("double").alias("importance"), "lat", "lon",
        *[F.lit(None).cast("string").alias(c) for c in ("city", "country", "country_code", "state")])
    return from_coords.unionByName(locations_geocode(rest, gazetteer))


def locations_refresh(accounts: DataFrame, locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The location table after resolving everything pending, misses included."""
    pending = locations_pending(accounts, locations)
    return locations.select(*LOCATION_COLUMNS).unionByName(locations_resolve(pending, gazetteer))


def _places_in(locations: DataFrame, country_code: str) -> DataFrame:
    return locations.filter(F.col("country_code") == country_code)


def locations_by_state(locations: DataFrame, country_code: str = "de") -> DataFrame:
    return (_places_in(locations, country_code).groupBy("state").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("state").asc_nulls_first()))


def locations_by_city(locations: DataFrame, country_code: str = "de") -> DataFrame:
    return (_places_in(locations, country_code).groupBy("city").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("city").asc_nulls_first()))


def tag_state_share(posts: DataFrame, tags: DataFrame, accounts: DataFrame, locations: DataFrame,
                    category: str = "Parteien", country_code: str = "de",
                    normalize_key: bool = False) -> DataFrame:
    """Distinct tagged posts per (tag, state), as a share of the state's location rows.

    By default the account's raw profile text is the join key, as stored
    reports always did, so 'Berlin' never meets the stored 'berlin';
    ``normalize_key`` compares the normalised form instead.
    """
    places = _places_in(locations, country_code)
    key = location_key(F.col("location")) if normalize_key else F.col("location")
    # Dimension side first: account -> state, one row per (account, state).
    account_state = (accounts.select(F.col("id").alias("user_id"), key.alias("_loc"))
                     .join(places.filter(F.col("state").isNotNull())
                           .select(F.col("location").alias("_loc"), "state"), "_loc")
                     .select("user_id", "state").distinct())
    t = tags.filter(F.col("category") == category).select("status_id", "tag")
    p = posts.select("id", "user_id")
    tagged = t.join(p, t["status_id"] == p["id"]).select("tag", "id", "user_id")
    counts = (tagged.join(account_state, "user_id")
              .groupBy("tag", "state").agg(F.count_distinct("id").cast("double").alias("cnt")))
    totals = places.groupBy("state").agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.join(totals, "state")
            .select("tag", "state", "cnt", (F.col("cnt") / F.col("_rows") * 100.0).alias("pct"))
            .orderBy(F.col("pct").desc(), "tag", "state"))


LOCATIONS_PENDING_SQL = """
SELECT DISTINCT lower(trim(location, ' ')) AS location FROM accounts
WHERE location IS NOT NULL
  AND lower(trim(location, ' ')) NOT IN (SELECT location FROM place_names)
"""

_PENDING_CTE = """
WITH pending AS (
  SELECT DISTINCT lower(trim(location, ' ')) AS location FROM accounts
  WHERE location IS NOT NULL
    AND lower(trim(location, ' ')) NOT IN (SELECT location FROM place_names)
), pairs AS (
  SELECT location,
         TRY_CAST(regexp_extract(location, '(-?[0-9]+(?:\\.[0-9]+)?) *[,/] *(-?[0-9]+(?:\\.[0-9]+)?)', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(location, '(-?[0-9]+(?:\\.[0-9]+)?) *[,/] *(-?[0-9]+(?:\\.[0-9]+)?)', 2) AS DOUBLE) AS lon
  FROM pending
  WHERE regexp_matches(location, '(-?[0-9]+(?:\\.[0-9]+)?) *[,/] *(-?[0-9]+(?:\\.[0-9]+)?)')
), coords AS (
  SELECT * FROM pairs WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), best AS (
  SELECT * FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY importance DESC, place_id) = 1
), geocoded AS (
  SELECT p.location, b.importance, b.lat, b.lon, b.city, b.country, b.country_code, b.state
  FROM pending p LEFT JOIN best b ON b.name = p.location
  WHERE p.location NOT IN (SELECT location FROM coords)
)
"""

LOCATIONS_COORDINATES_SQL = _PENDING_CTE + "SELECT location, lat, lon FROM coords"

LOCATIONS_GEOCODE_SQL = _PENDING_CTE + "SELECT * FROM geocoded"

LOCATIONS_REFRESH_SQL = _PENDING_CTE + """
SELECT location, importance, lat, lon, city, country, country_code, state FROM place_names
UNION ALL
SELECT location, NULL, lat, lon, NULL, NULL, NULL, NULL FROM coords
UNION ALL
SELECT * FROM geocoded
"""
