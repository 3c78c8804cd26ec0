"""Locations: pending keys, coordinates, gazetteer lookup, refresh, state shares."""

from feedlens.operators import geo

LOC = "location string, importance double, lat double, lon double, city string, country string, " \
      "country_code string, state string"
GAZ = "place_id bigint, name string, importance double, lat double, lon double, city string, " \
      "country string, country_code string, state string"


def test_coordinates(spark):
    pending = spark.createDataFrame([("üt: 52.5167,13.3833",), ("-33.9 / 151.2",), ("99.0,13.0",),
                                     ("berlin",)], "location string")
    got = {r["location"]: (r["lat"], r["lon"]) for r in geo.locations_coordinates(pending).collect()}
    assert got == {"üt: 52.5167,13.3833": (52.5167, 13.3833), "-33.9 / 151.2": (-33.9, 151.2)}


def test_geocode_best_match_or_nulls(spark):
    gaz = spark.createDataFrame([
        (1, "berlin", 0.9, 52.5, 13.4, "Berlin", "Deutschland", "de", "Berlin"),
        (2, "berlin", 0.5, 40.0, -75.0, "Berlin", "USA", "us", "NJ"),
        (3, "köln", 0.7, 50.9, 6.9, "Köln", "Deutschland", "de", "NRW"),
        (4, "köln", 0.7, 0.0, 0.0, "Other", "Deutschland", "de", "X")], GAZ)
    pending = spark.createDataFrame([("berlin",), ("köln",), ("münchen, bayern",)], "location string")
    got = {r["location"]: (r["country_code"], r["city"]) for r in geo.locations_geocode(pending, gaz).collect()}
    assert got == {"berlin": ("de", "Berlin"), "köln": ("de", "Köln"), "münchen, bayern": (None, None)}


def test_refresh_leaves_nothing_pending(spark, sf0001):
    from feedlens.sources.tables import Tables
    t = Tables(spark, sf0001)
    refreshed = geo.locations_refresh(t.accounts, t.place_names, t.gazetteer)
    assert geo.locations_pending(t.accounts, refreshed).count() == 0
    assert refreshed.count() == t.place_names.count() + geo.locations_pending(t.accounts, t.place_names).count()


def test_state_share_raw_and_normalised_key(spark):
    posts = spark.createDataFrame([(i, u) for i, u in [(1, 10), (2, 10), (3, 10), (4, 11)]],
                                  "id bigint, user_id bigint")
    tags = spark.createDataFrame([(i, "BU", "Parteien") for i in (1, 2, 3, 4)],
                                 "status_id bigint, tag string, category string")
    accounts = spark.createDataFrame([(10, "berlin"), (11, "Berlin")], "id bigint, location string")
    places = spark.createDataFrame([("berlin", None, None, None, "Berlin", "D", "de", "Berlin")], LOC)
    raw = geo.tag_state_share(posts, tags, accounts, places).collect()
    keyed = geo.tag_state_share(posts, tags, accounts, places, normalize_key=True).collect()
    assert [(r["cnt"], r["pct"]) for r in raw] == [(3.0, 300.0)]
    assert [(r["cnt"], r["pct"]) for r in keyed] == [(4.0, 400.0)]
