"""Hand-made faults: lines cut off anywhere, offsets other than UTC, coordinates among other numbers."""

from feedlens.operators.geo import locations_coordinates
from feedlens.operators.ingest import status_doc_upsert, status_flatten, status_validate
from feedlens.sources.feed import has_id, parse_feed

# A made-up status.
LINE = ('{"id": 7, "id_str": "7", "created_at": "Sun Feb 16 20:00:00 +0000 2025", "text": "Hallo {x}", "source": "web", '
        '"user": {"id": 3, "screen_name": "a"}, "entities": {"hashtags": [], "urls": []}}')
FEED = "arrival_seq bigint, received_at timestamp, line string"


def test_no_cut_off_line_has_an_id(spark):
    lines = spark.createDataFrame([(i, None, LINE[:i]) for i in range(len(LINE) + 1)], FEED)
    assert [r.arrival_seq for r in parse_feed(lines).where(has_id()).collect()] == [len(LINE)]


def test_a_cut_off_delivery_replaces_nothing(spark):
    lines = spark.createDataFrame([(1, None, LINE), (2, None, LINE[:-5])], FEED)
    assert [r.arrival_seq for r in status_doc_upsert(lines).collect()] == [1]


def test_verdicts_of_odd_lines(spark):
    def status(old, new):
        assert old in LINE
        return LINE.replace(old, new)

    cases = [
        (LINE, None), (f" {LINE}\n", None),
        (LINE + " x", "unparsable"), (LINE + LINE, "unparsable"), (f"{LINE},{LINE}", "unparsable"),
        (LINE + ',"b":1', "unparsable"), (LINE + "] x", "unparsable"), (LINE + "} x", "unparsable"),
        ("[1]", "unparsable"), ("5", "unparsable"), ("", "unparsable"), (None, "unparsable"), ("{}", "no_id"),
        (status('"id": 7', '"id": "7"'), "unparsable"), (status('"id": 7', '"id": 1.5'), "no_id"),
        (status('"id": 3', '"id": "3"'), "unparsable"), (status('"id": 3', '"id": null'), "missing_field"),
        (status("+0000", "+0200"), "missing_field"),
        (status('"source"', '"retweet_count": "5", "source"'), "unparsable"),
        (status('"source"', '"retweet_count": 3000000000, "source"'), None),
        (status('"source"', '"truncated": 0, "possibly_sensitive": "no", "place": "here", "source"'), None),
        (status('"id": 3', '"id": 3, "verified": "yes"'), None),
        (status('"hashtags": []', '"hashtags": [{"text": "x", "indices": ["a", "b"]}]'), None),
        (status('"source"', '"geo": {"coordinates": ["a", "b"]}, "source"'), None),
    ]
    lines = spark.createDataFrame([(i, None, line) for i, (line, _) in enumerate(cases)], FEED)
    got = {r.arrival_seq: r.reason for r in status_validate(lines).collect()}
    assert [(line, got[i]) for i, (line, _) in enumerate(cases)] == cases
    kept = {r.arrival_seq for r in status_flatten(lines).collect()}
    assert kept == {i for i, (_, reason) in enumerate(cases) if reason is None}


def test_first_coordinates_in_range_count(spark):
    texts = ["100,200 48.1,11.5", "v1.2.3,4", "52.52, 13.405", "91,0", "-33.9/151.2 x", None]
    got = locations_coordinates(spark.createDataFrame([(t,) for t in texts], "location string")).collect()
    assert {r.location: (r.lat, r.lon) for r in got} == {
        "100,200 48.1,11.5": (48.1, 11.5), "52.52, 13.405": (52.52, 13.405), "-33.9/151.2 x": (-33.9, 151.2)}
