"""The nightly job on the smallest tables: the second night finds nothing new, and late posts are tagged."""

import os

import pytest

from feedlens.operators import geo
from feedlens.plans import nightly
from feedlens.plans.settings import open_tables


@pytest.fixture(scope="module")
def nights(spark, sf0001, tmp_path_factory):
    t = open_tables(spark, sf0001)
    before = nightly.Stored(t.posts, t.accounts, t.post_hashtags, t.post_mentions, t.post_tags, t.tag_marks, t.place_names)
    folder = str(tmp_path_factory.mktemp("nightly"))
    first = nightly.refresh(before, t.feed_lines, t.tag_rules, t.gazetteer, os.path.join(folder, "first"))
    second = nightly.refresh(first, t.feed_lines, t.tag_rules, t.gazetteer, os.path.join(folder, "second"))
    return before, first, second, folder


def sizes(stored, names):
    return {name: getattr(stored, name).count() for name in names}


def test_a_second_night_appends_nothing(nights):
    before, first, second, _ = nights
    names = ["posts", "accounts", "post_hashtags", "post_mentions", "place_names"]
    assert all(n > sizes(before, [name])[name] for name, n in sizes(first, names).items())
    assert sizes(second, names) == sizes(first, names)


def test_late_posts_are_tried_with_every_rule(nights):
    """New posts below a rule's mark get the tags that a run without marks gives them."""
    from feedlens.operators.classify import classify_regex
    from feedlens.plans import settings as S

    before, first, _, _ = nights
    new = first.posts.join(before.posts.select("id"), "id", "left_anti")
    rules = first.post_tags.select("category", "tag", "regex").where("regex is not null").distinct()
    found = classify_regex(new, first.accounts, rules, S.REPORT_AS_OF).select("status_id", "tag", "category", "regex")
    assert found.count() > 0 and found.exceptAll(first.post_tags.select("status_id", "tag", "category", "regex")).count() == 0


def test_reports_are_written_from_the_grown_tables(spark, nights):
    _, first, _, folder = nights
    reports = os.path.join(folder, "first", "reports")
    names = {name for name in os.listdir(reports) if not name.startswith("_")}
    assert names == {"parteien.csv", "themen.csv", "hashtags_de.csv", "parteien_laender.csv", "parteien_woche.csv", "parteien_woche.json", "personen_monat.csv"}
    written = spark.read.option("header", True).csv(os.path.join(reports, "parteien_laender.csv"))
    assert written.count() == geo.tag_state_share(first.posts, first.post_tags, first.accounts, first.place_names).count()
