"""Declared schemas of the stored tables and of the incoming JSON message.

Every table has a fixed schema; nothing is inferred. Ids are ``bigint``
throughout: post ids exceed 2^53 and must never pass through a double.
"""

from __future__ import annotations

# Author profile as stored (first sighting of an account).
ACCOUNTS_DDL = (
    "id bigint, id_str string, created_at timestamp, name string, screen_name string, "
    "location string, url string, description string, protected boolean, "
    "followers_count int, friends_count int, listed_count int, favourites_count int, "
    "utc_offset int, time_zone string, geo_enabled boolean, verified boolean, "
    "statuses_count int, lang string, contributors_enabled boolean, is_translator boolean, "
    "default_profile boolean, default_profile_image boolean, profile_background_color string, "
    "profile_background_image_url string, profile_background_image_url_https string, "
    "profile_background_tile boolean, profile_image_url string, profile_image_url_https string, "
    "profile_banner_url string, profile_link_color string, profile_sidebar_border_color string, "
    "profile_sidebar_fill_color string, profile_text_color string, "
    "profile_use_background_image string"
)

# One stored status; a retweet is its own row.
POSTS_DDL = (
    "id bigint, id_str string, created_at timestamp, text string, source string, "
    "truncated boolean, in_reply_to_status_id bigint, in_reply_to_status_id_str string, "
    "in_reply_to_user_id bigint, in_reply_to_user_id_str string, in_reply_to_screen_name string, "
    "user_id bigint, retweet_count int, favorite_count int, favorited boolean, "
    "retweeted boolean, possibly_sensitive boolean, filter_level string, lang string, "
    "geo_latitude double, geo_longitude double, place_full_name string, place_country string, "
    "place_id string, retweeted_status_id bigint"
)

URLS_DDL = (
    "status_id bigint, url string, expanded_url string, display_url string, "
    "index_begin int, index_end int"
)
HASHTAGS_DDL = "status_id bigint, text string, index_begin int, index_end int"
MENTIONS_DDL = (
    "status_id bigint, screen_name string, name string, id bigint, id_str string, "
    "index_begin int, index_end int"
)
RAW_DDL = "arrival_seq bigint, id bigint, json string"
TAGS_DDL = (
    "status_id bigint, tag string, category string, classified_at timestamp_ntz, regex string"
)
MARKS_DDL = "status_id bigint, regex string"
LOCATIONS_DDL = (
    "location string, importance double, lat double, lon double, city string, "
    "country string, country_code string, state string"
)
LISTS_DDL = "user_id bigint, screen_name string, list_user string, list_name string"
REJECTS_DDL = "arrival_seq bigint, id bigint, valid boolean, reason string"
DOCS_DDL = (
    "id bigint, arrival_seq bigint, received_at timestamp, retweet_count int, "
    "favorite_count int, doc string"
)
FEED_LINES_DDL = "arrival_seq bigint, received_at timestamp, line string"
SHEET_DDL = "row_no int, type string, filter string, label string"
RULES_DDL = "category string, tag string, regex string"
GAZETTEER_DDL = (
    "place_id bigint, name string, importance double, lat double, lon double, city string, "
    "country string, country_code string, state string"
)

# The author object inside a message: as stored, but created_at is wire text.
# The background-image flag is read as text, as it is stored.
_WIRE_USER = ACCOUNTS_DDL.replace("created_at timestamp", "created_at string")


def _struct_fields(ddl: str) -> str:
    """'a t, b u' -> 'a: t, b: u' for use inside struct<...>."""
    parts = []
    for field in ddl.split(","):
        name, typ = field.strip().split(" ", 1)
        parts.append(f"{name}: {typ}")
    return ", ".join(parts)


# Column receiving the original text of a line that failed to parse, or
# that carried a value of the wrong JSON type (such as a counter as text).
CORRUPT_COLUMN = "_corrupt_record"

# The incoming status message, with the fields the jobs read. Fields not
# named here are ignored by the parser.
MESSAGE_DDL = (
    "id bigint, id_str string, created_at string, text string, source string, "
    "truncated boolean, in_reply_to_status_id bigint, in_reply_to_status_id_str string, "
    "in_reply_to_user_id bigint, in_reply_to_user_id_str string, in_reply_to_screen_name string, "
    "retweet_count int, favorite_count int, favorited boolean, retweeted boolean, "
    "possibly_sensitive boolean, filter_level string, lang string, "
    f"user struct<{_struct_fields(_WIRE_USER)}>, "
    "geo struct<coordinates: array<double>>, "
    "place struct<id: string, full_name: string, country: string>, "
    "retweeted_status struct<id: bigint, user: struct<id: bigint>>, "
    "entities struct<"
    "urls: array<struct<url: string, expanded_url: string, display_url: string, indices: array<int>>>, "
    "hashtags: array<struct<text: string, indices: array<int>>>, "
    "user_mentions: array<struct<screen_name: string, name: string, id: bigint, id_str: string, "
    "indices: array<int>>>>, "
    f"{CORRUPT_COLUMN} string"
)


def columns(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return [f.strip().split(" ", 1)[0] for f in ddl.split(",")]


POSTS_COLUMNS = columns(POSTS_DDL)
ACCOUNTS_COLUMNS = columns(ACCOUNTS_DDL)
