"""The hour-by-hour dragnet replay against a plain-Python simulation of it."""

import datetime as dt
import json
import re

import duckdb
import regex

from feedlens.operators import dragnet
from feedlens.plans import subscribe

import sqlcheck

WIRE = re.compile(r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")
TOKEN = regex.compile(r"[\p{L}\p{Nd}_]+")


def number(v):
    return isinstance(v, int) and not isinstance(v, bool)


def tokens(text):
    return {t.lower() for t in TOKEN.findall(text or "")}


def valid(o):
    if not isinstance(o, dict) or not number(o.get("id")):
        return False
    if any(o.get(k) is not None and not number(o.get(k)) for k in ("retweet_count", "favorite_count")):
        return False
    u = o.get("user")
    if any(o.get(k) is None for k in ("id_str", "text", "source", "created_at", "user")):
        return False
    if not number(u.get("id")) or u.get("screen_name") is None:
        return False
    return bool(WIRE.match(o["created_at"]))


def simulate(d):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    sheet = con.execute(f"select row_no, type, filter from '{d}/sheet_rows.parquet' order by row_no").fetchall()
    terms = []
    for _, typ, flt in sheet:
        if typ == "track" and flt is not None:
            for piece in flt.split(","):
                term = piece.strip(" \t").lower()
                if term and term not in terms:
                    terms.append(term)
    terms = [(t, [x.lower() for x in TOKEN.findall(t)]) for t in terms[:398]]
    members = con.execute(f"select user_id, list_user, list_name from '{d}/list_members.parquet'").fetchall()
    base_follow = []
    for _, typ, flt in sheet:
        if typ == "follow" and flt and "/" in flt:
            owner, slug = (x.strip() for x in flt.split("/", 1))
            for uid in sorted({m[0] for m in members if m[1] == owner and m[2] == slug}):
                if uid not in base_follow:
                    base_follow.append(uid)
    mention_n = {(sn, i): n for sn, i, n in con.execute(
        f"select screen_name, id, count(*) from '{d}/post_mentions.parquet' group by all").fetchall()}
    post_n = {u: n for u, n in con.execute(
        f"select user_id, count(*) from '{d}/posts.parquet' group by all").fetchall()}
    accounts = {i: sn for i, sn in con.execute(f"select id, screen_name from '{d}/accounts.parquet'").fetchall()}
    stored = {r[0] for r in con.execute(f"select id from '{d}/posts.parquet'").fetchall()}
    known_authors = set(accounts)

    first = {}
    for seq, received, line in con.execute(
            f"select arrival_seq, received_at, line from '{d}/feed_lines.parquet' order by arrival_seq").fetchall():
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if valid(o) and o["id"] not in first:
            hour = received.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            first[o["id"]] = (seq, hour, o)
    by_hour = {}
    for sid, (seq, hour, o) in first.items():
        by_hour.setdefault(hour, []).append((seq, o))

    out = []
    for hour in sorted(by_hour):
        cands = {(sn, i) for (sn, i), n in mention_n.items() if n > 5}
        cands |= {(sn, i) for i, sn in accounts.items() if max(post_n.get(i, 0), 1) > 5}
        ordered = sorted(cands, key=lambda c: (c[1] is not None, c[1], c[0] is not None, c[0]))[:80000]
        follow = []
        for uid in base_follow + [c[1] for c in ordered]:
            if uid is not None and uid not in follow:
                follow.append(uid)
        follow = set(follow[:99998])
        accepted = []
        for seq, o in sorted(by_hour[hour], key=lambda x: x[0]):
            if o.get("lang") != "de":
                continue
            toks = tokens(o["text"])
            for url in (o.get("entities") or {}).get("urls") or []:
                toks |= tokens(url.get("expanded_url"))
            by_track = any(all(x in toks for x in tt) for _, tt in terms)
            roles = [o["user"]["id"], ((o.get("retweeted_status") or {}).get("user") or {}).get("id"),
                     o.get("in_reply_to_user_id")]
            by_follow = any(r is not None and r in follow for r in roles)
            if by_track or by_follow:
                accepted.append(o)
                out.append((o["id"], hour.isoformat(sep=" "), by_track, by_follow))
        for o in accepted:
            uid = o["user"]["id"]
            if uid not in known_authors:
                known_authors.add(uid)
                accounts[uid] = o["user"]["screen_name"]
            if o["id"] not in stored:
                post_n[uid] = post_n.get(uid, 0) + 1
                for m in (o.get("entities") or {}).get("user_mentions") or []:
                    key = (m.get("screen_name"), m.get("id"))
                    mention_n[key] = mention_n.get(key, 0) + 1
    return out


def test_replay_matches_simulation(spark, sf0001):
    want = simulate(sf0001)
    got = sqlcheck.spark_rows(subscribe.subscription_refresh_hourly(spark, sf0001))
    assert want and sqlcheck.same_rows(got, want), sqlcheck.diff(got, want)


def status(sid, user, text):
    """A made-up feed line."""
    return json.dumps({"id": sid, "id_str": str(sid), "text": text, "source": "web", "lang": "de",
                       "created_at": "Sat Feb 01 10:00:00 +0000 2025", "user": {"id": user, "screen_name": f"u{user}"}})


def test_replay_reads_the_feed_once(spark, tmp_path):
    """Six statuses with a tracked term make their author followed in the next hour; later hours don't read messages again."""
    at = dt.datetime(2025, 2, 1, 10, tzinfo=dt.timezone.utc)
    lines = [(i, at, status(i, 7, "wahl")) for i in range(6)]
    lines += [(10 + i, at + dt.timedelta(hours=1), status(10 + i, 7 + i, "nichts")) for i in range(2)]
    frame = spark.createDataFrame
    got = dragnet.replay_hourly(
        spark, frame(lines, "arrival_seq bigint, received_at timestamp, line string"), frame([], "id bigint, user_id bigint"),
        frame([], "id bigint, screen_name string"), frame([], "screen_name string, id bigint"),
        frame([], "user_id bigint, list_user string, list_name string"),
        frame([(1, "track", "wahl")], "row_no int, type string, filter string"), str(tmp_path))
    assert sorted((r.id, r.by_track, r.by_follow) for r in got.collect()) == [*((i, True, False) for i in range(6)), (10, False, True)]
    assert not {"msg", "line"} & set(spark.read.parquet(str(tmp_path / "lines")).columns)
