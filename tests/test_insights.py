"""Conversations, influence, impact and terms: brute force on small made-up tables, and cases worked by hand."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.operators.influence import account_impact, attention, audience_overlap, influence_rank
from feedlens.operators import influence, profiles
from feedlens.operators.profiles import profile_history
from feedlens.operators.terms import account_terms, trending_terms
from feedlens.operators.threads import reply_threads

POSTS = ("id bigint, user_id bigint, created_at timestamp, text string, lang string, in_reply_to_status_id bigint, "
         "in_reply_to_user_id bigint, retweeted_status_id bigint")
MENTIONS = "status_id bigint, id bigint"


def at(day, hour=12):
    return dt.datetime(2025, 1, day, hour)


def post(i, user=1, day=6, text="", lang="de", reply=None, to=None, retweet=None):
    return (i, user, at(day), text, lang, reply, to, retweet)


# ---------------------------------------------------------------- conversations

def threads_of(links):
    lowest = {}

    def find(x):
        while lowest.setdefault(x, x) != x:
            x = lowest[x]
        return x

    for a, b in links.items():
        a, b = sorted((find(a), find(b)))
        lowest[b] = a
    members = defaultdict(set)
    for x in list(lowest):
        members[find(x)].add(x)
    return members


@pytest.mark.parametrize("seed", range(2))
def test_threads_are_those_of_brute_force(spark, seed):
    """Random replies with circles, one reply to itself, a long chain, a popular status, and targets that aren't stored."""
    rnd = random.Random(seed)
    links = {i: rnd.randint(0, 400) for i in range(0, 300, rnd.choice((1, 2, 3)))} | {500: 500}
    links |= {1000 + i: 1001 + i for i in range(70)} | {2000 + i: 2000 + (i + 1) % 33 for i in range(33)} | {3000 + i: 1999 for i in range(200)}
    links |= {4001: 4000, 4002: 4000}
    stored = {*links, *range(0, 400, 2), 1999, 5000}
    posts = spark.createDataFrame([post(i, i % 7, 1 + i % 28, reply=links.get(i)) for i in stored], POSTS)
    expected = set()
    for low, members in threads_of(links).items():
        kept = members & stored
        days = [1 + i % 28 for i in kept]
        expected.add((low, len(kept), len(members) - len(kept), len({i % 7 for i in kept}), at(min(days)), at(max(days))))
    got = reply_threads(posts).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_replies_no_threads(spark):
    assert reply_threads(spark.createDataFrame([post(1), post(2)], POSTS)).count() == 0


# ---------------------------------------------------------------- influence

def solved(links):
    nodes = sorted({x for pair in links for x in pair})
    at_node = {x: i for i, x in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in links.items():
        step[at_node[b], at_node[a]] = w
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / len(nodes))
    rank = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, rank))


GRAPHS = {
    "random": {(random.Random(i).randint(0, 60), 61 + i % 40 if i % 3 else i % 60): 1 + i % 5 for i in range(300)},
    "circle": {(i, (i + 1) % 9): 1 for i in range(9)},
    "two sides": {(i, 10 + j): 1 + i * j for i in range(4) for j in range(5)} | {(10 + j, i): 1 for i in range(4) for j in range(5) if i != j},
    "star": {(i, 0): 1 for i in range(1, 50)},
    "chain into a circle": {(i, i + 1): 2 for i in range(30)} | {(30, 28): 1},
}
# The last four side by side in one network.
GRAPHS = {"random": GRAPHS["random"], "apart": {(a + 100 * k, b + 100 * k): w for k, name in enumerate(list(GRAPHS)[1:]) for (a, b), w in GRAPHS[name].items()}}


@pytest.mark.parametrize("name", GRAPHS)
def test_ranks_solve_the_equation(spark, name):
    links = {pair: w for pair, w in GRAPHS[name].items() if pair[0] != pair[1]}
    rows = [(a, b, w) for (a, b), w in links.items()]
    got = {r["user_id"]: r for r in influence_rank(spark.createDataFrame(rows, "source bigint, target bigint, weight bigint")).collect()}
    expected = solved(links)
    assert set(got) == set(expected)
    assert all(abs(got[x]["rank"] - rank) <= 1e-6 * rank for x, rank in expected.items())
    drawn = Counter()
    for (_, b), w in links.items():
        drawn[b] += w
    assert all(got[x]["attention"] == drawn[x] for x in got)


def test_only_accounts_that_draw_and_give_attention_take_part_in_rounds(spark, tmp_path, monkeypatch):
    """A circle of three accounts, with 40 that only point to it and 40 that it only points to; links are kept three to a row or so."""
    monkeypatch.setattr(influence, "new_work_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(influence, "LINKS_IN_A_ROW", 3)
    links = {(i, (i + 1) % 3): 1 for i in range(3)} | {(100 + i, i % 3): 1 + i for i in range(40)} | {(i % 3, 200 + i): 1 + i % 4 for i in range(40)}
    rows = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "source bigint, target bigint, weight bigint")
    got = {r["user_id"]: r["rank"] for r in influence_rank(rows).collect()}
    assert got == pytest.approx(solved(links), rel=1e-6)
    assert {r["user_id"] for r in spark.read.parquet(f"{tmp_path}/1").collect()} == {0, 1, 2}


def test_a_post_points_to_an_account_once(spark):
    """Post 2 retweets, answers and twice mentions account 1; post 3 is by account 1 itself; post 4 retweets an unknown status."""
    posts = spark.createDataFrame([post(1, 1), post(2, 2, to=1, retweet=1), post(3, 1, to=1, retweet=1), post(4, 2, retweet=99)], POSTS)
    mentions = spark.createDataFrame([(2, 1), (2, 1), (2, 5), (4, 1), (4, None), (77, 1), (3, 1)], MENTIONS)
    assert {tuple(r) for r in attention(posts, mentions).collect()} == {(2, 1, 2), (2, 5, 1)}
    assert influence_rank(attention(posts.limit(0), mentions)).count() == 0


def test_impact_counts_each_kind_once(spark):
    posts = spark.createDataFrame([
        post(1, 10, 6), post(2, 10, 12), post(3, 20, 12, to=10, retweet=1), post(4, 20, 13, retweet=1), post(5, 30, 13, to=10),
        post(6, 10, 13, to=10, retweet=3), post(7, 40, 14), post(8, 50, 14, retweet=7)], POSTS)
    mentions = spark.createDataFrame([(3, 10), (3, 10), (7, 10), (7, 60), (8, None)], MENTIONS)
    followed = spark.createDataFrame([(10,), (60,), (70,), (10,)], "user_id bigint")
    got = {tuple(r) for r in account_impact(posts, mentions, followed).collect()}
    first, second = dt.date(2025, 1, 6), dt.date(2025, 1, 13)
    assert got == {(10, first, 2, 1, 1, 1, 1), (10, second, 1, 1, 1, 1, 3), (60, second, 0, 0, 0, 1, 1)}


def test_audiences_overlap_as_in_brute_force(spark):
    rnd = random.Random(8)
    posts = [post(i, rnd.randint(1, 25), to=rnd.choice([None, 1, 2, 3, 4])) for i in range(150)]
    mentions = [(rnd.randint(0, 160), rnd.randint(1, 6)) for _ in range(80)] * 2
    author, audience = {p[0]: p[1] for p in posts}, defaultdict(set)
    for account, by in [(p[6], p[1]) for p in posts] + [(m, author.get(i)) for i, m in mentions]:
        if account in (1, 2, 3, 5, 30) and by not in (None, account):
            audience[account].add(by)
    expected = {(a, b, len(audience[a]), len(audience[b]), len(audience[a] & audience[b]), round(len(audience[a] & audience[b]) / len(audience[a] | audience[b]), 9))
                for a in audience for b in audience if a < b and audience[a] & audience[b]}
    followed = spark.createDataFrame([(i,) for i in (1, 2, 3, 5, 30, 1)], "user_id bigint")
    got = audience_overlap(spark.createDataFrame(posts, POSTS), spark.createDataFrame(mentions, MENTIONS), followed).collect()
    assert {(*tuple(r)[:5], round(r["overlap"], 9)) for r in got} == expected and len(got) == len(expected) == 6


@pytest.mark.parametrize("stretch", [10_000, 2])
def test_profiles_that_change_and_change_back(spark, stretch, monkeypatch):
    """Made up: account 1 is renamed and renamed back, 2 is only stored, 3 is new and has no location at first."""
    monkeypatch.setattr(profiles, "STRETCH", stretch)
    accounts = spark.createDataFrame([(1, "A", "a", None, "", 5), (2, "B", "b", "x", "y", None)],
                                     "id bigint, name string, screen_name string, location string, description string, followers_count int")
    seen = [(1, "A", None, 6), (1, "A2", None, 7), (1, "A2", None, None), (3, "C", None, 1), (1, "A", None, 9), (3, "C", "", 2), (1, "A", None, 8), (3, "C", "", 3)]
    rows = [(i, at(1 + i), (((user, name, {1: "a", 3: "c"}[user], place, "", n),))) for i, (user, name, place, n) in enumerate(seen)]
    valid = spark.createDataFrame(rows, "arrival_seq bigint, received_at timestamp, msg struct<user: struct<id: bigint, name: string, "
                                        "screen_name: string, location: string, description: string, followers_count: int>>")
    got = {(r["user_id"], r["version"]): (r["name"], r["location"], r["since"], r["until"], r["followers_first"], r["followers_last"])
           for r in profile_history(accounts, valid).collect()}
    assert got == {(1, 1): ("A", None, None, at(2), 5, 6), (1, 2): ("A2", None, at(2), at(5), 7, None), (1, 3): ("A", None, at(5), None, 9, 8),
                   (2, 1): ("B", "x", None, None, None, None), (3, 1): ("C", None, at(4), at(6), 1, 1), (3, 2): ("C", "", at(6), None, 2, 3)}


# ---------------------------------------------------------------- terms

def test_terms_of_accounts_worked_by_hand(spark):
    posts = spark.createDataFrame([
        post(1, 1, text="Steuern, steuern! HTTPS://x.de/steuern?a=1 Grüße"), post(2, 1, text="#Steuern"), post(3, 2, text="gruße an alle"),
        post(4, 3, text="grüße"), post(5, 3, text="rente rente", retweet=1), post(6, 4, text="!! https://x.de"), post(7, 9, text="grüße steuern")], POSTS)
    followed = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "user_id bigint")
    got = {(r["user_id"], r["term"]): (r["uses"], r["posts"], round(r["score"], 9)) for r in account_terms(posts, followed).collect()}
    rare = round(math.log(3), 9)
    assert got == {(1, "steuern"): (3, 2, round(3 * math.log(3), 9)), (1, "gruße"): (1, 1, 0.0), (2, "gruße"): (1, 1, 0.0),
                   (2, "an"): (1, 1, rare), (2, "alle"): (1, 1, rare), (3, "gruße"): (1, 1, 0.0)}


def test_trends_over_days_with_gaps(spark):
    """A quiet week lies between days 10 and 18; 'neu' is new on day 3; a post without words counts among all posts."""
    posts = spark.createDataFrame([
        post(1, day=1, text="wahl wahl"), post(2, day=1, text="rente"), post(3, day=3, text="Wahl neu"), post(4, day=3, text="wahl"),
        post(5, day=8, text="wahl"), post(6, day=10, text="wahl"), post(7, day=10, text="!"), post(8, day=18, text="wahl"),
        post(9, day=3, text="wahl", lang="en"), post(10, day=3, text="wahl", lang=None)], POSTS)
    got = {(int(r["day"][-2:]), r["term"]): (r["posts"], r["expected"], r["lift"]) for r in trending_terms(posts, "de").collect()}
    assert got == {(1, "wahl"): (1, None, None), (1, "rente"): (1, None, None), (3, "wahl"): (2, 1.0, 2.0), (3, "neu"): (1, 0.0, None),
                   (8, "wahl"): (1, 0.75, 4 / 3), (10, "wahl"): (1, 2.0, 0.5), (18, "wahl"): (1, None, None)}
