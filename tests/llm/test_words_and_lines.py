"""Phrases, spelling variants and line rules against brute force, on made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from feedlens.llm import line_rules, phrases, spelling
from feedlens.llm.line_rules import check_lines
from feedlens.llm.phrases import mine_phrases
from feedlens.llm.spelling import group_spellings, letter_runs

DDL = "doc_id bigint, text string, lang string, source string, host string, word string, n int"
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with a menu and a notice in most of them, null, empty, repeated and very long ones."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeÄé", k=rnd.randint(1, 5))) for _ in range(30)] + ["New York,", "New York!", "the"]
    texts = ["Home | About\n" + "\n".join(" ".join(rnd.choices(words, k=rnd.randint(0, 12))) for _ in range(5)) + f"\nPage {i} of 90"
             for i in range(90)]
    texts += ["home   | about\nPage 7 of 8\none two", texts[3], texts[3], None, "", " \t\n", "a b c d e " * 4_000, "x\ty\x0bz\rx y", "😀 漢字 # * $"]
    langs = ["de", "en", None, "und", ""]
    return [(i, t, langs[i % 5], [None, "a", "b"][i % 3], f"h{i}", "w", i) for i, t in enumerate(texts)] + [(None, "the the the", "de", "a", None, None, None)] * 2


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DDL).repartition(4)


def phrases_of(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_phrases_are_those_of_brute_force(docs, rows):
    expected = sorted(phrases_of(rows, phrases.LEAST, 50))
    assert len(expected) > 15 and sorted(map(tuple, mine_phrases(docs, top=50).collect())) == expected


def test_shards_cover_the_words_of_all_languages(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 300)
    table = docs.select("lang", "text").na.fill("").toArrow()
    small = list(phrases.shards(iter(table.to_batches(max_chunksize=7))))
    assert len(small) > 3
    assert sum(sum(shard.langs.values()) for shard, _, _ in small) == sum(len(re.findall(r"[^\s.,;:!?]+", r[1] or "", re.A)) for r in rows)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 5])
def test_variants_are_those_of_brute_force(spark, block_words, monkeypatch):
    """Made-up words, many of them one edit apart, some in runs of one letter."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rnd = random.Random(2)
    words = {"".join(rnd.choices("ab", k=rnd.randint(6, 9))): 10 ** rnd.randint(0, 4) for _ in range(150)} | {"a" * k: k for k in range(5, 14)}
    words |= {"überraschung": 900, "uberraschung": 80, "ubberraschung": 7, "漢字漢字漢字漢字": 2, "x" * 5_000: 3, "x" * 5_001: 40}
    given = [(w, n - n // 2, 1) for w, n in words.items()] + [(w, n // 2, 2) for w, n in words.items()] + [(None, 5, 3), ("", 5, 3)]
    got = {r["word"]: tuple(r)[1:] for r in group_spellings(spark.createDataFrame(given, "word string, n bigint, root int")).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in kept if one_edit(w, x)] for w in kept}
    form = {w: min(x, key=lambda y: (-kept[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in form.items() if kept[x] >= 10 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert got["ubberraschung"][1] == "überraschung"


def test_letter_runs_fold_only_plain_capitals(spark):
    rows = spark.createDataFrame([("ÜBERRASCHUNG kurz Straßenbahn-Haltestellen",), (None,)], "text string")
    assert [r[0] for r in rows.select(letter_runs(rows["text"])).collect()] == [["Überraschung", "straßenbahn", "haltestellen"], None]


def rules_of(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    lines, runs = (text or "").split("\n"), defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i:i + 5])].append(i)
    repeated = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    again = sum(1 for i, line in enumerate(lines) if re.search("[^\x20\x09-\x0D]", line) and line in set(lines[:i])) if len(lines) < 99 else 0
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated)


def test_rule_counts_are_those_of_brute_force(docs, rows):
    got = Counter(tuple(r) for r in check_lines(docs).select("doc_id", *line_rules.RULES, "base_failed").collect())
    expected = Counter()
    for i, text, *_ in rows:
        rules = rules_of(text)
        expected[(i, *rules, rules[0] < 10 or 100 * rules[4] > 20 * rules[0])] += 1
    assert got == expected


def test_lines_of_a_host_are_taken_out(docs, rows, monkeypatch):
    checked = check_lines(docs)
    assert checked.columns == ["doc_id", "text", "lang", "source", "host", "word", "n", *line_rules.RULES, "base_failed", "n_line_words", "clean_text", "kept"]
    got = {r["doc_id"]: r for r in checked.collect()}
    assert all((got[i]["text"], got[i]["host"], got[i]["n"]) == (t, h, n) for i, t, _, _, h, _, n in rows if i is not None)
    for i in range(90):
        lines = rows[i][1].split("\n")
        assert got[i]["clean_text"].split("\n")[0] != lines[0] and "Page" not in got[i]["clean_text"]
        assert got[i]["kept"] == (not got[i]["base_failed"] and 2 * got[i]["n_line_words"] <= got[i]["n_words"])
    assert got[90]["clean_text"] == "one two" and got[90]["n_line_words"] == 7
    monkeypatch.setattr(line_rules, "BROADCAST_BYTES", 0)
    assert sorted(map(str, check_lines(docs).collect())) == sorted(map(str, checked.collect()))


def test_copies_of_a_text_dont_make_its_lines_common(spark):
    """One text stored a hundred times beside 30 others: made up."""
    texts = ["first line of a copied text\nand the second line of that very same text"] * 100
    texts += [f"{'abcdefghijklmnopqrstuvwxyzäöüß'[i]} says nothing that another document would say in these words" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'s' as source")
    assert check_lines(docs).where("not kept or n_line_words > 0").count() == 0


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], DDL)
    assert check_lines(nothing).count() == mine_phrases(nothing).count() == group_spellings(nothing.select("word", "n")).count() == 0
