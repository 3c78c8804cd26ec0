"""The corpus operators against brute force, round trips and hand-made odd rows."""

import base64
import os
import random
import resource
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.llm import jobs, language_model, near_dedup, severity, shuffles, substring_dedup, vocab
from feedlens.llm.bpe import encoding
from feedlens.llm.components import components
from feedlens.llm.exact_dedup import drop_duplicates, mark_duplicates
from feedlens.llm.fm_index import FmIndex
from feedlens.llm.language_model import score_texts
from feedlens.llm.near_dedup import link_similar
from feedlens.llm.pretokens import pieces
from feedlens.llm.severity import grade_texts, train
from feedlens.llm.sharding import shard_by_bytes
from feedlens.llm.shingle_sets import Sets, signatures
from feedlens.llm.substring_dedup import remove_repeats
from feedlens.llm.tiling import benchmark_overlaps, tiles
from feedlens.llm.token_counts import count_tokens
from feedlens.llm.token_files import read_documents, write_tokens
from feedlens.llm.words import release_memory

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DDL = "doc_id bigint, text string, kept string, _digest int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, null, empty, white space, and one very long text."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rnd.choices(vocabulary, k=40))
    texts += texts[:8] + [t + " more" for t in texts[8:20]] + [f"{t}\n{passage} {t}" for t in texts[20:30]]
    texts += [None, "", "", " \t\n", "One", "don't  stop 'll <|endoftext|> x", "äöü 漢字 😀", "word " * 30_000]
    return [(i, t, "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DDL).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DDL)


def test_pieces_equal_the_split_pattern():
    rnd = random.Random(1)
    signs = ["'", "s", "re", "ll", "l", " ", "  ", "\n", "1", "é", "漢", "!", "''", "　", "😀"]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 12))) for _ in range(5_000)]
    found, first = pieces(pa.array(texts))
    found = found.to_pylist()
    for i, t in enumerate(texts):
        assert found[first[i]:first[i + 1]] == [p.encode() for p in regex.findall(SPLIT, t)]


def test_bpe_equals_the_library_and_decodes(spark, docs, rows, nothing):
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encode, decode = encoding(spark, tokenizer("byte_bpe_50k.tiktoken"))
    coded = docs.select("doc_id", encode("text").alias("c")).select("doc_id", "c.ids", decode("c.ids", "c.offsets").alias("back"))
    texts = {r[0]: r[1] or "" for r in rows}
    for r in coded.collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id]) and r.back == texts[r.doc_id].encode()
    assert nothing.select(encode("text")).count() == 0


def test_bpe_jobs_deal_large_files_to_small_tasks(spark, docs, tmp_path, monkeypatch):
    docs.select("doc_id", "text", F.lit("web").alias("source")).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(shuffles, "TASK_TEXT", 20_000)
    given = jobs.documents(spark, str(tmp_path))
    for coded in (jobs.bpe_round_trip(spark, str(tmp_path)), corpus_pipeline.encode_texts(spark, given, str(tmp_path))):
        tasks = coded.select("doc_id", "n_tokens", F.spark_partition_id().alias("task")).collect()
        assert len({r.task for r in tasks}) > 5 and sorted(r.doc_id for r in tasks) == sorted(r.doc_id for r in docs.collect())


def test_encoding_keeps_no_unused_memory(spark):
    """What a batch of made-up texts needed on the way is given back once it is encoded."""
    rnd = random.Random(9)
    encode, _ = encoding(spark, tokenizer("byte_bpe_50k.tiktoken"))
    given = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("feedlens.llm.bpe.release_memory", lambda: given.append(pa.total_allocated_bytes()))
        texts = pa.array([" ".join(rnd.choices(["one", "two", "three"], k=2_000)) for _ in range(300)])
        before = pa.total_allocated_bytes()
        coded = encode.func(texts)
    assert len(given) == 1 and given[0] - before < 2 * coded.nbytes


def test_bpe_jobs_take_one_worker_for_each_task(spark, docs, tmp_path):
    docs.select("doc_id", "text", F.lit("web").alias("source")).write.parquet(f"{tmp_path}/documents.parquet")
    given = jobs.documents(spark, str(tmp_path))
    for coded in (jobs.bpe_round_trip(spark, str(tmp_path)), corpus_pipeline.encode_texts(spark, given, str(tmp_path))):
        assert coded._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_severity_reads_labelled_texts_once(spark, tmp_path, monkeypatch):
    """Only the jobs that follow the written words look at them again. The texts are made up."""
    monkeypatch.setattr(severity, "new_work_dir", lambda *_: f"{tmp_path}/words")
    docs = spark.createDataFrame([(i, "awful words" if i % 2 else "kind words") for i in range(60)], "doc_id bigint, text string")
    model = train(docs, docs.selectExpr("doc_id", "doc_id % 2 as grade").where("doc_id < 50"))
    assert spark.read.parquet(f"{tmp_path}/words").count() == 50 and len(model.words) == 2


def test_workers_give_back_the_memory_of_freed_arrays():
    def held() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * resource.getpagesize()

    before, kept = held(), []
    for _ in range(20):
        arrays = [np.ones(n) for n in (100_000, 1_000_000, 3_000_000, 2_000_000, 10_000) * 2]
        kept.append(np.ones(3_000))
        del arrays
    release_memory()
    assert held() - before < 40 << 20


def test_kept_pieces_give_the_library_ids(monkeypatch):
    monkeypatch.setattr(vocab, "CACHED_PIECES", 100_000)
    rnd = random.Random(5)
    texts = [" ".join(f"{rnd.randrange(10**9):x}" for _ in range(1_000)) for _ in range(120)]
    model = vocab.encoder(*vocab.read_tokenizer(tokenizer("byte_bpe_50k.json")))
    whole = [e.ids for e in Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)]
    for begin in (0, 40, 80, 0):
        ids, first = model.encode(pa.array(texts[begin:begin + 40]))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)] == whole[begin:begin + 40]


def test_token_counts_use_and_fill_the_cache(spark, docs, rows, tmp_path):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    cache = str(tmp_path / "cache")
    for _ in range(2):
        got = {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer("byte_bpe_50k.json"), cache).collect()}
        assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t, *_ in rows}
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})


def test_token_files_read_back(spark, docs, rows, nothing, tmp_path):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    write_tokens(docs, tokenizer("byte_bpe_50k.json"), str(tmp_path / "store"), end_id=2)
    got, start = {r.doc_id: r for r in read_documents(spark, str(tmp_path / "store")).collect()}, 0
    for i, t, *_ in rows:
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_tokens(nothing, tokenizer("byte_bpe_50k.json"), str(tmp_path / "none"), end_id=2)
    assert read_documents(spark, str(tmp_path / "none")).count() == 0


def test_exact_duplicates(docs, rows, nothing):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    texts = {r[0]: r[1] or "" for r in rows}
    got = mark_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        own = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    kept = drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert mark_duplicates(nothing).count() == drop_duplicates(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, nothing):
    rows = [(i, "copy" if i % 3 == 0 else "t" * (i % 50)) for i in range(3_000)]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), 7).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(got) == 3_000 and len(sizes) == 7 and max(sizes) - min(sizes) <= 100
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert shard_by_bytes(nothing, 3).count() == 0


def test_similar_documents_equal_all_pairs(docs, rows, nothing):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for b in sets:
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = link_similar(docs, words=3, percent=80).collect()
    assert {r.doc_id: (len(sets[r.doc_id]), root[r.doc_id]) for r in got} == {r.doc_id: (r.n_shingles, r.component_id) for r in got}
    assert len(got) == len(rows) and link_similar(nothing).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    sets = []
    while len(sets) < 1_000:
        one = rng.integers(0, 1 << 52, int(np.exp(rng.uniform(0, 6))))
        both = len(one) - int(rng.integers(0, len(one) * (100 - percent) // 100 + 1))
        other = np.append(one[:both], rng.integers(0, 1 << 52, max(both * 100 // percent - len(one), 0)))
        if both and 100 * both >= percent * (len(one) + len(other) - both):
            sets += [np.sort(one), np.sort(other)]
    given = Sets(np.concatenate(sets).astype(np.uint64), np.cumsum([0, *map(len, sets)]))
    own = defaultdict(set)
    for signature, row in zip(*map(np.ndarray.tolist, signatures(given, percent)), strict=True):
        own[row].add(signature)
    assert all(own[i] & own[i + 1] for i in range(0, len(sets), 2))


def test_unrelated_sets_rarely_share_a_signature():
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.integers(0, 1 << 52, 500)) for _ in range(400)]
    found, _ = signatures(Sets(np.concatenate(sets).astype(np.uint64), np.arange(401) * 500), 80)
    shared = np.unique(found, return_counts=True)[1]
    assert (shared * (shared - 1) // 2).sum() < 10


def test_signatures_come_in_bounded_portions(monkeypatch):
    monkeypatch.setattr(near_dedup, "SIGNED_AT_ONCE", 1_000)
    rnd = random.Random(4)
    texts = [" ".join(str(rnd.randrange(10**6)) for _ in range(200)) for _ in range(2_500)]
    batch = pa.RecordBatch.from_pydict({"doc": range(len(texts)), "text": texts})
    found = list(near_dedup._portions(iter([batch]), 5, 80))
    assert len(found) > 2 and set(np.concatenate([doc for _, doc in found])) == set(range(len(texts)))


def test_neighbours_of_a_large_group_are_no_more_than_its_documents(spark):
    rows = spark.range(300).selectExpr("1L as signature", "0L as main", "300L as n_docs",
                                       "struct(id as doc, id as root, 10L as n, array(0L) as short) as b")
    found = near_dedup._neighbours(rows, 80)
    assert found.count() == 299 and near_dedup._across(rows, 80).count() == 300 * 299 // 2
    assert components(found).select("component").distinct().count() == 1


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_index_finds_all_occurrences():
    text = np.array([*np.random.default_rng(0).integers(1, 5, 500), 0])
    index = FmIndex(text, 6)
    patterns = np.array([text[i:i + 6] for i in range(400)])
    for p, low, high in zip(patterns, *index.search(patterns), strict=True):
        assert sorted(index.order[low:high]) == [i for i in range(495) if (text[i:i + 6] == p).all()]


def test_repeated_passages_equal_brute_force(docs, rows, nothing):
    first, want = {}, {}
    for i, t, *_ in rows:
        w = (t or "").split()
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()} == want
    assert remove_repeats(nothing).count() == 0


def test_passages_around_a_frequent_line(spark, monkeypatch):
    """Made-up documents with one line between words of their own, and shards that hold few of them."""
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 100)
    line = [f"line{k}" for k in range(20)]
    texts = [[f"a{i}x{k}" for k in range(15)] + line + [f"b{i}x{k}" for k in range(15)] for i in range(60)]
    given = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    want = {i: " ".join(t if i == 0 else t[:15] + t[35:]) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in remove_repeats(given).collect()} == want


CLASHING = ["_doc", "_digest", "_word", "_key", "_content", "_above", "_at", "_part", "component", "slot.1"]


def test_other_columns_keep_their_values(spark, tmp_path):
    rows = [(i, "one text" if i % 2 else f"text {i} of its own", *(f"{c}{i}" for c in CLASHING)) for i in range(6)]
    given = spark.createDataFrame(rows, ["doc_id", "text", *CLASHING])
    results = [link_similar(given), mark_duplicates(given), drop_duplicates(given), shard_by_bytes(given, 2), remove_repeats(given),
               count_tokens(given, tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")),
               grade_texts(given, train(given, given.select("doc_id", F.lit(0).alias("grade"))))]
    for result in results:
        found = result.collect()
        assert len(found) in (4, 6)
        assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in CLASHING)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    """Made-up documents: copies, near copies and benchmark passages, also in rows without an id."""
    rnd = random.Random(11)
    words = ["".join(rnd.choices("klmnoprstu", k=6)) for _ in range(900)]
    clean = [" ".join(rnd.choices(words, k=80)) for _ in range(8)]
    exam = " ".join(rnd.choices(words, k=60))
    near = [f"{t} end" for t in clean[:2]]
    toxic = [" ".join([*rnd.choices(words, k=30), "vile", "nasty"]) for _ in range(40)]
    fine = [" ".join(rnd.choices(words, k=30)) for _ in range(40)]
    texts = [*enumerate([*clean, *near, clean[2], exam, *toxic, *fine, ""]), (None, f"{clean[3]} end"), (None, f"so {exam}"), (None, "alone here")]
    spark.createDataFrame([(i, t, "web") for i, t in texts], "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(t in toxic), 1) for i, t in texts if t in toxic or t in fine],
                          "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    first = len(clean) + len(near) + 2 + len(toxic)
    # Of equal texts the last stays, of near copies the first.
    want = {0, 1, 3, 4, 5, 6, 7, 10, *range(first, first + len(fine) + 1)}
    assert {r.doc_id for r in out} == want | {None}
    assert sum(r.doc_id is None for r in out) == 1 and all(r.decodes for r in out)


def test_tiles_find_reordered_passages(spark, nothing):
    a, b, c = np.arange(10, dtype=np.uint64), np.arange(20, 28, dtype=np.uint64), np.arange(50, 60, dtype=np.uint64)
    assert tiles(np.concatenate([a, b]), np.concatenate([b, c, a])) == [(0, 18, 10), (10, 0, 8)]
    item = "one two three four five six seven eight nine ten eleven twelve"
    swapped = "noise Seven eight nine ten eleven twelve noise one two three four five six noise"
    documents = spark.createDataFrame([(1, swapped), (2, "one two three four other words"), (3, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.n_covered) for r in benchmark_overlaps(documents, benchmark).collect()] == [(1, 7, 12)]
    assert benchmark_overlaps(nothing, benchmark).count() == benchmark_overlaps(documents, benchmark.limit(0)).count() == 0


def test_severity_on_held_out_documents(spark, nothing):
    """Grades of made-up texts follow from how many of two marked words they hold."""
    rnd = random.Random(5)
    rows = []
    for i in range(1_500):
        grade = i % 3
        words = [f"w{rnd.randint(0, 300)}".replace("0", "o").translate(str.maketrans("123456789", "abcdefghi")) for _ in range(40)]
        rows.append((i, " ".join(words + ["bad"] * (grade > 0) + ["worse"] * (grade > 1)), grade))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = train(documents.select("doc_id", "text"), documents.where("doc_id < 1000").select("doc_id", "grade"))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    held_out = grade_texts(documents, model).where("doc_id >= 1000").collect()
    assert np.mean([r.toxic == (r.grade > 0) for r in held_out]) > 0.98
    assert np.mean([round(r.severity) == r.grade for r in held_out]) > 0.95
    none = train(nothing, documents.limit(0).select("doc_id", "grade"))
    assert not grade_texts(documents.limit(3), none).where("toxic").count()


def test_text_scores(docs, rows, nothing):
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    counts = defaultdict(int)
    texts = {i: (t or "").lower().split() + [None] for i, t, *_ in rows}
    for i, w in texts.items():
        for x in w if i % 4 != 1 else []:
            counts[x] += 1
    total, size = sum(counts.values()), len(counts)
    for i, w in texts.items():
        base = sum(np.log10((counts.get(x, 0) + 1) / (total + size + 1)) for x in w)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert score_texts(nothing, F.lit(True)).count() == 0


def exact_score(counts, pairs, words):
    """The score of a text by plain counts, rounded as the model rounds them."""
    def rounded(n):
        level = np.searchsorted(language_model.STEPS, n, "right")
        return np.sqrt(float(language_model.STEPS[level - 1]) * (language_model.STEPS[level] - 1)) if n else 0

    total, out = sum(counts.values()) + len(counts) + 1, 0
    for k, w in enumerate(words):
        alone = (rounded(counts.get(w, 0)) + 1) / total
        follows = min(rounded(pairs.get((words[k - 1], w), 0)) / max(rounded(counts.get(words[k - 1], 0)), 1), 1) if k else 0
        out += np.log10(0.1 * follows + 0.9 * alone if k else alone)
    return out


def close_scores(spark, texts, training):
    """For each text, whether its score is that of plain counts. Few may differ: a Bloom filter finds some n-grams it doesn't hold."""
    counts, pairs = defaultdict(int), defaultdict(int)
    tokens = [t.split() + [None] for t in texts]
    for w in tokens[:training]:
        for k, x in enumerate(w):
            counts[x] += 1
            pairs[w[k - 1], x] += k > 0
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.score for r in score_texts(documents, F.col("doc_id") < training).collect()}
    return [got[i] == pytest.approx(exact_score(counts, pairs, w)) for i, w in enumerate(tokens)]


def test_text_scores_leave_no_ngram_out(spark, monkeypatch):
    """Made-up texts over very many sections of the filter; each is learnt twice."""
    monkeypatch.setattr(language_model, "SECTION_TEXT", 200)
    rnd = random.Random(7)
    texts = [" ".join(f"w{rnd.randint(0, 3_000)}" for _ in range(40)) for _ in range(200)]
    close = close_scores(spark, texts + texts + [" ".join(t.split()[:20]) for t in texts], 400)
    assert np.mean(close) > 0.9


def test_text_scores_send_sections_no_texts(spark, tmp_path, monkeypatch):
    """What goes through the filter's sections doesn't grow with the texts' other columns."""
    monkeypatch.setattr(language_model, "new_work_dir", lambda *_: str(tmp_path / "model"))
    docs = spark.createDataFrame([(i, f"a b c{i}", "x" * 100) for i in range(20)], "doc_id bigint, text string, note string")
    assert {r.note for r in score_texts(docs, F.lit(True)).collect()} == {"x" * 100}
    answers = spark.read.parquet(str(tmp_path / "model" / "found"))
    assert set(answers.columns) == {"group", "section", "levels", "n", "train_tokens", "train_words"}


def test_text_scores_send_counts_in_few_bytes(spark, tmp_path, monkeypatch):
    """Small counts take one byte each on their way back from the sections; large ones stay whole."""
    monkeypatch.setattr(language_model, "new_work_dir", lambda *_: str(tmp_path / "model"))
    docs = spark.createDataFrame([(i, f"a b c{i}") for i in range(20)], "doc_id bigint, text string")
    assert {r.n_known for r in score_texts(docs, F.lit(True)).collect()} == {4}
    sizes = spark.read.parquet(str(tmp_path / "model" / "found")).agg(F.sum(F.length("n")), F.sum(F.length("levels"))).first()
    assert 0 < sizes[0] < sizes[1]
    counts = np.array([0, 3, 70_000, 5_000_000_000])
    assert all((language_model._counts(language_model._narrow(counts[:n]), n) == counts[:n]).all() for n in range(5))


def test_text_scores_credit_pairs_seen_once(spark):
    """Held-out texts that repeat made-up training texts, in which most pairs occur once."""
    rnd = random.Random(11)
    texts = [" ".join(f"w{rnd.randint(0, 300)}" for _ in range(40)) for _ in range(60)]
    assert np.mean(close_scores(spark, texts + texts, 60)) > 0.9
