"""The corpus operators against plain versions, on rows built here.

All texts, pages, lists and labels are made up for the tests.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blockstats.llm import bpe, cotraining, digest_index, line_dedup, mixing, passage_dedup, \
    quality_rules, similar_sets, url_lists, web_archive
from blockstats.llm.tables import stored
from blockstats.session import fresh_path

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"


def make_documents(seed: int = 1) -> list[tuple]:
    """Random prose with exact copies, near copies, shared lines, odd white space, nulls and one long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(400)]

    def line(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = line(60)
    texts = ["\n".join(line(rng.randint(1, 80)) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    for text in texts[:12]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "CHANGED"
        texts += [text, " ".join(words), text + "\n" + shared]
    texts += [None, "", " \n\t ", "one", "one", "ONE", "a b", "\n\nend\n", " ".join(["again"] * 40), line(30_000)]
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", "b", None]), None, "clashing name")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return make_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def words(text, lower=True):
    data = (text or "").encode()
    return (bytes(c + 32 if 65 <= c <= 90 else c for c in data) if lower else data).split()


def shingle_set(text, size):
    w = words(text)
    return frozenset(tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))) if w else frozenset()


def test_repeated_lines(docs, rows):
    lines, want = [], {}
    for i, text, *_ in rows:
        for n, line in enumerate((text or "").split("\n")):
            s = shingle_set(line, 5)
            if s:
                first = next(((a, b) for a, b, t in lines if 5 * len(s & t) >= 4 * len(s | t)), None)
                if first:
                    want[i, n] = first
                lines.append((i, n, s))
    got = {(r[0], r[1]): (r[2], r[3]) for r in line_dedup.find_repeated_lines(docs).collect()}
    assert got == want
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, text, *_ in rows:
        left = "\n".join(l for n, l in enumerate((text or "").split("\n")) if (i, n) not in want)
        touched = any(a == i for a, _ in want)
        assert texts.get(i, "gone") == (text if not touched else left if words(left) else "gone")


def test_texts_under_one_id_lose_only_their_own_lines(spark):
    line, own = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(0, line), (5, f"start\n{line}"), (5, f"begin\n{own}"), (None, f"{own} more\nnone"), (None, None)]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(0, line), (5, "start"), (5, f"begin\n{own}"), (None, f"{own} more\nnone"), (None, None)], key=str)


def test_mixing_meets_water_filled_targets(docs, rows):
    size = {r[0]: len(words(r[1])) for r in rows}
    total, weight = Counter(), {"a": 5.0, "b": 2.0, None: 1.0}
    for r in rows:
        total[r[3]] += size[r[0]]
    budget, capped = 1.5 * sum(total.values()), set()
    while True:
        rest = budget - sum(2 * total[s] for s in capped)
        level = rest / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s in weight if s not in capped and level * weight[s] > 2 * total[s]}
        if not over:
            break
        capped |= over
    target = {s: 2 * total[s] if s in capped else level * weight[s] for s in weight}
    mix = mixing.Mix(docs, [5, 2, 1])
    shares = mix.shares().collect()
    taken = Counter()
    for r in shares:
        source = rows[r.id][3]
        assert (r.size, r.source_size) == (size[r.id], total[source]) and r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in target)
    assert sorted(shares) == sorted(mixing.Mix(docs.repartition(3), [5, 2, 1]).shares().collect())
    copies = Counter(r.doc_id for r in mix.repeated(docs).collect())
    assert all(copies[r.id] * r.size == r.taken for r in shares)


@pytest.mark.parametrize("seed", [17, 1, 2, 3])
def test_a_long_document_does_not_keep_a_source_from_its_target(spark, seed):
    rng = random.Random(seed)
    size = {i: 6000 if i == 7 else rng.randint(5, 30) for i in range(400)}
    rows = [(i, "w " * n, "a", 1) for i, n in size.items()] + [(1000, "w " * 3000, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, repeats int")
    total = sum(size.values())
    mix = mixing.Mix(docs, [1, 1], share=2500 / (total + 3000) * 2, seed=seed)
    shares = [r for r in mix.shares().collect() if r.id < 1000]
    unused = [r.size for r in shares if not r.taken]
    assert shares[0].target == pytest.approx(2500)
    assert 0 <= 2500 - sum(r.taken for r in shares) < min(unused)
    again = Counter(r.doc_id for r in mix.repeated(docs).collect())
    assert all(again[r.id] * r.size == r.taken for r in shares)


def test_quality_measures_and_verdicts(docs, rows):
    got = {r.doc_id: r for r in quality_rules.score_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w, r = words(text, lower=False), got[i]
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        count = Counter(windows)
        repeated = {p for k, x in enumerate(windows) if count[x] > 1 for p in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(w), len(lines) - len(set(lines)), len(repeated))
        assert r.word_chars == sum(len(x.decode()) for x in w)
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r.kept and r.base_failed)


def test_estimated_accuracies_find_the_bad_documents():
    rng = np.random.default_rng(3)
    bad = rng.random(20_000) < 0.1
    right = np.array([0.95, 0.9, 0.9, 0.85])
    votes = np.where(rng.random((20_000, 4)) < right, 1, -1) * np.where(bad, -1, 1)[:, None]
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality_rules.estimate_accuracies(patterns, counts.astype(float))[which.ravel()] >= 0.5
    assert (good == ~bad).mean() > 0.97


def test_encoding_equals_the_whole_text_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    described = bpe.read_tokenizer()
    tokenizer = Tokenizer.from_str(described)
    decoded = bpe.decode_documents(bpe.encode_documents(docs, described), described).collect()
    assert len(decoded) == len(rows)
    for r in decoded:
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    for r in bpe.encode_and_check(docs, described).collect():
        ids = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_words_split_only_where_the_tokenizer_splits():
    from tokenizers import Tokenizer

    described = bpe.read_tokenizer()
    tokenizer, rng = Tokenizer.from_str(described), random.Random(5)
    parts = ["a", "B2", "'s", "1", " ", "  ", "\n", "\t", " ", "é", "漢", "<|endoftext|>", "!", " ", "\u0085", "\u3000", "\u2019", "\x1f"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    known = pa.array(["a", " a", " B2", " é"])
    for words in (known, known[:0]):
        ids, starts = bpe.WordTable(described, words, bpe.encode_words(words, described)).encode(pa.array(texts))
        for text, a, b in zip(texts, starts[:-1], starts[1:]):
            assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def repeated_words(rows, size):
    """For each id, the words that lie in a run of ``size`` words, or in a line, that occurred before."""
    first, repeated = {}, defaultdict(set)
    for i, text, *_ in rows:
        w, at = words(text), 0
        pieces = [(k, size) for k in range(len(w) - size + 1)]
        for line in (text or "").split("\n"):
            n = len(words(line))
            pieces += [(at, n)] if 0 < n < size else []
            at += n
        for k, n in sorted(pieces):
            j, before = first.setdefault(tuple(w[k:k + n]), (i, k))
            if j != i or k - before >= n:
                repeated[i] |= set(range(k, k + n))
    return repeated


def passage_runs(repeated, size):
    """The runs of neighbouring repeated words, ``size`` or more: (id, first word, words)."""
    for i, found in repeated.items():
        begins = sorted(k for k in found if k - 1 not in found)
        ends = sorted(k + 1 for k in found if k + 1 not in found)
        yield from ((i, a, b - a) for a, b in zip(begins, ends) if b - a >= size)


def test_repeated_passages(docs, rows):
    found = passage_dedup.find_repeated_passages(docs, min_words=20)
    cut, got = defaultdict(list), []
    for r in found.collect():
        text = rows[r.doc_id][1]
        cut[r.doc_id].append((r.start, r.end))
        assert words(text[r.start:r.end]) == words(text)[len(words(text[:r.start])):][:r.n_words]
        assert r.n_lines == sum(1 for x in text[r.start:r.end].split("\n") if words(x))
        got.append((r.doc_id, len(words(text[:r.start])), r.n_words))
    assert sorted(got) == sorted(passage_runs(repeated_words(rows, 20), 20))
    first = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(words(line)) >= 20 and tuple(words(line)) in first:
                assert any(line in text[a:b] for a, b in cut[i])
            first.setdefault(tuple(words(line)), i)
    for r in passage_dedup.cut_passages(docs, found).collect():
        text = rows[r.doc_id][1]
        for a, b in sorted(cut[r.doc_id], reverse=True):
            text = text[:a] + text[b:]
        assert r.text == text


def test_passages_that_begin_and_end_inside_lines(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, short, period = prose(50), prose(49), prose(60)
    rows = [(0, f"{prose(30)} {passage} {prose(30)}"), (1, f"{prose(7)}  {passage.upper()} é {prose(70)}"),
            (2, f"é {prose(3)} {passage.replace(' ', chr(10), 9)} {prose(2)}"), (3, f"{prose(9)} {short} {prose(9)}"),
            (4, f"{prose(8)} {short} {prose(8)}"), (5, " ".join([period] * 3)), (6, " ".join(["again"] * 120))]
    found = passage_dedup.find_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    got = {r.doc_id: (rows[r.doc_id][1][r.start:r.end], r.n_lines, r.first_ids) for r in found.collect()}
    assert got == {1: (passage.upper(), 1, [0]), 2: (passage.replace(" ", "\n", 9), 10, [0]),
                   5: (f"{period} {period}", 1, [5]), 6: (" ".join(["again"] * 70), 1, [6])}


def test_digest_index_across_deliveries(spark, docs, rows):
    digests = digest_index.text_digests(docs)
    path = fresh_path(spark, "test-index")
    index = digest_index.DigestIndex(spark, path, 3)
    index.add(digests.where("id >= 30"))
    index.add(digests.where("id >= 30"))
    reopened = digest_index.DigestIndex(spark, path, 3)
    reopened.add(digests.where("id < 30"))
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    got = {r.id: (r.keep_id, r.group_size, r.kept) for r in reopened.decisions(digests).collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def test_digest_index_keeps_its_buckets_after_a_restart(spark):
    digests = digest_index.text_digests(spark.range(200).selectExpr("id AS doc_id", "cast(id AS string) AS text"))
    path = fresh_path(spark, "test-index")
    index = digest_index.DigestIndex(spark, path, 8)
    index.add(digests)
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session; the files stay
    reopened = digest_index.DigestIndex(spark, path, 4)
    spark.catalog.refreshTable(reopened.table)
    reopened.add(digests)
    assert reopened.entries().count() == 200


def test_columns_with_the_operators_own_names_stay(spark):
    line = "one two three four five six seven"
    names = ["repeats", "repeated_lines", "repeated_in", "document", "left", "spans", "visited", "visited_at", "capture", "source_size", "key", "size"]
    rows = [(i, f"{line}\nown{i}", "a", "http://a.com", datetime.datetime(2024, 1, 1), *["x"] * len(names)) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, url string, fetched_at timestamp, "
                                 + ", ".join(f"{n} string" for n in names))
    events = spark.createDataFrame([("ads", "com", "add", datetime.datetime(2023, 1, 1))], "list string, host string, action string, at timestamp")
    passages = passage_dedup.find_repeated_passages(docs, min_words=5)
    for result in (line_dedup.remove_repeated_lines(docs), mixing.Mix(docs, [1], share=2).repeated(docs),
                   passage_dedup.cut_passages(docs, passages), url_lists.match_lists(docs, events)):
        assert result.columns[:len(docs.columns)] == docs.columns
        assert {tuple(r[n] for n in names) for r in result.collect()} == {("x",) * len(names)}


def test_storing_a_table_leaves_no_shuffled_data(spark):
    def shuffled():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before = shuffled()
    stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevens")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert shuffled() <= before


def test_a_filter_is_collected_as_packed_bits(spark):
    size = 1 << 20
    bits = spark.range(0, size, 3).selectExpr("id AS bit").union(spark.range(9).selectExpr("id * 3 AS bit"))
    parts = similar_sets.packed_bits(bits, size).collect()
    assert sum(len(p["data"]) for p in parts) == size // 8 and len(parts) == size // 8 // similar_sets.PART_BYTES
    found = similar_sets.has_bit(similar_sets.bit_vector(bits, size), np.arange(size))
    assert np.array_equal(found, np.arange(size) % 3 == 0)


def test_archived_pages_come_back(spark):
    long = "<p>made-up page</p>" * 20
    pages = [(1, "http://User@Sub.Example.org:80/a?b=c d", long), (2, "http://example.org/x", long), (3, None, None),
             (4, "not a url", "short"), (5, "http://example.org/x", "short"), (6, "http://example.org/x\r\n", "é" * 70),
             (None, "http://example.org/n", long), (2, "http://example.org/x", long)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archive = fresh_path(spark, "test-archive")
    captures = web_archive.write_archives(table, archive)
    index = web_archive.CaptureIndex.build(captures, fresh_path(spark, "test-captures"))
    got = web_archive.read_records(index.locate(captures.select("key")), archive).collect()

    def digest(html):
        return hashlib.sha256((html or "").encode()).hexdigest()

    want = [(i, len((h or "").encode()), digest(h), *(("revisit", 1) if h == long and i != 1 else ("response", None)))
            for i, _, h in pages]
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=order) \
        == sorted(want, key=order)
    assert all(r.payload.decode() in (long, "", "short", "é" * 70) for r in got if r.record_type == "response")
    assert index.locate(table.select(F.lit("org,nowhere)/ 1").alias("key"))).count() == 0
    assert {r[0] for r in table.select(web_archive.url_key(F.col("url"))).collect()} >= {"org,example,sub)/a?b=c%20d", "-"}


def test_index_lookup_over_many_blocks(spark):
    captures = spark.range(5000).selectExpr("concat('k', lpad(cast(id div 3 as string), 5, '0')) AS key", "'f' AS file",
                                            "id AS offset", "1L AS length")
    index = web_archive.CaptureIndex.build(captures, fresh_path(spark, "test-blocks"))
    wanted = captures.where("offset % 7 = 0").select("key")
    assert sorted(index.locate(wanted).collect()) == sorted(captures.join(wanted.distinct(), "key").collect())


def test_captures_are_found_by_prefix(spark):
    # most captures lie under one host, over several blocks and files
    keys = [f"org,big)/{n % 700:03d} {n}" for n in range(6000)] + ["org,big,sub)/ 1", "org,bigger)/ 2", "a)/ 3", "org,é)/ 4", "- -"]
    captures = spark.createDataFrame([(k, "f", n, 1) for n, k in enumerate(keys)], "key string, file string, offset bigint, length bigint")
    index = web_archive.CaptureIndex.build(captures, fresh_path(spark, "test-prefixes"))
    wanted = ["org,big)", "org,big)/007 ", "org,big,", "org,big", "org,é", "a", "", "zz", "!", "org,big)/ ", None, "a"]
    got = index.locate_prefixes(spark.createDataFrame([(w,) for w in wanted], "prefix string")).collect()
    assert sorted((r.prefix, r.key, r.offset) for r in got) == sorted(
        (w, k, n) for w in set(wanted) - {None} for n, k in enumerate(keys) if k.startswith(w))


def test_list_entries_hold_at_fetch_time(spark):
    day = lambda n: datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)
    events = [("spam", "Bad.org", "add", day(1)), ("spam", "bad.org", "remove", day(5)), ("spam", "bad.org", "add", day(9)),
              ("ads", "org", "add", day(3)), ("ads", "org", "add", day(3)), ("ads", "org", "remove", day(4)), (None, "x", "add", day(0))]
    captures = [(1, "http://www.bad.org/", day(0)), (2, "http://www.bad.org/", day(1)), (3, "HTTPS://bad.ORG:8/x", day(3)),
                (4, "http://bad.org", day(5)), (5, "http://notbad.org", day(9)), (6, None, day(9)), (7, "http://bad.org", None),
                (8, "http://bad.org", day(99)), (8, "http://bad.org", day(99))]
    got = url_lists.match_lists(spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp"),
                                spark.createDataFrame(events, "list string, host string, action string, at timestamp"))
    found = sorted((r.page_id, [tuple(m) for m in r.matches]) for r in got.collect())
    spam = ("spam", "bad.org")
    assert found == [(1, []), (2, [spam]), (3, [("ads", "org"), spam]), (4, []), (5, []), (6, []), (7, []), (8, [spam]), (8, [spam])]


def test_classifier_on_held_out_documents(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.1")
    documents, labels = (spark.read.parquet(os.path.join(tables, f"{n}.parquet")) for n in ("documents", "labels"))
    model = cotraining.fit_quality(documents, labels.where("doc_id % 2 = 0"))
    scored = cotraining.score_quality(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = scored.select(F.avg(((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_a_rare_source_teaches_the_classifiers(spark):
    """A source of 40 documents beside one of 20,000 gives all that the classifiers are sure of."""
    rows = [(i, f"word{i} " * 5, "rare" if i < 40 else "common", "en") for i in range(20_040)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    spread = cotraining._spread(docs)
    drawn = {r["source"]: r["n"] for r in spread.where("rank < 1").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert drawn["rare"] == 40 and 1700 < drawn["common"] < 2300
    sure = [np.append(np.zeros(cotraining.CONTENT_SIZE), 9.0), None]
    width = cotraining.metadata_view(next(iter(cotraining.text_blocks(pa.array(["a"])))), ["x"], ["y"]).shape[1]
    sure[1] = np.append(np.zeros(width), -9.0)
    lessons = cotraining.teach_each_other(spread, sure, 0.5)
    assert [set(x.labels) for x in lessons] == [{0.0}, {1.0}] and all(1740 < len(x.labels) < 2340 for x in lessons)


def test_links_that_lead_to_their_roots_take_no_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(similar_sets, "stored", lambda df, name: written.append(name) or stored(df, name))
    star = spark.createDataFrame([(1, 5), (7, 1), (2, 3)], "a bigint, b bigint")
    assert set(map(tuple, similar_sets.components(star).collect())) == {(1, 1), (5, 1), (7, 1), (2, 2), (3, 2)}
    assert len(written) == 1
    chain = spark.createDataFrame([(k, k + 1) for k in range(20)], "a bigint, b bigint")
    assert set(map(tuple, similar_sets.components(chain).collect())) == {(k, 0) for k in range(21)}
