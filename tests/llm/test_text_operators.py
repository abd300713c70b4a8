"""Text operators against brute force and exact round trips; all rows are made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabspark.llm import chat, merge_automaton, ngram_join, packing, paragraph_sketch, quality, repeated_text, secrets, token_table, warc, word_index
from tabspark.llm.components import connected_components
from tabspark.llm.pretokens import id_column
from tabspark.llm.vocabulary import library_encoder, read_vocabulary, vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, key long"  # "key" clashes with a name used inside


def _texts():
    rng = np.random.default_rng(5)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 60)) for _ in range(12)]
    near = base[0].replace(base[0].split()[30], "Changed", 1)
    passage = " ".join(rng.choice(words, 40))
    return [None, "", " \n\t ", "one two", "ONE two", *base, base[0], base[0].upper().replace("É", "é"), near,
            base[1] + "\n" + passage, base[2] + " " + passage + ". " + base[3], "same line here\n" * 30,
            "don't 's <|endoftext|> it's ½ 日本語  x\r\n\n y", " ".join(rng.choice(words, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en" if i % 2 else None, 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return WORD.findall(text or "")


def test_automaton_equals_library_and_decodes(docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    both = merge_automaton.decode_ids(merge_automaton.encode_texts(docs, path), path)
    for r in both.collect():
        want = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["decoded"] == (r["text"] or "")
    assert merge_automaton.encode_texts(empty, path).count() == 0


def test_packing_covers_every_token_once(docs, empty):
    path = vocabulary_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, length=64).toPandas().sort_values(["doc_id", "start"])
    for _, p in pieces.groupby("doc_id"):
        assert (p.start.to_numpy() == np.concatenate([[0], p.length.cumsum()[:-1]])).all() and p.length.sum() == p.doc_tokens.iloc[0]
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert (s.offset.to_numpy() == np.concatenate([[0], s.length.cumsum()[:-1]])).all() and s.length.sum() <= 64
    assert pieces.doc_id.nunique() == docs.count() and packing.pack_documents(empty, path).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(1)
    for _ in range(30):
        ends = np.cumsum(rng.integers(1, 6, 12))
        penalty = rng.integers(0, 4, 12)
        cost = lambda cuts: sum(10 - (ends[j] - (ends[i] if i >= 0 else 0)) + penalty[j] for i, j in zip([-1, *cuts[:-1]], cuts))
        best = {-1: 0}
        for j in range(12):
            best[j] = min(best[i] + 10 - (ends[j] - (ends[i] if i >= 0 else 0)) + penalty[j] for i in range(-1, j) if ends[j] - (ends[i] if i >= 0 else 0) <= 10)
        assert cost(packing.choose_cuts(ends, penalty, 10)) == best[11]


@pytest.mark.parametrize("text", ["LONG " * 30_000, "A" * 140_000, "ÀB " * 50_000 + "It'S"], ids=["words", "one word", "accents"])
def test_long_upper_case_text_equals_library(text):
    from tokenizers import Tokenizer

    path = vocabulary_path("word_bpe_49k.json")
    ids = id_column(library_encoder(read_vocabulary(path)), pa.array([text, "Short"]))
    tokenizer = Tokenizer.from_file(path)
    assert [np.frombuffer(x.as_buffer(), "<u4").tolist() for x in ids] == [tokenizer.encode(t, add_special_tokens=False).ids for t in (text, "Short")]


def test_token_table_is_ordered_and_complete(spark, docs, scratch):
    token_table.write_token_table(docs, f"{scratch}/t", vocabulary_path("word_bpe_49k.json"))
    rows = token_table.with_starts(spark.read.parquet(f"{scratch}/t")).orderBy("doc_id").collect()
    at = 0
    for r in rows:
        assert r["start"] == at and len(r["ids"]) == r["n_tokens"] and r["ids"][-1] == 2
        at += r["n_tokens"]
    assert len(rows) == docs.count()


def test_groups_equal_brute_force(docs, empty):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for r in docs.collect():
        w = _words((r["text"] or "").translate(low))
        sets[r["doc_id"]] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x & y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.linked_groups(docs).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}
    assert ngram_join.linked_groups(empty).count() == 0


def test_pipeline_keeps_one_of_repeated_rows_and_of_copies_without_id(spark):
    rng = np.random.default_rng(6)
    a, b, c, d, e = (" ".join(f"w{i}" for i in rng.integers(0, 5000, 60)) for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (4, c), (3, c), (None, c), (5, d), (5, e), (6, ""), (7, "")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(1, a), (None, b), (3, c), (5, d), (5, e), (6, ""), (7, "")])
    assert Counter(r["text"] for r in corpus_pipeline.repeated_passages(spark, kept, "").collect()) == Counter([a, b, c, d, e, "", ""])


def test_overlaps_of_a_block_equal_set_intersections():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 9000, 3000).astype(np.uint64)) for _ in range(6)]
    got = ngram_join.group_overlaps(sets)
    assert all(got[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(6) for j in range(6) if i != j)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    got = dict(connected_components(links, "a", "b").collect())
    assert got == {**dict.fromkeys(range(31), 0), 50: 50, 51: 50}


def test_repeated_windows_go(docs, empty):
    texts = {r["doc_id"]: _words(r["text"]) for r in docs.collect()}
    seen = [tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34)]
    twice = {x for x, n in Counter(seen).items() if n > 1}
    for r in repeated_text.without_repeated_passages(docs).collect():
        w = texts[r["doc_id"]]
        gone = {i + k for i in range(len(w) - 34) if tuple(w[i:i + 35]) in twice for k in range(35)}
        assert r["cut"]["kept"] == " ".join(x for i, x in enumerate(w) if i not in gone) and r["cut"]["n_removed"] == len(gone)
    assert repeated_text.without_repeated_passages(empty).count() == 0


def test_words_with_like_hashes_are_different(spark):
    from tabspark.llm.words import word_hashes

    import pyarrow as pa

    names = [f"serial{i}" for i in range(100_000)]
    hashes = np.concatenate([h for _, h, _ in word_hashes(pa.array(names))])
    order = np.argsort(hashes)
    closest = np.flatnonzero(hashes[order][1:] >> np.uint64(32) == hashes[order][:-1] >> np.uint64(32))
    assert len(closest)  # pairs that share 32 bits
    a, b = names[order[closest[0]]], names[order[closest[0] + 1]]
    base = [f"part{i}" for i in range(34)]
    rows = [(" ".join([f"t{t}", *base[: at - 1], name, *base[at - 1 : 33]]),) for t, at in enumerate((1, 17, 34)) for name in (a, b)]
    rows = [(r.replace("part", f"p{i // 2}q"),) for i, (r,) in enumerate(rows)]  # only the two texts of a pair are alike
    cut = repeated_text.without_repeated_passages(spark.createDataFrame(rows, "text string")).collect()
    assert [(r["cut"]["n_words"], r["cut"]["n_removed"]) for r in cut] == [(35, 0)] * 6
    twice = repeated_text.without_repeated_passages(spark.createDataFrame(rows + [(rows[0][0] + " and more",)], "text string")).collect()
    assert sorted(r["cut"]["n_removed"] for r in twice) == [0] * 5 + [35] * 2


def test_word_index_finds_all_repeated_windows():
    rng = np.random.default_rng(1)
    for _ in range(60):
        size, n = int(rng.integers(2, 9)), int(rng.integers(1, 40))
        sizes = rng.integers(size, 2 * size, n)
        words = np.tile(rng.integers(0, rng.integers(1, 5), sizes.sum() // 2 + 1), 2)[: sizes.sum()]
        at = np.cumsum(sizes) - sizes
        seen = {(p, i): tuple(words[at[p] + i : at[p] + i + size]) for p in range(n) for i in range(sizes[p] - size + 1)}
        times = Counter(seen.values())
        got = [(p, f + i) for p, f, m in zip(*word_index.repeated_windows(words, sizes, size)) for i in range(m)]
        assert sorted(got) == sorted(x for x in seen if times[seen[x]] > 1)


def test_quality_counts_and_guards(docs, empty):
    got = {r["doc_id"]: r for r in quality.judged_documents(docs).collect()}
    for r in docs.collect():
        w, q = _words(r["text"]), got[r["doc_id"]]
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(5)}
        lines = [x for x in (r["text"] or "").split("\n") if WORD.search(x)]
        assert (q["n_words"], q["n_repeat_words"], q["n_dup_lines"]) == (len(w), len(covered), len(lines) - len(set(lines)))
        assert q["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    assert quality.judged_documents(empty).count() == 0


def test_word_salad_is_rejected_and_prose_kept(spark):
    """Both kinds of text are made up: invented words, in prose with common words among them."""
    rng = np.random.default_rng(3)
    invented = lambda n: ["".join(rng.choice(list("abcdefghilmnoprstu"), 6)) for _ in range(n)]
    prose = [" ".join(rng.permutation(invented(170) + ["the"] * 12 + ["of", "and", "to"] * 5 + ["in"] * 3)) for _ in range(20)]
    salad = [" ".join(invented(30)), " | ".join(invented(80))]
    rows = [(i, t, "en") for i, t in enumerate(prose + salad)]
    got = {r["doc_id"]: r["kept"] for r in quality.judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i < len(prose) for i in range(len(rows))}
    # a language tag of its own doesn't make junk a language
    tagged = [(i, t, "xx" if i == len(prose) else g) for i, t, g in rows]
    got = {r["doc_id"]: r["kept"] for r in quality.judged_documents(spark.createDataFrame(tagged, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i < len(prose) for i in range(len(rows))}


def test_sketch_likeness_equals_shared_paragraphs(docs, empty):
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    texts = [r["text"] or "" for r in rows]
    parts = lambda s: {p for p in re.split(r"(?<=[.!?])\s+|\n", s) if p}
    got = {r["doc_id"]: r for r in paragraph_sketch.fingerprint_versions(docs).collect()}
    for i, (r, text) in enumerate(zip(rows, texts)):
        after, q = texts[(i + 1) % len(texts)], len(text) // 4
        edited, f = text[:len(text) - q] + after[:q], got[r["doc_id"]]
        near = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
        assert f["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and f["n_chars"] == len(text)
        assert f["near_edited"] == pytest.approx(near(parts(text), parts(edited))) and f["near_next"] == pytest.approx(near(parts(text), parts(after)))
    assert paragraph_sketch.fingerprint_versions(empty).count() == 0


def test_sketches_hold_one_range_of_texts_in_a_task(spark, monkeypatch):
    """More text gives more and smaller tasks, and the same fingerprints; some ids are missing or repeated."""
    rows = [(None if i % 20 == 0 else i // 2 * 7, f"Text {i}. It says {i % 5}! Shared line\n{i % 3}") for i in range(120)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    few = sorted(map(str, paragraph_sketch.fingerprint_versions(texts).collect()))
    monkeypatch.setattr(paragraph_sketch, "RANGE_BYTES", 256)
    dealt = paragraph_sketch._with_next(texts.where("doc_id is not null").select(F.col("doc_id").alias("place"), "text", F.array().cast("array<long>").alias("own")))
    held = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("range").alias("ranges"), F.count("*").alias("rows")).collect()
    assert len(held) > 10 and {r["ranges"] for r in held} == {1} and max(r["rows"] for r in held) < 20
    assert sorted(map(str, paragraph_sketch.fingerprint_versions(texts).collect())) == few


def test_sketches_of_repeated_and_missing_ids(spark):
    rows = [(None, "One. Two."), (None, "Three here."), (7, "Four. Five. Six."), (7, "Four. Five. Six."), (7, "Aa. Bb."), (9, "Seven."), (2, None)]
    order = sorted(((-1 if i is None else i, t or "") for i, t in rows))
    want = Counter()
    for at, (i, text) in enumerate(order):
        after, q = order[(at + 1) % len(order)][1], len(text) // 4
        want[None if i < 0 else i, len(text), hashlib.sha256((text[:len(text) - q] + after[:q]).encode()).hexdigest(), 1.0 if text == after else 0.0] += 1
    got = paragraph_sketch.fingerprint_versions(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"], r["near_next"]) for r in got) == want


def test_no_pair_of_different_texts_looks_alike(spark):
    """So many pairs that in some of them both digests share all their cells."""
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    got = paragraph_sketch.fingerprint_versions(rows)
    assert got.count() == 20_000 and got.where("near_next > 0 or near_edited > 0").count() == 0


def test_secrets_found_by_pattern_and_by_field(spark):
    """Credentials here are random and open nothing."""
    rng = np.random.default_rng(8)
    code = lambda: "".join(rng.choice(list("abcdef0123456789"), 40))
    texts = [f"some plain words then token = \"{code()}\" and more words" if i % 2 else f"order number item{i} was sent on day {i}" for i in range(120)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    weights = secrets.fit_secret_field(df)
    held_out = [f"use key: {code()} now" for _ in range(20)] + [f"visit us at house number {i} in the green-street" for i in range(20)]
    found = [bool(secrets.learned_spans(t, weights)) for t in held_out]
    assert np.mean(np.array(found) == ([True] * 20 + [False] * 20)) >= 0.9
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(df, weights).collect()}
    assert clean[1] == "some plain words then [SECRET]\" and more words" and clean[0] == texts[0] and clean[120] is None


def test_archive_round_trip(spark, scratch):
    long = "<p>é日</p>" * 5000
    rows = [(1, "http://a.example/", long), (2, "http://b.example/", long), (3, "u", None), (4, None, "x\r\n\r\nWARC/1.1\r\n"), (5, "v", "y" * warc.CHUNK_BYTES)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = {int(r["record_id"].split(":")[2]): r for r in warc.read_archive(spark, f"{scratch}/w").collect()}
    for page, _, html in rows:
        if page == 1:
            assert got[1]["record_type"] == "revisit" and got[1]["refers_to"] == got[2]["record_id"]
        else:
            assert bytes(got[page]["payload"]) == (html or "").encode()


def test_archive_keeps_repeated_rows_of_any_size(spark, scratch):
    short, long = "short page", "<p>é日</p>" * 5000
    rows = [(1, "u", short)] * 3 + [(2, "u", long)] * 3
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = Counter((r["record_id"].split(":")[2], bytes(r["payload"]).decode()) for r in warc.read_archive(spark, f"{scratch}/w").collect())
    assert got == {("1", short): 3, ("2", long): 3}


def test_archive_header_without_space():
    data = b"WARC/1.1\r\nWARC-Type:response\r\nWARC-Target-URI: http://a.example/?q=a: b\r\nContent-Length:3\r\n\r\nabc\r\n\r\n"
    assert list(warc.parse_records(data)) == [({"warc-type": "response", "warc-target-uri": "http://a.example/?q=a: b", "content-length": "3"}, b"abc")]


def test_turns_without_a_number_come_last(spark):
    rows = [(1, None, "assistant", "bye"), (1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (1, 700, "user", "more")]  # made up for the test
    out = chat.repaired_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    assert re.findall("hello|hi|more|bye", "".join(r["rendered"] for r in out)) == ["hello", "hi", "more", "bye"]


def test_roles_are_repaired_alike_in_blocks(spark):
    rng = np.random.default_rng(4)
    roles = [None if x == 3 else ["system", "user", "assistant"][x] for x in rng.integers(0, 4, 1500)]
    rows = [(1, i, r, f"t{i}") for i, r in enumerate(roles)] + [(2, 0, "assistant", "hi"), (2, None, "user", None)]
    out = chat.repaired_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text = "".join(r["rendered"] for r in out.where("conv_id = 1").orderBy("place").collect())
    order = [{"system": 1, "user": 2, "assistant": 3}[x] for x in re.findall(r"<\|im_start\|>(\w+)", text)]
    assert all(step in chat.LEGAL for step in zip([chat.START, *order], order)) and order[-1] == chat.ASSISTANT
    assert re.findall(r"t\d+", text) == [f"t{i}" for i in range(1500)] and text.count("<|im_end|>") == len(order)
    assert out.where("conv_id = 2").count() == 2
