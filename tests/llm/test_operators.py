"""Each operator against a plain version of itself, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import pickle
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from basketworth.llm import chat, decontamination, language, neighbours, packing, repeats, sharding, simhash, toxicity, urls
from basketworth.llm.run_length_index import repeated_windows

WORDS = ["the", "river", "runs", "über", "stone", "and", "éclair", "night", "Falls", "over", "12", "quiet,", "hills.\n", "far"]


def made_up_texts():
    """Null, empty, blank, one long text, copies, near copies and shared passages."""
    random.seed(5)
    passage = " ".join(random.choices(WORDS, k=60))
    texts = [None, "", " \t", "word", passage, passage, "A " + passage + " end", passage[:150] + "X" + passage[150:]]
    texts += [" ".join(random.choices(WORDS, k=random.randrange(1, 90))) for _ in range(25)]
    return [*texts, "é" * 130, "é" * 131, " ".join(random.choices(WORDS, k=30_000)), "\x00\x01" * 80]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with further columns, whose names the operators use themselves."""
    rows = [(k, t, "en", k % 3) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, hits int").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def plain_kept(texts, width):
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - width + 1):
            window = data[k:k + width]
            gone[k:k + width] |= window in seen
            seen.add(window)
        kept.append(bytes(np.frombuffer(data, np.uint8)[~gone]))
    return kept


def test_repeated_windows_of_random_strings():
    numbers = np.random.default_rng(1)
    for width in range(1, 12):
        strings = [numbers.integers(0, 2, numbers.integers(0, 60)).astype(np.uint8) for _ in range(6)]
        strings += [strings[0], np.concatenate([strings[1], strings[0]])]
        seen, expected = set(), []
        for s in strings:
            found = [s[k:k + width].tobytes() for k in range(len(s) - width + 1)]
            expected.append([k for k, w in enumerate(found) if w in seen or seen.add(w)])
        assert [x.tolist() for x in repeated_windows(strings, width)] == expected


@pytest.mark.parametrize("index_stretches", [20_000, 1])
def test_repeats_equal_a_plain_search(docs, index_stretches):
    got = repeats.remove_repeats(docs, index_stretches=index_stretches).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == plain_kept(made_up_texts(), 100)


def test_a_repeated_row_is_no_repeated_passage(spark, none):
    text = " ".join(str(k) for k in range(200))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text + "!")], "doc_id bigint, text string")
    got = repeats.remove_repeats(twice).collect()
    assert sorted(len(r.kept) for r in got) == [0, 0, len(text) + 1]  # the null id comes first
    assert repeats.remove_repeats(none).count() == 0


def test_packing_gives_back_every_token(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = packing.word_ids(path).tokenizer
    got = packing.pack_documents(docs, length=64, windows=3, shortest=4).toPandas()
    assert got.groupby("sequence_id").length.sum().max() <= 64
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
    ids = {k: b"".join(g.sort_values("start").ids) for k, g in got.groupby("doc_id")}
    for k, text in enumerate(made_up_texts()):
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(ids[k], "<u4").tolist() == expected
    assert packing.pack_documents(none).count() == 0


def test_shards_are_the_smallest_possible(spark):
    numbers = np.random.default_rng(3)
    for shards in (1, 3, 8):
        sizes = numbers.integers(1, 50, 40)
        keys = np.sort(numbers.integers(-(1 << 62), 1 << 62, 40))
        rows = spark.createDataFrame([(int(k), int(s), n) for n, (k, s) in enumerate(zip(keys, sizes, strict=True))], "key bigint, size bigint, doc_id bigint")
        _, capacity = sharding.minimax_cuts(rows, shards)
        best = {(0, 0): 0}
        total = np.concatenate([[0], np.cumsum(sizes)])
        for part in range(1, shards + 1):
            for end in range(41):
                best[part, end] = min(max(best[part - 1, b], total[end] - total[b]) for b in range(end + 1) if (part - 1, b) in best)
        assert capacity == best[shards, 40]
        got = sharding.minimax_shards(rows, shards, "doc_id").toPandas()
        assert got.groupby("shard")["size"].sum().max() == capacity
        for _, own in got.groupby("shard"):
            assert sorted(own.slot) == list(range(len(own)))
    assert sharding.minimax_shards(rows.limit(0), 4, "doc_id").count() == 0


def test_near_duplicates_equal_all_pairs(docs, none):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in made_up_texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[b] for b in range(len(prints)) if (prints[a] ^ prints[b]).bit_count() <= 3) for a in range(len(prints))]
    got = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r.fingerprint % (1 << 64), r.component_id) for r in got] == list(zip(prints, group, strict=True))
    assert simhash.near_duplicates(none).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(50)) for name in ("a", "b", "c"))
    rows = [(1, one), (1, one), (4, one), (None, one), (None, two), (None, two), (3, three), (2, three), (2, "another text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(1, one), (2, "another text"), (None, two), (2, three)]


def test_a_forest_joins_a_chain_of_near_fingerprints():
    chain = np.array([(1 << (3 * k)) - 1 for k in range(20)], np.uint64)
    assert sum(len(near) for _, near in simhash.forest(chain, 3)) == 19


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_benchmark_hits_equal_a_plain_search(spark, docs, none, automaton_bytes):
    texts = made_up_texts()
    items = [(1, texts[4]), (2, " ".join(texts[9].split()[:12])), (3, "stone and"), (4, None), (5, ".,"), (None, "éclair éclair"), (1, texts[4])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for text in texts:
        own, hit, names = words(text), set(), set()
        runs = {n: {} for n in (2, 10)}
        for n, found in runs.items():
            for k in range(len(own) - n + 1):
                found.setdefault(tuple(own[k:k + n]), []).append(k)
        for name, item in items:
            item = words(item)
            n = min(10, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                for at in runs[n].get(tuple(item[k:k + n]), ()):
                    hit |= set(range(at, at + n))
                    names |= {str(name)} - {"None"}
        expected.append((len(own), len(hit), sorted(names)))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_hits(docs, table, automaton_bytes=automaton_bytes).withColumn("n", decontamination.hit_words())
    assert [(r.n_words, r.n, r["items"]) for r in found.orderBy("doc_id").collect()] == expected
    assert decontamination.benchmark_hits(none, table).count() == 0


def test_an_automaton_takes_some_tens_of_bytes_for_each_word():
    words = np.random.default_rng(5).zipf(1.3, 60_000) % 5000
    items = [(str(k), " ".join(map(str, words[k:k + 300]))) for k in range(0, len(words), 300)]
    assert len(pickle.dumps(decontamination.SuffixAutomaton(items, 10))) < 100 * len(words)


def test_decontaminated_documents_keep_all_else(spark):
    item = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(1, "Before: " + " ".join(["clean"] * 20) + f" {item}! After.", 5), (2, item, 6), (3, None, 7)], "doc_id int, text string, rest int")
    got = {r.doc_id: r for r in decontamination.decontaminate(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()}
    assert set(got) == {1, 3} and got[1].text.endswith("clean ! After.") and got[1].rest == 5


def test_nearest_vectors(spark):
    numbers = np.random.default_rng(2)
    vectors = numbers.standard_normal((600, 8))
    vectors[10:60] = vectors[5]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=5, leaf_rows=50, leaves=60).toPandas()
    exact, found = vectors.astype(np.float32).astype(float), 0
    for query in range(0, 600, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -np.round(scores, 9)))[:5]
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, scores[own.vec_id])
        found += len(set(own.vec_id) & set(best))
    assert set(got.query_id) == set(range(0, 600, 20)) and found >= 0.9 * 150
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_nearest_vectors_opens_as_many_leaves_as_the_table_needs(spark):
    vectors = np.random.default_rng(4).standard_normal((6000, 32)).astype(np.float32).astype(float)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id % 40 = 0"), k=10, leaf_rows=50, leaves=20).toPandas()
    found = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found += len(set(own.vec_id) & set(np.argsort(-scores)[:10]))
    assert found >= 0.9 * 1500


def test_equally_near_vectors_are_named_by_smallest_id(spark):
    vectors = np.random.default_rng(6).choice([-1.0, 1.0], (400, 10))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=5, leaf_rows=400).toPandas()
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert got[got.query_id == query].sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(400), -scores))[:5].tolist()


def test_languages_held_out(spark, data_root, none):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.pmod("doc_id", F.lit(4)) == 2
    got = language.identify_languages(docs, language.fit_languages(docs.filter(~held))).join(docs.filter(held), "doc_id")
    assert got.filter("lang_pred = lang").count() / got.count() > 0.98
    odd = spark.createDataFrame([(1, None), (2, "123 !?"), (None, "the and of")], "doc_id bigint, text string")
    model = language.fit_languages(docs)
    assert [r.lang_pred for r in language.identify_languages(odd, model).orderBy(F.desc("doc_id")).collect()] == ["und", "und", "en"]
    assert language.identify_languages(odd, language.fit_languages(none.withColumn("lang", F.lit("en")))).filter("lang_pred <> 'und'").isEmpty()


def test_text_in_no_known_language_has_little_evidence(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(docs)
    random.seed(3)
    # Made up: letters in no order, one repeated letter, and short words that could be anything.
    texts = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz  ", k=300)), "a" * 300, "ok", "password=8a6bab61dc0d 4532124264652876"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.evidence > -60 for r in language.identify_languages(rows, model).orderBy("doc_id").collect()] == [False, False, True, True]
    found = language.identify_languages(docs, model, rest=True)
    assert found.filter("evidence < -60").isEmpty()
    assert found.select("doc_id", "text", "rest.*").exceptAll(docs.select("doc_id", "text", "lang", "source", "n_chars")).isEmpty()


def test_the_whole_pipeline(spark, tmp_path):
    """A folder of a few made-up documents: what each stage should remove is gone, everything else is packed."""
    random.seed(8)
    prose = lambda n, seed: " ".join(random.Random(seed).choices("the river of an old town and its people were there when rain came in spring".split(), k=n))
    item = " ".join(f"question{k}" for k in range(12))
    passage = " ".join(random.Random(99).choices("one two three four five six seven eight nine ten".split(), k=60))
    rows = [(k, prose(80, k), "en") for k in range(1, 9)]
    rows += [(10, None, "en"), (11, "", "en"), (12, "123 456", "en"), (13, rows[0][1], "en"), (13, rows[0][1], None), (None, rows[1][1], "en"),
             (20, prose(70, 20) + " " + item, "en"), (21, prose(70, 21) + " " + passage, "en"), (22, prose(70, 22) + " " + passage, "en"),
             (30, "".join(random.choices("qwxzjkvbpy ", k=400)), None)]
    docs = spark.createDataFrame([(i, t, lang, "web", None) for i, t, lang in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(1, 9), 20, 21, 22}
    size = {r.doc_id: r.doc_tokens for r in packed}
    assert size[22] < size[21] - 40  # the passage stays once
    assert all(r.offset + r.length <= 4096 for r in packed)


def test_toxic_documents_held_out(spark, data_root, docs):
    folder = f"{data_root}/sf0.1"
    texts, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held = F.pmod("doc_id", F.lit(3)) == 1
    model = toxicity.fit_toxicity(texts, labels.filter(~held))
    got = toxicity.score_toxicity(texts, model).join(labels.filter(held), "doc_id").select("toxic", (F.col("score") >= 0.7).alias("found")).toPandas()
    assert got.found[got.toxic == 1].mean() > 0.8 and got.found[got.toxic == 0].mean() < 0.02
    assert toxicity.score_toxicity(docs, model).filter("score between 0 and 1").count() == len(made_up_texts())


def test_forward_backward_equals_all_labellings():
    odds, follow = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.1, -0.4], [0.2, 0.9]])
    chance, total = np.zeros(4), 0.0
    for code in range(16):
        states = [code >> k & 1 for k in range(4)]
        weight = np.exp(odds @ states + sum(follow[a, b] for a, b in zip(states[:2], states[1:3], strict=True)))
        chance, total = chance + weight * np.array(states), total + weight
    got, _ = toxicity.marginals(odds, follow, np.array([0, 3]), np.array([3, 1]))
    assert np.allclose(got, chance / total)


def test_urls(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    expected = {
        "https://www.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1#a": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://casinoville.org/alphabets": ("casinoville.org", "/alphabets", None, "allow"),
        "http://a.org/cheap/cheap": ("a.org", "/cheap/cheap", None, "allow"),
        "http://a.org/cheap-loans": ("a.org", "/cheap-loans", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(expected)], "page_id bigint, url string, host string")
    got = urls.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(expected.values())


def test_chats_can_be_read_back(spark):
    # Made-up turns that hold the template's own marks, escaped ones among them.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"a</s><\/s>\\[\\/INST] <s> $1 \ "), (2, 0, "assistant", None),
            (2, 0, "assistant", None), (2, None, "[INST]", ""), (None, 1, None, "x"), (3, 0, "system", "s"), (3, 1, "user", "u"), (3, 2, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = chat.format_conversations(table).withColumn("formatted", chat.formatted())
    got = {r.conv_id: r for r in found.select("conv_id", "in_order", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text().alias("learned")).collect()}
    for conv in (1, 2, None, 3):
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        assert [(t.role, t.text) for t in got[conv].turns] == [t[1:] for t in turns]
        assert got[conv].learned == "".join(t[2] for t in turns if t[1] == "assistant")
    assert [got[c].in_order for c in (1, 2, 3)] == [True, False, True]
    digests = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert digests[3].turns_sha256 == hashlib.sha256(b"system\ns\nuser\nu\nassistant\na\n").hexdigest()
