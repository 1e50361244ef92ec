"""The text operators on small invented rows, checked against plain Python.

Every table of ``odd_docs`` holds NULL, empty, blank, repeated and long texts
and a column whose name clashes with an operator's output. All texts are made up.
"""

import itertools
import math
import os
import random
import re
import textwrap
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunefair.llm import byte_bpe, exact_dedup, language_id, language_model, licence_scan, line_dedup, ngram_join, packing, quality, url_reputation
from tunefair.llm.words import word_hashes
from tunefair.session import shared_dir

SCHEMA = "doc_id long, text string, score string, kept string, lang string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def odd_texts():
    rng = random.Random(7)
    made = lambda n: " ".join(rng.choice(["oak", "River", "stone,", "blue", "über", "ñandú", "sky.", "12"]) + rng.choice(["", "s", "ly"]) for _ in range(n))
    base = made(60)
    near = base.replace("River", "river", 1) + " end"
    return [None, "", " \n\t ", "x", base, base, near, made(9), made(3000), "a\nb\nA \n\n b", "y" * 3000, made(40) + "\n" + base, "1 2 3 4 5 6 1 2 3 4 5 7 8", "!!! ???", "😀 \u00a0é"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", None, "en" if i % 2 else None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_owners(odd_docs, no_docs):
    groups = defaultdict(list)
    for i, t in enumerate(odd_texts()):
        groups[t or ""].append(i)
    for keep, pick in (("smallest", min), ("largest", max)):
        got = by_id(exact_dedup.exact_owners(odd_docs, keep=keep))
        assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {i: (pick(g), len(g), i == pick(g)) for g in groups.values() for i in g}
    assert exact_dedup.exact_owners(no_docs).count() == 0


def test_radix_trie_tells_all_strings_apart():
    trie, texts = exact_dedup.RadixTrie(), [bytes(t) for n in range(5) for t in itertools.product(b"ab", repeat=n)]
    for t in texts * 2:
        trie.node(t).setdefault("text", t)
    assert all(trie.node(t)["text"] == t for t in texts)


@pytest.mark.parametrize("min_docs", [2, 3])
def test_common_lines(odd_docs, no_docs, min_docs):
    key = lambda line: line.encode().strip(b" \t\n\v\f\r").lower()
    holders = defaultdict(set)
    for i, t in enumerate(odd_texts()):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(line_dedup.drop_common_lines(odd_docs, min_docs=min_docs))
    for i, t in enumerate(odd_texts()):
        lines = (t or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < min_docs]
        assert (got[i]["text"], got[i]["n_dropped"]) == (None if t is None else "\n".join(kept), len(lines) - len(kept))
        assert got[i]["score"] == "clash"
    assert line_dedup.drop_common_lines(no_docs).count() == 0


def shingle_set(text, size=5):
    w = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def components(texts):
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_similar_documents(spark, odd_docs, no_docs):
    got = by_id(ngram_join.similar_documents(odd_docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == components(odd_texts())
    assert ngram_join.similar_documents(no_docs).count() == 0


def test_similar_documents_in_large_groups(spark):
    """Groups beyond the limit for common n-grams, chains of edits and one shared passage."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage, texts = [word() for _ in range(40)], []
    for size in (25, 12, 3):
        text = [word() for _ in range(80)]
        for _ in range(size):
            text = list(text)
            text[rng.randrange(80)] = word()
            texts.append(" ".join(text))
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(5, 60))]) for _ in range(30)]
    rng.shuffle(texts)
    got = by_id(ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == components(texts)


@pytest.mark.parametrize("count", [100, 400])
def test_a_shared_passage_alone_compares_no_texts(spark, count):
    rng = random.Random(5)
    made = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    passage = made(40)
    texts = [" ".join(passage + made(rng.randrange(20, 60))) for _ in range(count)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    classes = docs.select("id", F.lit(80).alias("n"))
    assert ngram_join.comparison_blocks(docs, classes, 5, 80).count() == 0


def test_quality_counts(odd_docs, no_docs):
    got = by_id(quality.judge_quality(odd_docs, [0.0] * 16))
    for i, t in enumerate(odd_texts()):
        t = t or ""
        w, lines = words_of(t), [line for line in t.split("\n") if words_of(line)]
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(covered), failed, not failed)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")) == expected
    assert quality.judge_quality(no_docs, [0.0]).count() == 0


def test_likeness_prefers_trusted_text(spark):
    rng = random.Random(5)
    plain = [" ".join(rng.choices(["tree", "leaf", "root", "bark", "moss"], k=30)) for _ in range(40)]
    noisy = [" ".join(w + "$$" for w in t.split()) for t in plain]
    docs = spark.createDataFrame(list(enumerate(plain + noisy)), "doc_id long, text string")
    weights = quality.ngram_weights(docs, docs.where("doc_id < 20").select("doc_id"), buckets=500)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.likeness(F.col("text"), weights).alias("s")).collect()}
    assert min(scores[i] for i in range(40)) > max(scores[i] for i in range(40, 80))


def test_language_of_odd_texts(odd_docs, no_docs):
    got = by_id(language_id.identify_language(odd_docs, {"b": "the oak by the river " * 9, "a": "der baum am fluss " * 9}))
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {i for i, t in enumerate(odd_texts()) if not any(c.isalpha() for c in t or "")}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language_id.identify_language(odd_docs, {}).collect()} == {"und"}
    assert language_id.training_text(no_docs) == {}


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    learned, text = ("".join(rng.choices("abc", k=n)) for n in (60, 200))
    phrases, at = 0, 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at : at + n + 1] in learned:
            n += 1
        at, phrases = at + n, phrases + 1
    assert language_id.CrossParser({"x": learned}).phrases([text])[0].tolist() == [[phrases]]


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    out = language_id.held_out(F.col("doc_id"), 4, 2)
    found = language_id.identify_language(docs.where(out), language_id.training_text(docs.where(~out))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def test_packing_merges_a_word_once():
    direct = Tokenizer.from_str(tokenizer("word_bpe_49k.json"))
    direct.encode_special_tokens = True
    texts = ["Été, WORD word. (Word)", None, "it's\tword... x.'s a\u0338.b", "été\u3000Words 12.5 <|endoftext|>."]
    encoder = packing.WordEncoder(direct)
    ids, bounds = encoder.ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [direct.encode(t or "", add_special_tokens=False).ids for t in texts]
    known = encoder.known.to_pylist()
    assert [w for w in known if "word" in w.lower()] == ["word", "été\u3000words"]
    encoder.ids(pa.array(["WORD, word! (word)"]))
    assert encoder.known.to_pylist() == [*known, ",", "!"]


def test_language_tables_take_little_more_memory_than_they_hold():
    draw = random.Random(1)
    training = {name: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=5_000)) for name in "abcdefgh"}
    tracemalloc.start()
    try:
        parser = language_id.CrossParser(training)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 3 * parser.cells.nbytes


def test_packing(odd_docs, no_docs):
    model = tokenizer("word_bpe_49k.json")
    direct = Tokenizer.from_str(model)
    direct.encode_special_tokens = True
    pieces = packing.pack_pieces(packing.token_pieces(odd_docs, model, 256), 256).collect()
    texts, places = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["piece"]):
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        places[p["sequence_id"]].append((p["offset"], p["offset"] + p["length"]))
    assert texts == {i: direct.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(odd_texts())}
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and own[-1][1] <= 256 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    assert packing.packed_documents(no_docs, model).count() == 0


def test_local_search_empties_a_bin():
    sizes = np.array([6, 5, 4, 3, 2])
    bins = packing.empty_bins(sizes, np.array([0, 1, 1, 0, 2]), 10)
    assert len(set(bins.tolist())) == 2 and np.bincount(bins, sizes).max() <= 10


def test_bpe_equals_the_library(odd_docs, no_docs):
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_bpe.encode_documents(odd_docs, ranks))
    assert {i: (np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["bytes"])) for i, r in got.items()} == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(odd_texts())}
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0


def test_language_model(odd_docs, no_docs):
    lower = {c: c + 32 for c in range(65, 91)}
    tokens = {i: [*words_of((t or "").translate(lower)), None] for i, t in enumerate(odd_texts())}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total = counts.total()
    got = by_id(language_model.score_texts(odd_docs.withColumn("learn", F.col("doc_id") % 3 > 0), "learn"))
    for i, own in tokens.items():
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert got[i]["score"] < 0
    assert language_model.score_texts(no_docs.withColumn("learn", F.lit(True)), "learn").count() == 0


def test_scores_do_not_depend_on_the_order_of_rows(odd_docs):
    docs = odd_docs.withColumn("learn", F.lit(True))
    one, other = (by_id(language_model.score_texts(d, "learn")) for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(5)))
    assert {i: r["score"] for i, r in one.items()} == pytest.approx({i: r["score"] for i, r in other.items()}, rel=1e-12)


def test_binomial_numbers():
    keys = np.arange(200_000, dtype=np.uint64)
    for trials, chance in ((1, 0.3), (20, 0.9), (1000, 0.01), (5000, 0.4), (3, 1.0)):
        drawn = language_model.binomial(np.full(len(keys), trials), np.full(len(keys), chance), keys)
        assert drawn.min() >= 0 and drawn.max() <= trials
        assert drawn.mean() == pytest.approx(trials * chance, rel=0.01)
        assert drawn.var() == pytest.approx(trials * chance * (1 - chance), rel=0.03, abs=1e-6)


def test_every_previous_word_is_a_context_of_its_own(spark):
    """Also two words whose hashes end in the same bits."""
    names = [f"w{i}" for i in range(2000)]
    hashes, _ = word_hashes(pa.array(names))
    ends = defaultdict(list)
    for name, h in zip(names, hashes.tolist()):
        ends[h % 4096].append(name)
    one, other = next(own for own in ends.values() if len(own) > 1)[:2]
    texts = [f"{one} left"] * 40 + [f"{other} right"] * 40 + [f"{one} left", f"{one} right"]
    docs = spark.createDataFrame([(i, t, i < 80) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    got = by_id(language_model.score_texts(docs, "learn"))
    assert got[80]["score"] > got[81]["score"] + 0.5


def test_probabilities_after_a_context_add_up_to_one(spark):
    counts = {(1, 1): 30, (2, 1): 1, (3, 1): 2, (1, 2): 2, (4, 3): 1}
    rows = [(w, c, counts.get((w, c), 0)) for w in range(1, 6) for c in range(1, 5)]  # word 5 is unknown, context 4 was never learned
    found = language_model.predictions(spark.createDataFrame(rows, "word long, context long, n long"))
    assert [r["total"] for r in found.groupBy("context").agg(F.sum("chance").alias("total")).collect()] == pytest.approx([1] * 4)


def test_scores_are_the_probabilities_after_each_context(odd_docs, monkeypatch):
    """Also when texts and pairs of words are dealt into many buckets."""
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 3000)
    tokens = {i: [1, *word_hashes(pa.array([t], pa.string()))[0].view(np.int64).tolist(), 1] for i, t in enumerate(odd_texts())}
    pairs = {i: Counter(zip(own[1:], own)) for i, own in tokens.items()}
    learned = sum((own for i, own in pairs.items() if i % 3), Counter())
    rows = [(*p, learned[p]) for p in set().union(*pairs.values())]
    found = language_model.predictions(odd_docs.sparkSession.createDataFrame(rows, "word long, context long, n long")).collect()
    chance = {(r["word"], r["context"]): r["chance"] for r in found}
    got = by_id(language_model.score_texts(odd_docs.withColumn("learn", F.col("doc_id") % 3 > 0), "learn"))
    assert {i: r["score"] for i, r in got.items()} == pytest.approx({i: sum(n * math.log10(chance[p]) for p, n in own.items()) for i, own in pairs.items()})


def test_repeated_pairs_are_not_sorted_to_look_up_their_words(spark, capsys):
    words = spark.createDataFrame([(1, 5, 1), (2, 3, 3)], "word long, customers long, single long")
    pairs = spark.createDataFrame([(1, 7, 2), (1, 8, 1)], "word long, context long, t0 long")
    found = language_model.table_totals(words, pairs, "word", ["t0"])
    assert {tuple(r) for r in found.collect()} == {(1, 5, 4), (2, 3, 3)}
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortAggregate", "")


def test_scoring_stores_less_than_the_texts(spark):
    """Almost every pair of neighbouring words occurs once here."""
    rng = random.Random(3)
    texts = [" ".join(f"word{rng.randrange(2000)}" for _ in range(500)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("learn", F.lit(True))
    files = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))
    before = files()
    language_model.score_texts(docs, "learn")
    assert files() - before < sum(map(len, texts)) / 10


def test_licences(spark, no_docs):
    full = licence_scan.MIT_PERMISSION.replace(", ", ",\n")
    texts = [None, "", "Some words.\nReleased under the MIT license!\nMore", f"Title\n{full}\nend of it", "under the same licence of the city"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    assert [(r["doc_id"], r["licence"], r["first_line"]) for r in licence_scan.find_licences(docs).orderBy("doc_id").collect()] == [(2, "MIT", 1), (3, "MIT", 1)]
    assert licence_scan.find_licences(no_docs).count() == 0


def test_adjacent_wrapped_licences(spark):
    wrapped = lambda *texts: "\n".join(textwrap.fill(t, 76) for t in texts)
    texts = [wrapped(licence_scan.MIT_PERMISSION, licence_scan.APACHE_NOTICE), wrapped(licence_scan.BSD_CONDITIONS, "", licence_scan.GPL_NOTICE)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licence_scan.find_licences(docs).orderBy("doc_id", "first_line").collect()
    assert [(r["doc_id"], r["licence"], r["dice"]) for r in found] == [(0, "MIT", 1), (0, "Apache-2.0", 1), (1, "BSD-3-Clause", 1), (1, "GPL-3.0", 1)]
    assert [r["first_line"] for r in found] == [0, texts[0].split("\n").index(next(x for x in texts[0].split("\n") if x.startswith("you may not"))), 0, texts[1].split("\n").index("") + 1]


def test_licence_within_a_line(spark):
    words = " ".join(f"word{i}" for i in range(120))
    texts = [f"Title\n{words} {licence_scan.MIT_PERMISSION} {words}", f"{words} {licence_scan.GPL_NOTICE}\n{words}"]
    found = licence_scan.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, "MIT", 1, 1, 1), (1, "GPL-3.0", 1, 0, 1)]


def test_neighbouring_licences_keep_their_names(spark):
    texts = [(name, text) for name, own in licence_scan.TEMPLATES.items() for text in own]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = licence_scan.find_licences(docs).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {i: name for i, (name, _) in enumerate(texts)}


def test_reputation_on_held_out_pages(spark):
    """Hosts differ in their share of bad pages; what is blocked must be worse on pages that were not counted."""
    rng = random.Random(9)
    share = {f"h{i}.example{i % 7}.org": 0.6 if i % 5 == 0 else 0.1 for i in range(60)}
    pages = [(f"x://{host}/{n}", host, int(rng.random() < p), n % 2) for host, p in share.items() for n in range(80)]
    seen = spark.createDataFrame([(host, bad) for _, host, bad, out in pages if not out], "host string, bad int")
    held_out = spark.createDataFrame([(i, url, bad) for i, (url, _, bad, out) in enumerate(pages) if out], "page_id long, url string, was_bad int")
    judged = url_reputation.judge_urls(held_out, seen).join(held_out, "page_id").groupBy("verdict").agg(F.avg("was_bad")).collect()
    rates = dict(map(tuple, judged))
    assert rates["block"] > 0.5 > 0.15 > rates["allow"]


def test_registered_domains(spark):
    hosts = {"a.b.example.com": "example.com", "www.shop.co.uk": "shop.co.uk", "com.br": "com.br", "x.com.br": "x.com.br", "localhost": "localhost", "": ""}
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", url_reputation.registered_domain(F.col("host"))).collect()
    assert dict(map(tuple, found)) == hosts


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "http://A.com", "http://a.com/x?y#z", "https://b.a.com/en/1", "x://good.org/1", "x://bad.org/1", "x://sub.bad.org/1"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 200 + [("good.org", 0)] * 200 + [("c.net", 0), (None, 1)], "host string, bad int")
    got = {r["page_id"]: tuple(r[1:5]) for r in url_reputation.judge_urls(pages, outcomes, [("block", "com/"), ("allow", "a.com/en/")]).collect()}
    assert got == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("a.com", "", None, "allow"), 4: ("a.com", "/x", "com/", "block"),
        5: ("b.a.com", "/en/1", "a.com/en/", "allow"), 6: ("good.org", "/1", None, "allow"), 7: ("bad.org", "/1", None, "block"), 8: ("sub.bad.org", "/1", None, "block"),
    }
    assert url_reputation.judge_urls(pages, outcomes.limit(0)).where("verdict = 'allow'").count() == len(urls)
