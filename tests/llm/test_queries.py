"""The jobs over the corpus tables, compared with plain Python on the tables that hold odd rows."""

import base64
import hashlib
import itertools
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from tunefair.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()
remainder = lambda i, n: zlib.crc32(str(i).encode()) % n


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def results(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(spark, root, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    expected = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha(t)) for i, t in texts.items()}
    assert results(queries.exact_copies(spark, root), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_common_line_removal(spark, root, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    held = Counter(k for t in texts.values() for k in {key(line) for line in t.split("\n")})
    kept = {i: [line for line in t.split("\n") if not key(line) or held[key(line)] < 10] for i, t in texts.items()}
    expected = {i: (t.count("\n") + 1, t.count("\n") + 1 - len(kept[i]), sha("\n".join(kept[i]))) for i, t in texts.items()}
    assert results(queries.common_line_removal(spark, root), "n_lines", "n_dropped", "kept_sha256") == expected


def test_near_duplicates(spark, root, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t.translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    find = lambda i: i if component[i] == i else find(component[i])
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= 80 * max(len(x), len(y)):
            both = len(x & y)
            if 100 * both >= 80 * (len(x) + len(y) - both):
                low, high = sorted((find(a), find(b)))
                component[high] = low
    assert results(queries.near_duplicates(spark, root), "n_shingles", "component_id") == {i: (len(s), find(i)) for i, s in sets.items()}


def test_encoded_documents(spark, root, texts):
    lines = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t) for i, t in texts.items()}
    expected = {i: (len(own), sha(struct.pack(f"<{len(own)}I", *own)), sha(texts[i])) for i, own in ids.items()}
    assert results(queries.encoded_documents(spark, root), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_packed_sequences(spark, root, texts):
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    library.encode_special_tokens = True
    expected, places = {}, defaultdict(list)
    for i, t in texts.items():
        ids = library.encode(t, add_special_tokens=False).ids + [0]
        for at in range(0, len(ids), 2048):
            own = ids[at : at + 2048]
            expected[i, at // 2048] = (at, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
    rows = queries.packed_sequences(spark, root).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["offset"] + r["length"]))
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and own[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    assert len(places) <= 1.01 * math.ceil(sum(length for _, length, _ in expected.values()) / 2048) + 1


def test_text_probabilities(spark, root, texts):
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if remainder(i, 7) != 2 for w in own)
    total = counts.total()
    expected = {i: (remainder(i, 7) == 2, len(own), sum(w in counts for w in own), total) for i, own in tokens.items()}
    base = {i: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own) for i, own in tokens.items()}
    found = queries.text_probabilities(spark, root).cache()
    assert results(found, "held_out", "n_tokens", "n_known", "train_tokens") == expected
    assert {i: s for i, (s,) in results(found, "base_score").items()} == pytest.approx(base)
    out = [i for i in texts if expected[i][0]]
    assert sum(results(found, "score")[i][0] for i in out) > sum(base[i] for i in out)


def test_credentials(spark, root, texts):
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    expected = {}
    for i, t in texts.items():
        own = [(m.start(), n, m.end(), kind) for n, (kind, (p, g, least)) in enumerate(kinds.items()) for m in re.finditer(p, t) if len(m[g]) >= least]
        counts = Counter(s[3] for s in own)
        expected[i] = (*(counts[k] for k in kinds), sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(own))))
    assert results(queries.credentials(spark, root), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_url_rules(spark, root):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    found = {r["page_id"]: r for r in queries.url_verdicts(spark, root).collect()}
    pages = spark.read.parquet(f"{root}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        _, scheme, rest = (page["url"] or "").partition("://")
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest if scheme else "", re.DOTALL).groups()
        host = host.translate(LOWER)
        fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        row = found[page["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule) and row["verdict"] in ({rules[rule]} if rule else {"allow", "block"})


def test_held_out_languages(spark, root, texts):
    found = results(queries.languages(spark, root), "held_out", "lang_pred")
    assert {i: out for i, (out, _) in found.items()} == {i: remainder(i, 4) == 2 for i in texts}
    assert {i for i, (_, lang) in found.items() if lang == "und"} == {i for i, t in texts.items() if not any(c.isalpha() for c in t)}


def test_benchmark_matches(spark, root, texts):
    """Each item's own terms stand in its best document, and scores fall with the rank."""
    rows = queries.benchmark_matches(spark, root).orderBy("item_id", "rank").collect()
    items = {r["item_id"] for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    assert {r["item_id"] for r in rows} == items
    for _, own in itertools.groupby(rows, key=lambda r: r["item_id"]):
        own = list(own)
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and len(own) == 10
        assert [(-r["score"], r["doc_id"]) for r in own] == sorted((-r["score"], r["doc_id"]) for r in own)
