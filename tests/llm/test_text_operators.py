"""Text operators against plain Python on small rows, among them null, empty, very long and repeated texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from functools import partial
from zlib import crc32

import numpy as np
import pytest

from podium.llm import (
    conversation_trie, dom, near_vectors, ordinal, packing, pages, passage_dedup, piece_codec, private_data, quality_rules, radix_tree,
    similar_sets, target_sampling, top_vectors,
)

SCHEMA = "doc_id long, text string, set_id string, text_length int"


def invented_texts() -> list[str | None]:
    """Invented prose with exact and near copies, shared passages and odd rows."""
    rnd = random.Random(7)
    words = ["the", "of", "and", "to", *("".join(rnd.choices("aeioulnrst", k=rnd.randint(2, 8))) for _ in range(400)), "été", "größe"]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    texts: list[str | None] = [None, "", " \n\t", "one", "One two three", "a" * 150, "a b " * 300, prose(20_000)]
    passage = prose(40)
    for _ in range(15):
        base = prose(rnd.randint(5, 200))
        texts += [base, base, base.upper(), f"{prose(10)}\n{passage}\n{prose(10)}\n{passage}"]
        for _ in range(3):
            near = base.split(" ")
            near[rnd.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    return texts


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that share names with the operators' own must pass through.
    return spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, none, texts):
    for row in quality_rules.judge(docs.select("doc_id", "text")).collect():
        words = words_of(texts[row["doc_id"]])
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(none).count() == 0


def test_private_data(spark, none):
    # Invented addresses and numbers.
    text = "write a.b@mail.example.com, +1 (555) 555-0100 or 10.0.0.1; 4111 1111 1111 1111; 1.2.3.999 x@y; password=ab12cd34"
    row = private_data.find_private_data(spark.createDataFrame([(1, text, "", 0)], SCHEMA)).first()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    found = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in row["spans"].split(","))]
    assert found[0] == ("email", "a.b@mail.example.com") and found[-1] == ("account", "ab12cd34")
    masked = private_data.redact(spark.createDataFrame([(1, text, "own", 0), (2, None, "own", 0)], SCHEMA)).collect()
    assert masked[0]["text"].startswith("write <EMAIL>, <PHONE> or <IP>; <CARD>;") and masked[1]["text"] is None
    assert private_data.find_private_data(none).count() == 0


def test_whole_secrets_are_masked():
    # Made-up secrets: a long hex token, a signed web token, one with an empty part, and a padded key.
    finder = private_data.Finder()
    for secret in ("0123456789abcdef" * 8, "eyJhbGciOi1.eyJzdWIiOiIx.c2ln-bmF0_dXJl", "eyJhbGciOi1..c2lnbmF0", "a1+b2/c3" * 20 + "=="):
        text = f"The token: {secret}. More follows"
        assert private_data.masked(text, finder.spans(text)) == "The token: <ACCOUNT>. More follows"


def test_similar_documents(docs, none, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in range(a):
                common = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    for row in similar_sets.similar_documents(docs, 4, 85).collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])
    assert similar_sets.similar_documents(none, 4, 85).count() == 0


@pytest.mark.parametrize("array_contexts", [6000, 3])
def test_repeated_passages(docs, none, texts, monkeypatch, array_contexts):
    monkeypatch.setattr(passage_dedup, "ARRAY_CONTEXTS", array_contexts)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        kept = bytes(b for at, b in enumerate(data) if at not in removed)
        expected[i] = (len(data), len(removed), sum(at - 1 not in removed for at in removed), hashlib.sha256(kept).hexdigest())
    for row in passage_dedup.measure_repeats(docs).collect():
        assert tuple(row)[1:] == expected[row["doc_id"]]
    assert passage_dedup.drop_repeats(docs).columns == docs.columns
    assert passage_dedup.measure_repeats(none).count() == 0


def test_packing(docs, none, texts):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain = Tokenizer.from_file(vocabulary)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, packing.END_TOKEN] for i, t in enumerate(texts)}
    sequences = packing.packed_sequences(docs, vocabulary).collect()
    assert sum((Counter(s["doc_ids"]) for s in sequences), Counter()).keys() == ids.keys()
    assert max(s["n_tokens"] for s in sequences) <= packing.CAPACITY
    assert Counter(t for s in sequences for t in s["ids"]) == Counter(t for own in ids.values() for t in own)
    assert len(sequences) == -(-sum(map(len, ids.values())) // packing.CAPACITY)
    assert packing.place(packing.pieces(none, vocabulary)).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    rnd = random.Random(2)
    texts = [" ".join("".join(rnd.choices("aeioulnrst", k=6)) for _ in range(60)) for _ in range(4)]
    given = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0])]
    rows = spark.createDataFrame([(i, t, "own", 1) for i, t in given], SCHEMA).repartition(3)
    once = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3])]
    kept = lambda df: Counter((r["doc_id"], r["text"]) for r in df.collect())
    assert kept(similar_sets.first_of_each_group(rows)) == Counter(once)
    assert kept(passage_dedup.drop_repeats(rows)) == Counter([*once, (1, ""), (None, "")])

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    packed = packing.packed_sequences(rows, vocabulary).collect()
    assert sum(len(s["doc_ids"]) for s in packed) == len(given)
    assert all(s["n_tokens"] == len(s["ids"]) <= packing.CAPACITY for s in packed)


def test_top_vectors(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(300, 8)).round(1).tolist()
    vectors[5], vectors[6], vectors[7] = None, [float("nan")] * 8, vectors[8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = {i: np.floor(1024 * np.array(v)) for i, v in enumerate(vectors) if v and np.isfinite(v).all()}
    expected = set()
    for query in (i for i in usable if i % 20 == 0):
        best = sorted((-int(v @ usable[query]), i) for i, v in usable.items() if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_vectors.top_vectors(table, "vec_id % 20 = 0").collect()} == expected
    assert top_vectors.top_vectors(table.limit(0), "true").count() == 0


def test_main_text(spark):
    site = "https://example.org/{}"
    page = "<html><nav><a>Home</a></nav><div>Read more here</div><div><p>Story &amp; {0}<br>goes  on<p>End {0}</div><script>x('</p>')</script><footer>Us</footer>"
    rows = [(i, site.format(i), page.format(i)) for i in range(8)] + [(8, None, None), (9, "no address", "<p>Alone")]
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story & 3 goes on\n\nEnd 3"
    assert (found[8], found[9]) == ("", "Alone")


def test_a_stub_does_not_hide_the_template(spark):
    page = "<html><div><b>Read more here</b></div><div><p>Story {0}<p>End {0}</div>"
    rows = [(i, f"https://example.org/{i}", page.format(i)) for i in range(12)] + [(12, "https://example.org/12", "<p>Gone")]
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3\n\nEnd 3" and found[12] == "Gone"


def main_text(page):
    return list(dom.main_blocks(dom.parse(page)[1], set()))


def test_elements_around_the_main_text_are_kept():
    story = "<div class='article-header'>Headline</div><p>A story of some length"
    menu = "<div class='menu'>Home</div>"
    for page in (
        f"<body class='has-sidebar'>{menu}<article>{story}</article>",
        f"<body class='sidebar'>{menu}<article>{story}</article>",
        f"<form>{menu}<div>{story}</div></form>",
    ):
        assert main_text(page) == ["Headline", "A story of some length"]


def test_deeply_nested_elements_close_only_themselves():
    deep = "<div>" * 100 + "Deep" + "</div>" * 100
    assert main_text(f"<div>Outside</div><article><div>{deep}<p>After</p></div><p>End</p></article>") == ["Deep", "After", "End"]
    assert main_text(f"<p>Story that is longer than the comments</p><div class='comments'>{deep}Late</div>") == ["Story that is longer than the comments"]


def test_ordinal_grades_on_held_out_texts():
    rnd = random.Random(5)
    def text(grade):
        return " ".join(rnd.choices(["plain", "words", "about", "things"], k=40) + ["awful"] * grade + rnd.choices(["dull"], k=1)).encode()
    # One mild word for grade 1, a harsh one besides for grade 2.
    marks = [b"", b" mild", b" mild harsh"]
    sample = [(text(0) + marks[g], g) for g in (rnd.randrange(3) for _ in range(600))]
    model = ordinal.OrdinalModel.fit([t for t, _ in sample[:400]], [g for _, g in sample[:400]])
    assert list(model.thresholds) == sorted(model.thresholds)
    right = sum(int((model.tails(t) > 0.5).sum()) == g for t, g in sample[400:])
    assert right >= 190


def test_words_of_few_texts_count():
    # Made-up stem with a new ending and a sign each time, in 6 of 2,006 texts.
    rnd = random.Random(11)
    plain = lambda: " ".join(rnd.choices(["plain", "words", "about", "things", "here"], k=12))
    sample = [(plain(), 0) for _ in range(1800)] + [(plain() + " awful", 1) for _ in range(200)]
    sample += [(f"{plain()} grumbo{end}!", 1) for end in ("a", "en", "ist", "ung", "os", "ly")]
    model = ordinal.OrdinalModel.fit([t.encode() for t, _ in sample], [g for _, g in sample])
    assert model.tails(f"{plain()} (grumboment)".encode())[0] > 0.5 > model.tails(plain().encode())[0]


def test_piece_ids_match_the_model_and_decode(spark, none, texts):
    import sentencepiece

    model = piece_codec.default_model()
    # Made up for the test: runs of spaces, signs and letters whose merges compete, and characters without a piece.
    rnd = random.Random(3)
    odd = ["".join(rnd.choices("aabbee  in\nthe5.,-語\x00", k=80)) for _ in range(300)]
    odd += [" " * n + end for n in range(40) for end in ("", "x", "7")] + [part * 33 for part in ("a", "ee", "in ", "--")]
    given = [*texts, *odd, "▁ ▁▁a"]
    rows = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(given)], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in piece_codec.decode(piece_codec.encode(rows, model), model).collect()}
    expected = sentencepiece.SentencePieceProcessor(model_file=model).encode([t or "" for t in given])
    assert [found[i]["ids"] for i in range(len(given))] == expected
    assert [found[i]["text"] for i in range(len(given))] == [(t or "").replace("▁", " ") for t in given]
    assert piece_codec.decode(piece_codec.encode(none, model), model).count() == 0


def test_importance_resampling(spark, docs, none, texts):
    target = spark.createDataFrame([(1, "The words of the target, of the TARGET"), (2, None), (3, "été")], "doc_id long, text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    ours = [features(t) for t in texts]
    s, t = Counter(b for _, f in ours for b in f), Counter(b for r in target.collect() for b in features(r["text"])[1])
    S, T = sum(s.values()), sum(t.values())
    weights = [sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in f) for _, f in ours]
    noise = lambda i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
    scores = [w + noise(i) for i, w in enumerate(weights)]
    able = sorted((-score, i) for i, score in enumerate(scores) if ours[i][0] >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(able[: 5 * len(able) // 100], 1)}

    found = target_sampling.resample(docs, target).collect()
    expected = {(i, len(ours[i][1]), weights[i], scores[i], ranks.get(i)) for i in range(len(texts))}
    assert {(r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found} == expected and ranks
    assert target_sampling.resample(none, target).count() == 0


def trie_of(conversations):
    """Every opening with its members, children, leaves below it and saved words, by plain comparison."""
    openings = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {o: sorted(c for c, turns in conversations.items() if tuple(turns[: len(o)]) == o) for o in openings}
    rows = set()
    for o in openings:
        below = [p for p in openings if p[: len(o)] == o]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(words_of(p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in members[o] if len(conversations[c]) == len(o))
        rows.add((
            members[o][0], len(o), members[o[:-1]][0] if o else None, len(members[o]), sum(len(p) == len(o) + 1 for p in below),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("tree_bytes", [2**22, 100])
def test_conversation_trie(spark, monkeypatch, tree_bytes):
    # Made-up chat turns with few different words, so that many openings are shared.
    rnd = random.Random(9)
    conversations = {c: [(rnd.choice("ua"), "hi " * rnd.randrange(3)) for _ in range(rnd.randrange(6))] for c in range(-20, 400)}
    conversations |= {c: [("u", "same")] * 7 for c in range(1000, 1600)} | {2000: [("u", f"{i} x") for i in range(300)]}
    conversations |= {3000 + i: [("u", "same"), ("a", f"one of many {i}")] for i in range(300)}
    turns = [(c, t, role, text or None, "own") for c, made in conversations.items() for t, (role, text) in enumerate(made)]
    turns = spark.createDataFrame([*turns, (None, 1, "u", "x", "own")], "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    monkeypatch.setattr(conversation_trie, "_trees", partial(conversation_trie._trees, tree_bytes=tree_bytes))
    found = [tuple(r) for r in conversation_trie.conversation_nodes(turns.repartition(5), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == trie_of(conversations)
    assert conversation_trie.conversation_nodes(turns.limit(0)).count() == 0


def test_radix_tree_layouts():
    tree, rnd = radix_tree.RadixTree(), random.Random(2)
    keys = {bytes(rnd.choices(range(256), k=rnd.randrange(1, 5))) for _ in range(3000)} | {b"", b"long" * 50, b"long" * 49}
    for key in keys:
        tree.insert(key, key)
    found, waiting = [], [(tree.root, b"")]
    while waiting:
        node, before = waiting.pop()
        before += node.span
        found += [before] if node.value == before else []
        waiting += [(child, before) for child in (node.children.nodes if node.children else [])]
    assert sorted(found) == sorted(keys)


def test_near_vectors(spark, monkeypatch):
    rnd = np.random.default_rng(4)
    vectors = rnd.standard_normal((900, 24))
    # Groups of near copies of every closeness, a large group, and exact copies.
    vectors[300:600] = vectors[:300] + rnd.standard_normal((300, 24)) * rnd.uniform(0.05, 0.6, (300, 1))
    vectors[600:800] = vectors[600] + rnd.standard_normal((200, 24)) * 0.1
    vectors[800:860] = vectors[0]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0], [1e-200, 2e-200]]
    rows += [(1000 + i, v, "own") for i, v in enumerate(odd)]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    monkeypatch.setattr(near_vectors, "LEAF", 60)
    monkeypatch.setattr(near_vectors, "BLOCK", 70)
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(given).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    counted = np.array([found[i]["n_links"] for i in range(900)])
    assert (counted <= links).all() and counted.sum() >= 0.97 * links.sum()
    assert {found[i]["component_id"] for i in range(600, 800)} == {600} and found[830]["component_id"] == 0
    assert [found[1000 + i]["n_links"] for i in range(8)] == [0, 0, 0, 0, 0, 2, 2, 2]
    assert found[1007]["component_id"] == 1005 and len(found) == 908
    assert near_vectors.near_vectors(given.limit(0)).count() == 0


def test_clashing_columns_pass_through(spark):
    # Made-up rows: two near copies, then a document that repeats a passage.
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage, 7, "own"), (2, passage + " end", 8, "own"), (3, "start " + passage[:300], 9, "own")]
    given = spark.createDataFrame(rows, "doc_id long, text string, _row long, spans string")
    assert {(r["doc_id"], r["_row"]) for r in similar_sets.first_of_each_group(given).collect()} == {(1, 7), (3, 9)}
    left = passage_dedup.drop_repeats(given)
    assert left.columns == given.columns and {(r["_row"], r["spans"]) for r in left.collect()} == {(7, "own"), (8, "own"), (9, "own")}


def test_address_with_a_long_run_of_zeros(spark):
    text = "0" * 5000 + "1.1.1.1"
    row = private_data.find_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_ip"] == 1 and row["spans"].split(",")[0] == f"ip:0:{len(text)}"


@pytest.mark.parametrize("grades", [[], [(1, 0), (2, 0)], [(1, 1)], [(1, 0), (2, 1), (2, 1)]])
def test_grades_with_few_labels(spark, grades):
    docs = spark.createDataFrame([(1, "one text"), (2, None), (2, ""), (None, "x")], "doc_id long, text string")
    model = ordinal.fit_grades(docs, spark.createDataFrame(grades, "doc_id long, grade int"))
    assert len(ordinal.score_grades(docs, model).collect()) == 4
    assert ordinal.score_grades(docs.limit(0), model).count() == 0


def test_top_vectors_of_different_lengths(spark):
    rows = [(0, [1.0, 1.0]), (1, [1.0]), (2, [2.0, 0.0, 5.0]), (3, [])]
    found = top_vectors.top_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0")
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(1, 2, 2 * 1024**2), (2, 1, 1024**2)]


def test_joined_spans_cover_the_same_places():
    rnd = random.Random(6)
    for n in (0, 1, 5, 200):
        spans = [(rnd.randrange(4), at := rnd.randrange(-90, 900), at + rnd.randrange(1, 60)) for _ in range(n)]
        places = lambda rows: {(doc, at) for doc, start, end in rows for at in range(start, end)}
        joined = np.array(passage_dedup._joined(*np.array(spans, np.int64).reshape(-1, 3).T)).T.tolist()
        assert places(joined) == places(spans) and sum(end - start for _, start, end in joined) == len(places(spans))
        assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(joined, joined[1:]))
