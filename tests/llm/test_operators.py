"""Each operator against a brute-force version, a round trip or a known answer, odd rows included.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest

from ledgerline.llm import decontaminate, jaccard_join, mixing, neighbours, quality, toxicity, warc
from ledgerline.llm.pii import Permutation, Pseudonymizer, luhn_digit, pseudonymize
from ledgerline.llm.token_count import TokenCounter, count_tokens
from ledgerline.llm.url_filter import judge_urls

DOCS = "doc_id bigint, text string, source string, size int"


def filler(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(words)]


def test_urls_follow_the_longest_rule(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"), (None, "/", "block")],
        "host string, path string, verdict string")
    urls = ["http://B.A.org/xy?q", "http://a.org", "http://ba.org/x#f", None, "a.org/x", "http://a.org/x", "http://a.org/x"]
    pages = spark.createDataFrame([(i if i < 6 else 5, u, "z") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = sorted(tuple(r) for r in judge_urls(pages, rules).collect())
    assert got == [(0, "b.a.org", "/xy", "a.org/x", "block"), (1, "a.org", "", None, "allow"), (2, "ba.org", "/x", "org/", "allow"),
                   (3, "", "", None, "allow"), (4, "", "", None, "allow"),
                   (5, "a.org", "/x", "a.org/x", "block"), (5, "a.org", "/x", "a.org/x", "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_neighbours_are_exact_in_a_small_table(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(60)]
    rows[7] = (7, rows[6][1])  # a tie
    odd = [(100, None), (101, []), (102, [0.0] * 8), (103, [float("nan")] * 8), (104, [1.0, None] * 4), (None, rows[0][1]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.filter("vec_id < 5"), k=6).collect()
    x = np.array([v for _, v in rows])
    for q in range(5):
        scores = x @ x[q]
        best = sorted((i for i in range(60) if i != q), key=lambda i: (-round(scores[i], 12), i))[:6]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_an_id_with_many_rows_costs_no_neighbour(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(200)]
    near = (np.array(rows[0][1]) * 3).tolist()
    table = spark.createDataFrame(rows + [(999, near)] * 300, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.filter("vec_id = 0"), k=20).collect()
    scores = {i: float(np.dot(v, rows[0][1])) for i, v in [*rows[1:], (999, near)]}
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == sorted(scores, key=lambda i: -scores[i])[:20]


def test_forest_finds_nine_tenths_of_random_neighbours():
    x = np.random.default_rng(2).standard_normal((4000, 48))
    forest, found = neighbours.PrefixForest(x), []
    for q, near in forest.candidates(x[:50], int(neighbours.CANDIDATE_SHARE * len(x))):
        found.append(np.isin(np.argsort(-(x @ x[q]))[:20], near).mean())
    assert np.mean(found) >= 0.9


def test_toxicity_and_quality_on_documents_held_out(spark):
    docs, labels = [], []
    for i in range(240):
        words = filler(i, 60)
        if i % 3 == 0:
            words[i % 50] = "vileword"
        if i % 4 == 0:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), None, 0))
        labels.append((i, int(i % 4 != 0), int(i % 3 == 0)))
    docs += [(900, None, "a", 1), (901, "", "a", 1)]
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    known = labels.filter("doc_id < 160")
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known)).collect()}
    good = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, known)).collect()}
    assert len(toxic) == len(good) == 242
    assert all((toxic[i] >= 0.3) == (i % 3 == 0) for i in range(160, 240)) and toxic[900] == toxic[901] < 0.3
    assert all((good[i] >= 0.3) == (i % 4 != 0) for i in range(160, 240)) and 0 <= good[900] <= 1
    nothing = labels.limit(0)
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, nothing)).count() == 242
    assert {r.score for r in quality.score_quality(docs, quality.train_quality(docs, nothing)).collect()} == {0.5}


def test_words_of_one_toxic_text_do_not_reject_clean_ones(spark):
    rows = [(i, " ".join(filler(i, 20 + i % 7 * 100) + [["vileword", "fineword"][i % 3 > 0]]), None, 0) for i in range(300)]
    odd = " ".join(w for pair in zip(filler(500, 40), ["oddword"] * 40) for w in pair)
    rows += [(i, odd, None, 0) for i in range(300, 306)]  # one text and its copies
    rows += [(400, " ".join(filler(600, 900) + ["oddword"]), None, 0), (401, " ".join(filler(601, 900) + ["vileword"]), None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0 or i >= 300)) for i in range(306)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert scores[400] < 0.3 <= scores[401]


def test_every_labelled_document_teaches_toxic_words(spark):
    common, rng = filler(0, 200), random.Random(5)
    rows = [(i, " ".join(rng.sample(common, 40) + [f"{'vile' if i % 3 == 0 else 'fine'}{i // 3 % 10}"]), None, 0) for i in range(360)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, labels, sample_rows=40)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(300, 360))


def test_toxic_words_too_many_to_send_are_joined_with_the_same_result(spark):
    rows = [(i, " ".join(filler(i, 1 + i % 50) + ["vileword"] * (i % 3 == 0)), None, i % 7) for i in range(200)]
    rows += [(900, None, "a", 1), (900, "", "a", 1), (None, "vileword", None, 1), rows[3], (901, rows[3][1], "b", 1)]
    schema = "doc_id bigint, text string, source string, fold int"  # a name that the operator uses itself
    docs, labels = spark.createDataFrame(rows, schema), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id bigint, toxic int")
    sent, joined = (toxicity.train_toxicity(docs, labels, broadcast_words=most) for most in (1000, 0))
    assert sent.evidence.keys is not None and joined.evidence.keys is None
    scores = [sorted((r.doc_id or -1, round(r.score, 6)) for r in toxicity.score_toxicity(docs, m).collect()) for m in (sent, joined)]
    assert scores[0] == scores[1] and len(scores[0]) == len(rows)
    kept = [sorted(map(str, toxicity.drop_toxic(docs, m, 0.5).collect())) for m in (sent, joined)]
    assert kept[0] == kept[1] and {r.doc_id for r in toxicity.drop_toxic(docs, sent, 0.5).collect()} == {
        i for i, text, *_ in rows if "vileword" not in (text or "")}


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    permute = Permutation(b"key")
    assert sorted(permute(i, 97, "x") for i in range(97)) == list(range(97))
    text = ("Call +1 (988) 555-2485 or a.b42@mail8.example.com, card 4041894974608795, 70.123.182.155, born 1980-02-29, "
            "password=e3b3ed3cc8548923d6; version 3. under CC BY-NC 4.0.")
    new, found = Pseudonymizer(b"key")(text)
    assert [k for k, _, _ in found] == ["phone", "email", "card", "ip", "date", "secret"]
    assert not any(text[a:b] in new for _, a, b in found) and new.endswith("version 3. under CC BY-NC 4.0.")
    card = next(w for w in new.replace(",", "").split() if len(w) == 16 and w.isdigit())
    assert luhn_digit(card[:-1]) == card[-1]
    assert Pseudonymizer(b"key")(new, back=True)[0] == text
    docs = spark.createDataFrame([(1, text, "a", 0), (2, None, None, 0), (3, "", "a", 0), (4, text, "b", 0)], DOCS)
    rows = {r.doc_id: r for r in pseudonymize(docs, b"key", found_col="size").collect()}
    assert rows[1].text == rows[4].text == new and rows[2].text is None and rows[3].text == "" and len(rows[1]["size"]) == 6


@pytest.mark.parametrize("before, value, after", [
    ("born ", "12/31/1980", " in"), ("born ", "31/12/1980", "."), ("call ", "988 555 2485", " now"), ("at ", "2001:db8::1", "."),
    ("pay ", "GB82 WEST 1234 5698 7654 32", " AND MORE"), ("pay ", "GB82WEST12345698765432", ""), ("to ", "émile.b@example.com", ", "),
])
def test_common_formats_are_replaced(before, value, after):
    new, found = Pseudonymizer(b"key")(before + value + after)
    assert [(a, b) for _, a, b in found] == [(len(before), len(before + value))]
    assert new.startswith(before) and new.endswith(after) and value not in new and not new[len(before):].startswith("é")
    assert Pseudonymizer(b"key")(new, back=True)[0] == before + value + after


def test_a_phone_number_has_one_pseudonym_in_every_format():
    forms = ["+19885552485", "+1 988 555 2485", "(988) 555-2485", "988-555-2485", "988 555 2485"]
    digits = {"".join(c for c in Pseudonymizer(b"key")(f)[0] if c.isdigit())[-10:] for f in forms}
    assert len(digits) == 1 and digits != {"9885552485"}


def test_words_and_times_are_no_personal_data():
    text = "std::vector a::b at 12:30:45, pages 100 200 3000, 13/13/2020, DE12 IS NO ACCOUNT NUMB ER"
    assert Pseudonymizer(b"key")(text) == (text, [])


def test_long_lists_of_addresses_take_time_in_line_with_their_length():
    rng = random.Random(1)
    text = "\n".join(".".join(str(rng.randint(1, 255)) for _ in range(4)) for _ in range(40_000))
    began = time.process_time()
    new, found = Pseudonymizer(b"key")(text)
    assert len(found) == 40_000 and new.count("\n") == 39_999
    assert time.process_time() - began < 60  # comparing every pair of finds would take many minutes


@pytest.mark.parametrize("text", [
    "4111 1111 1111 1111 12/27", "4111111111111111 123", "2 4111 1111 1111 1111", "4111-1111-1111-1111 12 27 123"])
def test_cards_are_found_among_other_digits(text):
    card = "4111-1111-1111-1111" if "-" in text else "4111111111111111" if "4111111" in text else "4111 1111 1111 1111"
    new, found = Pseudonymizer(b"key")(text)
    start = text.index(card)
    assert found == [("card", start, start + len(card))] and card not in new
    assert new[:start] == text[:start] and new[start + len(card):] == text[start + len(card):]
    assert Pseudonymizer(b"key")(new, back=True)[0] == text


@pytest.mark.parametrize("before,secret,after", [
    ("password: ", "hunter2", " is made up"), ("password=", "Tr0ub4dor&3xyz", ""), ("token=", "eyJh.eyJzdWIi.c2ln-_9", "\n"),
    ('secret = "', "two words; é1", '", next'), ("api_key='", "a1B2" * 65, "'"), ("token: ", "Zz9" * 20_000, " end")])
def test_secrets_are_replaced_to_their_end(before, secret, after):
    text = before + secret + after  # invented for this test
    new, found = Pseudonymizer(b"key")(text)
    assert found == [("secret", found[0][1], len(before + secret))] and len(new) == len(text)
    inside = new[len(before):len(before + secret)]
    assert new.startswith(before) and new.endswith(after) and secret[-4:] != inside[-4:] and secret[:4] != inside[:4]
    assert Pseudonymizer(b"key")(new, back=True)[0] == text


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_jaccard_groups_match_all_pairs(spark, width, percent):
    rng, texts = random.Random(3), []
    for base in range(12):
        words = filler(base, rng.choice([3, 12, 40, 120]))
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy + filler(99, 30) * (base % 2)))  # half of them share a long passage
    rows = list(enumerate(texts)) + [(200, None), (201, " \n"), (202, texts[0].upper()), (0, texts[0])]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in rows], DOCS)
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = jaccard_join.link_texts(docs, width=width, percent=percent).collect()
    assert len(got) == len(rows)
    assert all((r.component_id, r.n_shingles) == (group[r.doc_id], len(sets[r.doc_id])) for r in got)
    kept = jaccard_join.keep_one_of_each(docs, width=width, percent=percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = ["", " ", "  a  b ", "x<|endoftext|>y z", "a" * 900, "it's\t\tq \n\n w", "é\x85 a\xa0 b"]
    texts += ["".join(rng.choices("ab c\n '.1é", k=rng.randint(1, 800))) for _ in range(300)]
    whole, pieces = TokenCounter(path), TokenCounter(path, chunk_chars=100, overlap_chars=10)
    for t in texts:
        assert whole(t) == pieces(t) == (whole.encode([t])[0] if t else 0)
    docs = spark.createDataFrame([(1, "é a", None, 0), (None, None, None, 0)], DOCS)
    assert sorted((r.n_bytes, r.over_limit) for r in count_tokens(docs, path).collect()) == [(0, False), (4, False)]


def test_mix_meets_every_target(spark):
    sizes = {"a": [40, 900, 3], "b": [700] * 9, None: [5, 0, 20]}
    rows = [(i, " ".join(["w"] * n) if n else None, s, 0) for i, (s, n) in enumerate((s, n) for s in sizes for n in sizes[s])]
    docs = spark.createDataFrame(rows, DOCS)
    weights = mixing.cycled_weights(docs, [1, 2, 3])
    taken = mixing.words_taken(mixing.mix_sources(docs, weights, block_words=50)).collect()
    total = sum(map(sum, sizes.values()))
    targets = {None: 75.0, "a": (total - 75) / 3, "b": (total - 75) * 2 / 3}
    assert len(taken) == len(rows) and all(r.taken <= 3 * r["size"] for r in taken)
    for source, target in targets.items():
        own = [r for r in taken if r.source == source]
        assert abs(own[0].target - target) < 1e-6 and abs(sum(r.taken for r in own) - target) <= 1
    assert mixing.words_taken(mixing.mix_sources(docs.limit(0), weights)).count() == 0


def test_mixed_rows_hold_the_words_that_the_mix_takes(spark):
    sizes = {"a": [40, 130, 3], "b": [700] * 3, None: [5, 0, 20]}
    rows = [(i, "  " + " \n".join(f"w{i}.{k}" for k in range(n)) + " " if n else None, s, 0)
            for i, (s, n) in enumerate((s, n) for s in sizes for n in sizes[s])]
    docs = spark.createDataFrame(rows + rows[:1], DOCS).selectExpr("*", "doc_id AS pieces", "doc_id AS text_key", "doc_id AS `a.b`")
    got = mixing.take_mix(docs, mixing.cycled_weights(docs, [1, 2, 3]), block_words=50).collect()
    assert all(r.doc_id == r.pieces == r.text_key == r["a.b"] for r in got)
    texts = {i: t for i, t, _, _ in rows}
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert abs(sum(len(r.text.split()) for r in own) - own[0].target) <= 1
    for r in got:
        assert r.text.split() == texts[r.doc_id].split()[r.first_word:r.first_word + r.words] and r.place is not None
    for i in {r.doc_id for r in got}:
        own = [r for r in got if r.doc_id == i]
        assert sum(r.words for r in own) == own[0].taken
    small = sorted((r for r in got if r.doc_id == 0), key=lambda r: (r.place, r.first_word))
    assert "".join(r.text for r in small) == texts[0] * 3  # a small source is repeated


def test_archive_gives_back_every_page(spark):
    long = "<p>é" * 50
    rows = [(3, "http://b.org/x y", long), (1, "http://a.b.org/", long), (2, None, "short"), (4, "http://b.org/", "short"), (5, "x", None)]
    pages = spark.createDataFrame(rows * 1, "page_id bigint, url string, html string")
    archive = warc.write_archive(pages, block_lines=2, partition_captures=2)
    got = {r.page_id: r for r in warc.read_captures(archive, warc.find_captures(archive, pages)).collect()}
    assert len(got) == 5 and (got[3].record_type, got[3].refers_to, got[3].payload) == ("revisit", 1, None)
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert i == 3 or bytes(got[i].payload) == data


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 60])
def test_benchmark_passages_are_found_whole(spark, broadcast_bytes):
    item = filler(7, 14)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "two words"), (3, None), (4, " ! ")], "item_id bigint, text string")
    texts = [" ".join(["x", *item[:12], "y"]).upper(), " ".join(item[:9]), "so Two-WORDS here", None, "", "clean"]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], DOCS)
    found = decontaminate.find_benchmark(docs, benchmark, broadcast_bytes=broadcast_bytes).collect()
    got = {r.doc_id: ([tuple(s) for s in r.spans], r["items"], r.n_words) for r in found}
    assert got == {0: ([(1, 13)], [1], 14), 1: ([], [], 9), 2: ([(1, 3)], [2], 4), 3: ([], [], 0), 4: ([], [], 0), 5: ([], [], 1)}
    assert decontaminate.cut_spans("so Two-WORDS here", [(1, 3)]) == "so  here"
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [1, 3, 4, 5]
