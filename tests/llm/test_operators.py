"""Each operator against a plain version of itself, on small rows that the tests build.

Credentials, addresses and numbers below are made up.
"""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from cartcycle.llm import (
    components, decontamination, language_id, near_duplicates, packing, page_text, personal_data, quality, queries, secret_scan, token_files, vector_search,
)
from cartcycle.llm.tokenization import TextEncoder

WORDS = {
    "en": "the of and that with from this was are what there house river stone would could light under".split(),
    "de": "der die und nicht eine schon über mächtig straße wird keiten auf dem durch größer ein mit von".split(),
}


def prose(rng, lang="en", n=60):
    words = [rng.choice(WORDS[lang]) for _ in range(n)]
    return " ".join(w + "." * (rng.random() < 0.1) for w in words)


@pytest.fixture(scope="module")
def texts():
    """Running texts, near copies, and the odd rows that every operator must take."""
    rng = random.Random(5)
    rows = [(i, prose(rng, ("en", "de")[i % 2], 30 + 10 * i), ("en", "de")[i % 2]) for i in range(40)]
    rows += [(100 + i, rows[39][1] + " end" * i, "de") for i in range(3)]
    long = " ".join(prose(rng, n=500) for _ in range(40))
    return [*rows, (200, None, "en"), (201, "", None), (None, "no id here", "en"), (202, "12 34 !", None), (203, long, None), (1, rows[1][1], "de"), (204, " \n\t", "en"), (205, "漢字 \U0001f600 é́", None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    rows = [(*t, 7, "x", 0.5) for t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, start int, spans string, score double").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizers")
    return queries.tokenizer_json("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_tokenizers_ids(tokenizer, name):
    json = queries.tokenizer_json(name)
    plain = Tokenizer.from_str(json)
    encoder = TextEncoder(json, most_words=500)
    rng = random.Random(1)
    parts = ["a", "The", "é", " ", "\n", "'", "s", "1", "²", ".", "\t", "́", "Σ", "б", "漢", "\xa0", "  ", "<|endoftext|>", "İ", "\x1c", "<|ENDOFTEXT|>", "<|startoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert np.frombuffer(encoder(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once_without_padding(docs, texts, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, end_id=0, capacity=64, window_tokens=1000).collect()
    encode = TextEncoder(tokenizer)
    left = defaultdict(int)
    for _, text, _ in texts:
        left[encode(text) + bytes(4)] += 1
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 * n for ids, n in left.items())
    by_id = {i: encode(t) + bytes(4) for i, t, _ in texts}
    sequences = defaultdict(list)
    for p in pieces:
        assert bytes(p.ids) == by_id[p.doc_id][4 * p.start : 4 * (p.start + p.length)]
        assert p.doc_tokens == len(by_id[p.doc_id]) // 4
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 64 and end.bit_count() == 1


def test_pieces_go_to_the_cheapest_sequence_with_room():
    assert packing.assign([6, 5, 2, 3], [8, 8], width=1) == [(0, 0, 6, 0, 0), (1, 0, 5, 1, 0), (3, 0, 3, 1, 5), (2, 0, 2, 0, 6)]
    assert packing.room(75, 32) == [32, 32, 8, 2, 1]


def test_ids_survive_the_byte_code():
    rng = np.random.default_rng(2)
    for n in (1, 3, 4, 1000, 70_000):
        ids = (rng.zipf(1.3, n) % 100_000).astype("<u4")
        parts = token_files.encode_ids(ids)
        assert (token_files.decode_ids(*parts, n) == ids).all()
    assert len(parts[2]) < 2 * n


def test_token_files_give_back_all_documents_in_order(spark, docs, texts, tokenizer, scratch):
    token_files.write_token_files(docs, tokenizer, 0, f"{scratch}/ids", block_tokens=300)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    encode, start = TextEncoder(tokenizer), 0
    assert [r.doc_id for r in found] == sorted((t[0] for t in texts), key=lambda i: -1 if i is None else i)
    for r in found:
        assert r.start == start and bytes(r.ids) in [encode(t) + bytes(4) for i, t, _ in texts if i == r.doc_id]
        start += r.n_tokens


def test_groups_are_those_of_all_pairs(docs, texts):
    found = near_duplicates.near_duplicates(docs).collect()
    prints = {t: near_duplicates.fingerprint(t) for _, t, _ in texts}
    rows = [(i, prints[t]) for i, t, _ in texts]
    groups = [{k} for k in range(len(rows))]
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[b] |= groups[a]
                for k in groups[a]:
                    groups[k] = groups[b]
    expected = sorted((str(i), p, min((rows[k][0] for k in groups[n] if rows[k][0] is not None), default=None) ) for n, (i, p) in enumerate(rows))
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.count() == len({id(g) for g in groups}) and kept.columns == docs.columns


@pytest.mark.parametrize("large", [1, 8192])
def test_close_fingerprints_are_linked_however_they_differ(spark, large):
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(60)]
    near = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for x in base for _ in range(12)]
    values = sorted({*base, *near})
    signed = [(v - (v >> 63 << 64),) for v in values]
    links = near_duplicates.near_links(spark.createDataFrame(signed, "fingerprint long"), large=large)
    roots = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    label = {s: s for (s,) in signed}
    changed = True
    while changed:
        changed = False
        for (a,), x in zip(signed, values):
            best = min(label[b] for (b,), y in zip(signed, values) if (x ^ y).bit_count() <= 4)
            changed |= best < label[a]
            label[a] = best
    assert {k: v for k, v in label.items() if k != v} == roots


def test_one_index_entry_may_fill_a_whole_task(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        links = near_duplicates.near_links(spark.createDataFrame([(5,), (7,)], "fingerprint long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(sorted(r)) for r in links} == {(5, 7)}


def test_languages_are_told_apart_on_texts_kept_out(docs, texts):
    found = language_id.identify_languages(docs, usable=F.col("doc_id") < 20).collect()
    assert len(found) == len(texts)
    for r in found:
        if not any(c.isalpha() for c in r.text or ""):
            assert (r.lang_pred, r.score) == ("und", 0.0)
        elif r.doc_id and 20 <= r.doc_id < 40:
            assert r.lang_pred == r.lang and 0.5 < r.score <= 1
    nothing = language_id.identify_languages(docs, usable=F.lit(False))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_questions_are_found_also_with_other_values(spark, docs):
    question = "A train leaves with 12 carriages and 340 people, then 12 of the carriages stay behind near the old river bridge"
    changed = question.replace("12", "15").replace("340", "99")
    broken = question.replace("12", "15", 1)  # one value became two: not the same question
    rows = [(1, f"so it goes. {question}. and on"), (2, f"so, {changed.upper()}!"), (3, broken), (4, question[:40]), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(7, question), (7, question), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    more = spark.createDataFrame(rows, "doc_id long, text string")
    for at_once in (1, 100):
        found = decontamination.mark_benchmark_items(more, benchmark, items_at_once=at_once).select("doc_id", F.inline("benchmark_items")).collect()
        assert sorted((r.doc_id, r.item_id, r.same_values) for r in found) == [(1, 7, True), (2, 7, False)]
    assert decontamination.mark_benchmark_items(docs, benchmark).where("size(benchmark_items) > 0").count() == 0


def test_questions_are_found_after_a_passage_alike(spark):
    question = "Yesterday at noon a farmer named Jonas sold 14 baskets of red plums at the market, and Jonas kept 3 baskets for the winter"
    earlier = "Long ago at noon a farmer named Peter sold 14 baskets of green pears elsewhere. "
    rows = [(1, earlier + "And so it went on. " * 30 + question), (2, earlier * 3 + question), (3, earlier * 3)]
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = decontamination.mark_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r[0], r[1].coverage, r[1].same_values) for r in found.select("doc_id", F.explode("benchmark_items")).collect()) == [(1, 1.0, True), (2, 1.0, True)]


def test_questions_are_found_whatever_the_case_and_names(spark):
    close = "When Anna met Boris and Clara near Dover, Anna gave Boris the old map and Clara told Boris about Dover"
    short = "Tom has 5 apples. Tom eats 2. How many apples are left for Tom now?"
    rows = [(1, close.lower()), (2, close.upper()), (3, short.replace("Tom", "Mia")), (4, short.replace("Tom", "Mia", 1).replace("Tom", "Ben", 1))]
    benchmark = spark.createDataFrame([(7, close), (8, short)], "item_id long, text string")
    found = decontamination.mark_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(found.select("doc_id", F.inline("benchmark_items")).select("doc_id", "item_id", "same_values").collect()) == [(1, 7, True), (2, 7, True), (3, 8, False)]


def test_importance_weights_match_plain_counts(spark):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice(WORDS["en"] + ["12", "Stone", "junk", "--", "end."]) for _ in range(rng.choice([0, 3, 40, 900]))) for i in range(60)}
    wanted = {i for i, text in texts.items() if i % 3 and "junk" not in text[:80]}

    def grams(text):
        words = re.findall(r"[a-z]+|[0-9]+|[^a-z0-9 ]+", text.lower())
        return {*words, *(pair for pair in zip(words, words[1:]) if all(w.isalnum() for w in pair))}

    own = {i: grams(text) for i, text in texts.items()}
    used, liked = Counter(g for found in own.values() for g in found), Counter(g for i in wanted for g in own[i])
    share = liked.total() / used.total()
    expected = {}
    for i, found in own.items():
        total = sum(math.log((liked[g] - (i in wanted) + 1) / (share * (used[g] - 1) + 1)) for g in found)
        expected[i] = total * min(1, 200 / max(len(found), 1))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    target = spark.createDataFrame([(i, True) for i in wanted], "doc_id long, wanted boolean")
    weights = {r.doc_id: r.log_weight for r in quality.resample(docs, target, 1.0, buckets=1 << 23).collect()}
    assert weights == pytest.approx(expected)
    assert min(weights.values()) < 0 < max(weights.values()) and any(len(found) > 200 for found in own.values())


def test_resampling_prefers_the_target(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng) + (" vile awful" if i % 4 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(0, 800, 2)] + [(None, True), (2, True)], "doc_id long, wanted boolean")
    drawn = quality.resample(docs, labels, 0.7).collect()
    assert len(drawn) == round(801 * 0.7)
    assert sum(r.doc_id is not None and r.doc_id % 4 == 0 for r in drawn) < 40
    assert sorted(drawn, key=str) == sorted(quality.resample(docs, labels, 0.7).collect(), key=str)
    assert quality.resample(docs, labels.limit(0), 1.0).count() == 801


def test_the_kth_largest_is_exact(spark):
    rng = random.Random(4)
    values = [rng.randint(-(2**40), 2**40) for _ in range(300)] + [5] * 50
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 150, 170, 350):
        assert quality.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_terms_far_from_the_value_are_masked_too(spark):
    rows = [(i, "common words stand around everywhere") for i in range(300)]
    rows += [(1000 + i, f"Glockenspiel {'common words stand around ' * 40} glockenspiel, write to anna@mail.example") for i in range(5)]
    found = {r.doc_id: r for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[300:]:
        assert found[i].sanitised == re.sub("(?i)glockenspiel", "", text).replace("write", "").replace("anna@mail.example", "[email]")
        assert [text[s.start : s.end] for s in found[i].spans] == ["Glockenspiel", "glockenspiel", "write", "anna@mail.example"]


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]


def test_personal_data_is_what_the_plain_patterns_find(spark):
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "..", "-", " ", "  ", "+", "1", "25", "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "300", "(", ")", "é", "_", "+1 (555) 010-9999", "x@y.zz", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 14)))) for i in range(3000)]
    rows += [(9000, "1 " * 20_000), (9001, "7" * 50_000), (9002, "a@" + "b." * 20_000 + "c"), (9003, "10.0.0.1 " * 1500), (9004, None), (9005, "")]
    found = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    for r in found:
        expected = sorted((m.start(), k, m.end(), kind) for k, (kind, p, ok) in enumerate(PLAIN) for m in re.finditer(p, texts[r.doc_id] or "") if ok(m[0]))
        assert [(s.start, s.rank, s.end, s.kind) for s in r.spans if s.kind != "term"] == expected, texts[r.doc_id][:200]
    assert len(found) == len(rows)


def test_terms_that_give_a_value_away_are_masked(spark):
    rows = [(i, "common words stand around everywhere") for i in range(300)]
    rows += [(1000 + i, f"common words say glockenspiel before anna{0}@mail.example everywhere") for i in range(5)]
    found = {r.doc_id: r for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "glockenspiel" not in found[1000].sanitised and "[email]" in found[1000].sanitised and "common words" in found[1000].sanitised
    assert not found[1].spans and found[1].sanitised == rows[1][1]


def test_secret_formats_and_learnt_ones(spark):
    rng = random.Random(6)
    key = lambda n, of="0123456789abcdef": "".join(rng.choices(of, k=n))  # made-up keys
    rows = [(i, f"{prose(rng, n=20)} " + rng.choice([f'token = "{key(40)}"', f"password={key(18)}", "AKIA" + key(16, "ABCDEFGHIJ234567"), key(26), key(30) + " then", "internationalisation of characteristically"])) for i in range(400)]
    rows += [(900, None), (901, "API-KEY: x secret:abc API_KEY : 'abcdef'"), (902, f"then {key(21)} alone"), (None, "k" * 100_000), (903, "")]
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert [(s.start, s.rank, s.end, s.kind) for s in found[i] if s.kind != "model"] == secret_scan.formats(text or "")
    assert [s.kind for s in found[901]] == ["assign"]
    assert sum(s.kind == "model" for spans in found.values() for s in spans) < 10
    redacted = {r.doc_id: r.text for r in secret_scan.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert redacted[901] == "API-KEY: x secret:abc [SECRET]'" and redacted[900] is None

    net = secret_scan.train(*secret_scan.labelled_findings(spark.createDataFrame(rows, "doc_id long, text string")))
    view = lambda before, value: secret_scan.views(f"{before}{value} then", len(before), len(before) + len(value))[0]
    score = lambda made: net.probability(np.frombuffer(b"".join(made), np.uint8).reshape(len(made), -1))
    fresh = score([view('the house token = "', key(40)) for _ in range(100)])
    plain = score([view("the house of ", rng.choice(["straightforwardness", "incomprehensibility", "counterrevolutionary"])) for _ in range(100)])
    assert (fresh > net.threshold).mean() > 0.9 and not (plain > net.threshold).any()


def test_every_finding_is_learnt_from_or_kept_apart(spark, monkeypatch):
    rows = [(f"sent with password={i:07d}{0:025d} today",) for i in range(7_000)]  # made-up keys
    rows += [(f"characteristically {i}",) for i in range(20)] + rows[:50]
    examples, apart = secret_scan.labelled_findings(spark.createDataFrame(rows, "text string"))
    sizes = dict(examples.groupBy("secret").count().collect())
    assert examples.union(apart).groupBy("secret").count().orderBy("secret").collect() == [(False, 20), (True, 7_000)]
    monkeypatch.setattr(secret_scan, "GROUP", 1_000)
    groups = secret_scan.dealt(examples, sizes, least=100).toPandas()
    assert groups["group"].nunique() == 5 and groups.groupby("group")["secret"].nunique().eq(2).all()
    assert len(groups[groups["secret"]]) == sizes[True] and groups["view"].map(bytes).nunique() == sum(sizes.values())


def test_keys_in_other_formats_are_found_however_rare_secrets_are(spark):
    rng = random.Random(16)
    # Made-up keys.
    key = lambda n, of="abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789": "".join(rng.choices(of, k=n))
    long = "internationalisation characteristically straightforwardness incomprehensibility counterrevolutionary covid-19-vaccination".split()
    plain = [prose(rng, n=8) for _ in range(500)]
    rows = [(i, f"{rng.choice(plain)} {rng.choice(long)} {i}") for i in range(60_000)]
    rows += [(100_000 + i, f'{prose(rng, n=9)} api_key = "{key(32)}" {prose(rng, n=3)}') for i in range(20)]
    rows += [(200_000 + i, f"{prose(rng, n=9)} {('Authorization: Bearer ', 'use sk_live_')[i % 2]}{key(32)} {prose(rng, n=3)}") for i in range(40)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("exists(spans, s -> s.kind = 'model')").collect()
    assert sum(r.doc_id >= 200_000 for r in found) >= 36 and sum(r.doc_id < 100_000 for r in found) < 60


def test_nearest_vectors_match_a_full_comparison(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((1500, 24)).astype(np.float32)
    x[100:130] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [math.nan] * 24), (5003, [None] * 24), (5004, []), (5005, [1.0, 2.0]), (None, x[3].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>").repartition(4)
    index = vector_search.build_index(vectors)
    found = defaultdict(list)
    for r in vector_search.search(index, vectors.where("vec_id % 50 = 0"), k=5, queries_at_once=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        cosine = (unit * unit[q]).sum(axis=1)
        cosine[q] = -2
        best = np.lexsort((np.arange(1500), -cosine.round(12)))[:5]
        hits += len({*best} & {i for i, _ in found[q]})
        assert np.allclose([s for _, s in found[q]], cosine[[i for i, _ in found[q]]], atol=1e-12)
    assert hits >= 0.99 * 30 * 5 and len(found) == 30
    assert [i for i, _ in found[0]] == [100, 101, 102, 103, 104]


def test_main_text_without_what_surrounds_it(spark):
    def page(i, words, extra=""):
        return (
            f"<html><head><title>t{i}</title><script>var a='</p>{i}'</script></head><body><div class='top-menu'><a href='/'>Home {i}</a></div>"
            f"<div class=body><h1>Title {i}</h1><p>{words} &amp;\n more<p>Second <b>bo</b>ld<br>line{i}</p>{extra}<p>Share this page</p></div>"
            f"<div id='comments'><p>I disagree {i} {words}</p></div><footer>&copy; {i}</footer></body></html>"
        )

    rng = random.Random(2)
    words = [prose(rng, n=20) for _ in range(8)]
    rows = [(i, f"https://a.example/{i}", page(i, w)) for i, w in enumerate(words)]
    rows += [(20, None, "<p>alone"), (21, "https://b.example", None), (22, "https://b.example", ""), (23, "x", "no <i>mark</i>up < 3"), (None, "https://a.example/9", page(9, words[0]))]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, w in enumerate(words):
        assert found[i] == f"Title {i} {w} & more Second bold line{i}"
    assert (found[20], found[21], found[22], found[23]) == ("alone", "", "", "no markup < 3")


def test_all_parts_of_an_article_are_kept(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for i in range(6):
        intro, details, cell = (prose(rng, n=n) for n in (12, 30, 80))
        rows.append((i, "https://a.example/", f"<body class='has-sidebar nav-open'><p>Our site</p><article><section class=intro><p>{intro}</section><section class=details><p>{details}</section></article></body>"))
        rows.append((10 + i, "https://b.example/", f"<html class=no-banner><body class='right-sidebar'><div class='with-menu'><p>{intro}</p><table><tr><td>{cell}</td></tr></table><p>{details}</p></div><div class=right-sidebar>Other {i}</div>"))
        expected |= {i: f"{intro} {details}", 10 + i: f"{intro} {cell} {details}"}
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == expected


def test_questions_in_other_languages_and_short_ones_are_found(spark):
    # Made-up questions and texts.
    asked = [(1, "Élodie a cinq pommes et donne deux pommes à son frère ; combien de pommes reste-t-il à Élodie ce soir ?"), (2, "name three rivers"), (3, "why")]
    changed = "Hier encore : Amélie a neuf pommes et donne trois pommes à son frère ; combien de pommes reste-t-il à Amélie ce soir ?"
    mixed = "Hier encore : Amélie a neuf pommes et donne trois pommes à son frère ; combien de pommes reste-t-il à Zoé ce soir ?"
    rows = [(1, changed), (2, "Please name three rivers of Spain."), (3, "Please name four rivers."), (4, "Why?"), (5, "Tell me why."), (6, mixed)]
    found = decontamination.mark_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string"))
    hits = {(r.doc_id, r.item_id, r.same_values) for r in found.select("doc_id", F.inline("benchmark_items")).collect()}
    assert {(1, 1, False), (2, 2, True), (4, 3, True)} == {h for h in hits if h[0] != 6}


def test_every_language_is_learnt(spark):
    # Made-up languages, each with letters of its own.
    rows = [(k, " ".join([chr(0x4E00 + k % 201 * 50) * 3, chr(0x4E01 + k % 201 * 50) * 2] * 5), f"l{k % 201}") for k in range(402)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    _, languages = language_id.training_rows(docs, F.lit(True))
    assert len(set(languages)) == 201
    assert len(language_id.training_rows(docs, F.lit(True), most_texts=201)[1]) < 402


def test_an_article_keeps_what_only_looks_like_a_surrounding(spark):
    rng = random.Random(12)
    own, again = [prose(rng, n=50) for _ in range(6)], prose(rng, n=60)
    rows = [(k, "https://c.example/", f"<p>Our shop</p><div id=a{k % 2}><p>{t}</p><p>Seen {k} times</p></div>") for k, t in enumerate(own)]
    rows += [(10 + k, "https://c.example/", f"<p>Our shop</p><div id=same><p>{again}</p><p>A second part</p><p>Seen {k} times</p></div>") for k in range(3)]
    rows += [
        (20, "https://d.example/", f"<body><form action=/><input name=q><nav>Menu</nav><p>{again}</p><button>Go</button></form><form><p>Your name</p></form></body>"),
        (21, None, f"<article><section id=notice-period><p>{again}</p></section><section class=social-history>two</section><div class='cookie-notice'>We use cookies</div></article>"),
        (22, None, f"<article><header class=post-header>Title</header>{again}<div class=post-comments>First!</div><div class='article-comments'>Second!</div><div class=comment-list>Third!</div></article>"),
    ]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {k: f"{t} Seen {k} times" for k, t in enumerate(own)} | {10 + k: f"{again} A second part Seen {k} times" for k in range(3)}
    assert found == expected | {20: again, 21: f"{again} two", 22: f"Title {again}"}


def test_empty_tables_give_empty_results(spark, docs, tokenizer, scratch):
    none = docs.limit(0)
    token_files.write_token_files(none, tokenizer, 0, f"{scratch}/none")
    results = [
        packing.pack_documents(none, tokenizer, 0), token_files.read_token_files(spark, f"{scratch}/none"), near_duplicates.near_duplicates(none),
        near_duplicates.one_of_each(none), language_id.identify_languages(none, F.lit(True)), personal_data.sanitise(none), secret_scan.scan_secrets(none),
        quality.resample(none, none.select("doc_id", F.lit(True).alias("wanted")), 0.5), decontamination.mark_benchmark_items(none, spark.createDataFrame([], "item_id long, text string")),
        page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    vectors = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert vector_search.search(vector_search.build_index(vectors), vectors).count() == 0
