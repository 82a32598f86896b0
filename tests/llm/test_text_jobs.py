"""Text jobs against plain restatements of their results, on small rows made up for these tests."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import contamination, host_quality, language, line_frequency, main_text, mixing, near_copies, token_files, tool_calls, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, verdict int, ids string"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names clash with those that jobs add."""
    rows = [(k, t, "en", sources[k] if sources else "a", 0, "x", 1, "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]


@pytest.fixture(scope="module")
def texts(words):
    rng = random.Random(6)
    found = [None, "", " \n\t ", "One", "one", "two words", "é ß"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 40, 300]))
        found.append(" ".join(base))
        for edits in (0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            found.append(" ".join(copy).upper() if edits == 0 else " ".join(copy))
    return found


def test_near_copies_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    first = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
                    first[a] = first[b] = min(first[a], first[b])
    got = {r[0]: r[1:] for r in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert got == {k: (len(sets[k]), first[k]) for k in range(len(texts))}
    kept = {r[0] for r in near_copies.keep_first_copies(documents(spark, texts)).select("doc_id").collect()}
    assert kept == set(first)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    assert dict(near_copies.components(links).collect()) == {**{k: 0 for k in range(1, 61)}, 101: 100}


def test_benchmark_spans_match_direct_search(spark, words):
    rng = random.Random(7)
    items = [" ".join(rng.choices(words, k=n)) for n in (30, 12, 10, 4, 1)] + [None, "", "..."]
    docs = [None, "", items[2].upper() + "!", "x " + items[0][:90] + " y", items[3].replace(" ", ", "), " ".join(rng.choices(words, k=2000))]
    docs.append(" ".join([docs[5], items[1], items[4], items[1]]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = []
    for text in docs:
        w, hit = contamination.item_words(text), set()
        for item in items:
            p = contamination.item_words(item)
            n = min(10, len(p))
            for k in range(len(p) - n + 1 if p else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == p[k : k + n]:
                        hit.update(range(at, at + n))
        expected.append(hit)
    found = contamination.benchmark_spans(documents(spark, docs), benchmark).select("doc_id", "leaks.spans").collect()
    got = {r[0]: {k for s in r[1] for k in range(s["first"], s["end"])} for r in found}
    assert got == dict(enumerate(expected))
    assert contamination.drop_contaminated(documents(spark, docs), benchmark).count() == sum(not hit for hit in expected)


def test_quality_measures_and_filter(spark, words):
    good = " ".join(words[:80])
    assert host_quality.measure("a b c a b c\n\nx #\nx #") == (10, 10, 2, 1, 6, 0)
    assert host_quality.measure(None) == (0, 0, 0, 0, 0, 0)
    docs = documents(spark, [good, None, "short", "so it goes " * 40, " | ".join(words[:80]), good.upper()], ["a", "b", None, "a", "a", "b"])
    kept = host_quality.keep_quality(docs)
    assert kept.columns == docs.columns and [r[0] for r in kept.select("doc_id").collect()] == [0]


def test_host_rates_shrink_towards_the_mean(spark):
    docs = spark.range(400).selectExpr(
        "CASE WHEN id < 399 THEN CAST(id % 4 AS string) END AS source",
        "named_struct('base_failed', (id DIV 4) % 10 = 0 OR id = 399, 'strikes', 0) AS rules",
    )
    rates = {r["host"]: r for r in host_quality.host_verdicts(docs).collect()}
    assert 0.08 < rates["1"]["host_rate"] < 0.12 and rates["1"]["strikes_allowed"] == 0
    assert rates[None]["n_failed"] == 1 and rates[None]["host_rate"] < 0.9  # one document says little


def test_mix_hits_targets_and_repeats(spark, words):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(900)] + [None, ""]
    sources = [("a", "b", "c", None)[k % 4] for k in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in set(sources):
        mine = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in mine) - mine[0]["target"]) <= 60
    assert {r["copies"] for r in rows} <= {0, 1, 2}
    assert sorted(map(tuple, mixing.mix(docs).collect())) == sorted(tuple(r)[:5] for r in rows)
    assert mixing.mixed_rows(docs).count() == sum(r["copies"] for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_blocks_of_the_mix_keep_probabilities():
    rng = np.random.default_rng(1)
    sizes, chances = rng.integers(1, 500, 600).astype(float), np.full(600, 0.3)
    after = mixing.flight(chances, sizes, rng)
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert after.sum() == pytest.approx(180) and (after * sizes).sum() == pytest.approx(0.3 * sizes.sum())


def test_targets_share_what_limits_cut_off():
    assert mixing.targets(np.array([10.0, 100.0, 100.0]), np.array([5.0, 2.0, 1.0]), 1.5, 2).tolist() == [20, 196.66666666666666, 98.33333333333333]


def test_boilerplate_lines_go_and_others_stay(spark):
    texts = [f"menu\nline {k}\n\n menu " for k in range(10)] + [None, "", "menu"]
    sources = ["a"] * 12 + ["b"]
    rows = {r["doc_id"]: r for r in line_frequency.drop_boilerplate(documents(spark, texts, sources), max_ratio=0.5).collect()}
    assert rows[3]["text"] == "line 3\n" and rows[3]["n_dropped"] == 2
    assert rows[10]["text"] is None and rows[11]["text"] == "" and rows[12]["text"] == "menu"


def test_copies_keep_their_lines_and_long_blanks_are_fast(spark):
    copies = ["One.\nTwo.", "One.\nTwo.", "a" + " " * 1_000_000 + "b\nThree.", "menu\nFour.", "menu\nFive."]
    rows = line_frequency.drop_boilerplate(documents(spark, copies, ["x", "x", "y", "z", "z"])).select("doc_id", "text", "n_dropped").collect()
    assert {r[0]: r[1] for r in rows} == dict(enumerate([*copies[:3], "Four.", "Five."]))


@pytest.mark.parametrize("pages", [2, 4, 12, 600])
def test_boilerplate_is_a_share_of_pages_at_every_host_size(spark, pages):
    texts = [f"menu\nline {k}" + "\nThank you." * (pages > 10 and k < 2) for k in range(pages)]
    rows = line_frequency.drop_boilerplate(documents(spark, texts)).select("doc_id", "text").collect()
    assert {r[0]: r[1] for r in rows} == {k: t.removeprefix("menu\n") for k, t in enumerate(texts)}


@pytest.mark.parametrize("n, kinds", [(0, 5), (1, 5), (7, 1), (3000, 300), (200_000, 40_000)])
def test_huffman_round_trip(n, kinds):
    ids = np.minimum(np.random.default_rng(n).zipf(1.2, n) - 1, kinds - 1).astype(np.uint32)
    lengths = token_files.code_lengths(np.bincount(ids.astype(int), minlength=1))
    assert lengths.max(initial=0) <= token_files.MAX_BITS
    assert token_files.code_lengths(np.ones(40), 5).max() == 6  # more symbols than codes of five bits
    bits, offsets = token_files.pack(ids, lengths, token_files.canonical_codes(lengths))
    assert (token_files.unpack(bits, offsets, n, token_files.decoding_table(lengths)) == ids).all()


def test_length_limit_is_kept_and_codes_are_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34])
    assert token_files.code_lengths(counts).tolist() == [8, 8, 7, 6, 5, 4, 3, 2, 1]
    limited = token_files.code_lengths(counts, 4).astype(float)
    assert limited.max() == 4 and (2.0**-limited).sum() == 1


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_token_files_equal_the_tokenizer(spark, texts, monkeypatch, kind):
    monkeypatch.setattr(token_files, "id_type", lambda *of: kind)
    odd = texts + ["J\u030c J ÀÉ. Ünder,.. K\u212a İI (a) b&&& c'd. e1. “F” <|startoftext|>A", " \n\x0b lead", "ΣΑΣ. ΑΣ"] + ["It's 12 o'clock, a ́ b <|endoftext|> <|ENDOFTEXT|> ΣΑΣ x y z.. e‍moji & The. the, THE"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, []
    for k, text in enumerate(odd):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_round_trip(documents(spark, odd)).collect())) == expected
    assert token_files.token_round_trip(documents(spark, odd).limit(0)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="ad">Buy</div>
<article><header><h1>The  title</h1></header><p>First <b>bo</b>ld &amp; <i>plain</i>.<script>var t="</p>";</script><p>Second.
<aside>Related</aside><form>Sign up</form><p>Last.</article><section id="comments"><p>I disagree.</p></section><footer>&copy;</footer>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "The title First bold & plain. Second. Last."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>Home</nav>") == ""
    long = "It began one morning when the river rose, and nobody in the village was ready for it at all."
    menu = "".join(f"<div>{w}</div>" for w in ("Home", "News", "Sport", "About"))
    assert main_text.main_text(f"<body>{menu}<div>{long}</div><div>Short.</div><div>{long}</div>{menu}") == f"{long} Short. {long}"


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><article><p>One.</p></article><div class="sidebar">Links</div></body>', "One."),
    ('<body class="no-header"><div>One.</div></body>', "One."),
    ('<div class="with sidebar"><p>Home</p><main><article>One.</article></main><div class="widget">Links</div></div>', "One."),
    ('<main><h1>Blog</h1><div class="has-sidebar"><article>One long text.</article></div></main>', "Blog One long text."),
    ('<article><header class="entry-header"><h1>Title</h1></header><div class="post-header">By me</div>One.<div class="share">Send</div></article>', "Title By me One."),
    ('<div class="has-sidebar"><article>One.</article><div class="comments"><article>A longer answer.</article></div></div>', "One."),
    ('<main>One long text.</main><div class="related"><article>Two.</article></div><aside><article>Three.</article></aside>', "One long text."),
])
def test_labels_of_wrappers_do_not_drop_the_article(page, text):
    assert main_text.main_text(page) == text


def test_language_is_found_on_held_out_texts(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(docs.filter("lang IS NOT NULL"), "doc_id").filter("held_out").selectExpr("avg(CAST(lang_pred = lang AS int))").first()[0]
    assert right > 0.97


def test_profiles_are_cut_before_a_language_meets(spark):
    sums = spark.range(5000).selectExpr("IF(id % 5 = 0, 'x', 'y') AS lang", "id AS ngram", "id % 7 AS n").repartition(4, "ngram")
    found = language.most_frequent(sums, 3)
    assert sorted((r["lang"], r["place"], r["ngram"]) for r in found.collect()) == [
        ("x", 1, 20), ("x", 2, 55), ("x", 3, 90), ("y", 1, 6), ("y", 2, 13), ("y", 3, 27),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.index("hashpartitioning(lang")


def test_language_of_odd_texts():
    ranks = language.Ranks({"x": language.top(*language.ranked_ngrams("abc abd abe")), "y": language.top(*language.ranked_ngrams("xyz xyw"))})
    assert [ranks.nearest(t)[0] for t in (None, "", "123 ...", "ab abc", "XYZ")] == ["und", "und", "und", "x", "y"]
    assert language.Ranks({}).nearest("abc") == ("und", 0.0)


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1", "https://x.net/de?x", "http://x.net", "http://s.org/fr/1#a", "ftp://planet/"]
    urls += [f"http://casino{k % 7}.example.com/de/{k}" for k in range(60)] + [f"http://garden{k % 7}.example.net/en/{k}" for k in range(60)]
    urls += ["http://casino9.example.com/en/1", "http://garden9.example.com/en/1"]
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, judged int").drop("judged")
    got = {r[0]: r[1:] for r in url_filter.judge_urls(pages).select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict").collect()}
    assert [got[k][:3] for k in range(7)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("x.net", "/de", "net/"),
        ("x.net", "", None), ("s.org", "/fr/1", "org/fr/"), ("planet", "/", None),
    ]
    assert got[len(urls) - 2][3] == "block" and got[len(urls) - 1][3] == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_models_read_whole_site_names(spark):
    urls = ["https://casino9.com/buy", "https://www.casino9.com/buy", "https://garden9.com/buy", "https://www.garden9.com/buy"]
    urls += [f"http://casino{k % 7}.net/buy/{k}" for k in range(60)] + [f"http://garden{k % 7}.example.net/en/buy/{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r[0]: r[1] for r in url_filter.judge_urls(pages).select("page_id", "judged.verdict").collect()}
    assert [got[k] for k in range(4)] == ["block", "block", "allow", "allow"]


def test_every_url_adds_to_the_models(spark):
    rows = [("allow", "a", 0, "a./0")] * 9 + [("allow", "a", 0, "a./x")] * 7 + [("allow", "b", 1, "b./0"), ("block", "a", 0, "a./0")]
    found = url_filter.weighted_patterns(spark.createDataFrame(rows, "verdict string, site string, fold long, text string")).collect()
    weights = {(r["verdict"], r["text"]): r["weight"] * url_filter.WEIGHT_UNIT for r in found}
    assert weights == {("allow", "a./0"): 9 / 4, ("allow", "a./x"): 7 / 4, ("allow", "b./0"): 1, ("block", "a./0"): 1}


def test_url_models_skip_what_the_policy_names(spark):
    cases = {
        "www.cheap-seeds.com/buy/1": "www.cheap-seeds./buy/0", "a.example.org/es/1": "a./0", "example.net/en/x": "/x", "b.com/en/x": "b./x",
        "b.com/english": "b./english", "shop.de/a": "shop.de/a", "myexample.com/": "myexample./", "com": "",
    }
    rows = spark.createDataFrame([(u, u.partition("/")[0], u[len(u.partition("/")[0]) :]) for u in cases], "url string, host string, path string")
    text = url_filter.model_text(rows["host"], rows["path"], url_filter.POLICY)
    assert {r[0]: r[1] for r in rows.select("url", text).collect()} == cases
    assert rows.select(url_filter.model_text(rows["host"], rows["path"], {})).first()[0] == "www.cheap-seeds.com/buy/0"


def test_tool_calls(spark):
    schema = '{"properties":{"q":{"type":"string"},"n":{"type":"number"}},"required":["q"],"additionalProperties":false}'
    calls = [
        (1, "a", "find", '{"q":"x", "n":2}', None), (1, "b", "find", '{"n":"two","z":1}', ["a"]), (1, "c", "find", '{"q":"y"}', ["b", "gone"]),
        (1, "d", "find", '{"q":"y"}', ["e"]), (1, "e", "find", '{"q":"y"}', ["d"]), (1, None, "find", "{}", None), (2, "a", "other", "nope", None), (2, "a", "other", "nope", None),
    ]
    results = [(1, "a", "found"), (1, "a", "found"), (1, "z", "lost"), (1, None, "?")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("find", schema)], "name string, parameters string"),
    )
    got = {(r["conv_id"], r["call_id"]): r for r in linked.collect()}
    assert linked.count() == 7
    assert {k: (r["level"], r["status"]) for k, r in got.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "invalid"), (1, "c"): (2, "no result"), (1, "d"): (None, "circular"),
        (1, "e"): (None, "circular"), (1, None): (None, "no id"), (2, "a"): (0, "invalid"),
    }
    assert got[1, "b"]["errors"] == ["missing q", "n is string, not number", "unknown z"]
    assert got[1, "a"]["record"] == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found"}'
    assert json.loads(got[2, "a"]["record"]) == {"arguments_text": "nope", "id": "a", "name": "other"}


def test_levels_of_deep_and_nested_calls(spark):
    rng = random.Random(9)
    needs = {k: [k - 1] if k else [] for k in range(70)}
    needs |= {k: rng.sample(range(70, k), min(k - 70, rng.choice([0, 1, 1, 1, 2, 3]))) for k in range(70, 130)}
    needs |= {200: [202], 201: [200], 202: [201], 203: [202], 204: [203, 5], 205: [205], 206: [205, 204], 207: [3, 999]}
    expected = {}
    for _ in needs:
        for k, those in needs.items():
            those = [n for n in those if n in needs]
            if all(n in expected for n in those):
                expected[k] = 1 + max((expected[n] for n in those), default=-1)
    rows = [(c, str(k), [str(n) for n in those]) for c in (1, 2) for k, those in needs.items()] + [(None, "1", ["1"])]
    got = tool_calls.call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()
    assert sorted((r[0], int(r[1]), r[2]) for r in got if r[0]) == sorted((c, k, v) for c in (1, 2) for k, v in expected.items())
    assert [tuple(r) for r in got if r[0] is None] == [(None, "1", 0)]
