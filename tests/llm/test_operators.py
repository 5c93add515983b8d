"""Each operator against a plain brute-force version, on small made-up rows with odd ones among them."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import (
    byte_pairs,
    chat_format,
    near_duplicates,
    nearest_vectors,
    page_text,
    quality_rules,
    repeated_passages,
    source_mixing,
    token_files,
    url_filters,
)
from tablesync.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Invented texts: blank ones, exact and near copies, shared passages, repetition, other scripts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = rng.choices(vocabulary, k=120)
    passage = rng.choices(vocabulary, k=70)
    texts = [None, "", " \t\n", "one", "Ünï çödé 漢字 \u00a0 x", " ".join(base), " ".join(base), " ".join(base).upper()]
    for _ in range(25):
        edited = list(base)
        for _ in range(rng.randint(1, 12)):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        texts.append(" ".join(edited))
    for _ in range(10):
        own = rng.choices(vocabulary, k=rng.randint(10, 200))
        at = rng.randrange(len(own))
        texts.append(" ".join(own[:at] + passage + own[at:]))
    texts += ["same line here\n" * 40, "a " * 500, "x" * 5000, "#$% " * 60, " ".join(rng.choices(vocabulary, k=30_000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    return WORD.findall(text or "")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_components_match_all_pairs(docs, texts, no_docs):
    def shingles(text):
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    lowest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    found = by_id(near_duplicates.group_documents(docs, shingle_size=4))
    assert [found[i]["component_id"] for i in range(len(sets))] == lowest
    assert [found[i]["n_shingles"] for i in range(len(sets))] == list(map(len, sets))
    assert near_duplicates.group_documents(no_docs).count() == 0


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    expected = by_id(near_duplicates.group_documents(docs))
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert by_id(near_duplicates.group_documents(docs)) == expected


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS_FILE)
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    path = scratch_path(spark, "test-shards")
    token_files.write_shards(docs, path, WORDS_FILE, shard_bytes=2000)
    found, start = by_id(token_files.read_documents(spark, path)), 0
    for i, ids in enumerate(expected):
        raw = np.array(ids, "<u4").tobytes()
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(raw))
        start += len(ids)
    assert token_files.read_ids(spark, path, 9).tolist() == expected[9]
    assert token_files.read_ids(spark, path, 10**6) is None


def test_latin_words_with_signs_need_only_the_model():
    from tokenizers import Tokenizer

    whole, encoder = Tokenizer.from_file(WORDS_FILE), token_files.WordEncoder(WORDS_FILE)
    # Some capitals have a small form of two characters or outside the range; the next test has them.
    letters = [c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1 and c.lower() < token_files.LATIN_END]
    # Made-up words of every such letter, with and without signs behind them.
    words = [f"{c}ab{c}{signs}" for c in letters for signs in ("", ",", "'", ".***", "<|")]
    expected = [whole.encode(w, add_special_tokens=False).ids for w in words]
    encoder.encode(" ".join(token_files.SIGNS) + " , ' .*** <| ")
    encoder._tokenizer = None
    assert [np.frombuffer(encoder.encode(w), "<u4").tolist() for w in words] == expected


def test_words_beside_the_latin_ones_are_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    whole, encoder = Tokenizer.from_file(WORDS_FILE), token_files.WordEncoder(WORDS_FILE)
    # Made-up text with letters whose small form depends on their place or takes two characters.
    text = "\u0130STANBUL, \u039f\u0394\u039f\u03a3. \u0394\u03a3! e\u0301t\u00c9e\u0301, it's IT'S, 's 'S. a1b2; \u4e2d\u6587, \t\u00a0x\r\ny  <|endoftext|>, \u023a\u023e"
    text += " ".join(f"{c}ab{c}," for c in map(chr, range(0x250)) if c.isalpha())
    for piece in (text, *text.split(" "), ""):
        assert np.frombuffer(encoder.encode(piece), "<u4").tolist() == whole.encode(piece, add_special_tokens=False).ids


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    index = token_files.PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))


def test_repeated_passages_match_a_scan_in_order(docs, texts, no_docs):
    found, seen = by_id(repeated_passages.remove_repeats(docs)), set()
    for i, text in enumerate(texts):
        w = words_of(text)
        runs = [tuple(w[j : j + 50]) for j in range(len(w) - 49)]
        covered = {k for j, run in enumerate(runs) if run in seen for k in range(j, j + 50)}
        seen.update(runs)
        assert found[i]["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in covered)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(covered))
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[50:90] = vectors[40]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (420, [0.0] * 16), (440, [float("nan")] * 16), (460, [None] * 16), (None, [1.0] * 16)]
    found = nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    exact = vectors.astype(float)
    for q in range(0, 300, 20):
        scores = (exact[q] * exact).sum(axis=1)
        assert got.pop(q) == [i for i in sorted(range(300), key=lambda i: (-round(scores[i], 10), i)) if i != q][:5]
    assert not got


def test_conversations_read_back_exactly(spark):
    # Made-up turns, control strings among them.
    hard = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s>", "plain", "", None, "é漢\n<s", "[/INST]</s><s>assistant[INST]x"]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], hard[(c * 3 + t) % len(hard)]) for c in range(20) for t in range(c % 5 + 1)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in formatted.collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == row["conv_id"]]
        assert chat_format.read_turns(row["formatted"]) == turns
        spans = [s.asDict() for s in row["loss_spans"]]
        assert chat_format.read_loss_text(row["formatted"], spans) == "".join(text for role, text in turns if role == "assistant")


def test_mix_comes_near_its_targets(docs, texts, no_docs):
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    taken, target, largest = {}, {}, {}
    for row in rows:
        assert row["size"] == len(words_of(texts[row["doc_id"]])) and 0 <= row["taken"] <= 3 * row["size"]
        name = row["source"]
        taken[name] = taken.get(name, 0) + row["taken"]
        largest[name] = max(largest.get(name, 0), row["size"])
        target[name] = row["target"]
        assert row["target"] <= 3 * row["source_size"] + 1e-6
    assert sum(target.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert all(abs(taken[name] - target[name]) <= largest[name] for name in target)
    assert sorted(map(tuple, source_mixing.mix_sources(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert source_mixing.mix_sources(no_docs).count() == 0
    half = sum(row["taken"] for row in source_mixing.mix_sources(docs, budget=2000).collect())
    assert abs(half - 2000) <= 1000


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><body class="has-sidebar"><header><p>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies, a great many of them, as everybody does these days.</div>
    <article><header><h1>A &amp; B</h1></header><p>First   <b>bold</b>er
    text.<p>Short.<aside>Ad</aside><script>var a = "</p>";</script><form>Mail <input></form></article>
    <section id="comments"><p>I disagree with all of it, at great length and with vigour.</p></section><footer>&copy;</footer>"""
    assert page_text.main_text(page) == "A & B\nFirst bolder text.\nShort."
    assert page_text.main_text(None) == page_text.main_text("<p> </p>") == ""
    plain = "<div class=menu>Home</div><div><p>Only text in a plain container, long enough to matter.</p><p>Ok.</p></div>"
    assert page_text.main_text(plain).endswith("matter.\nOk.")


def test_names_that_only_mention_an_aside_drop_nothing():
    text = "<p>A paragraph of the article that is long enough to matter.</p>"
    for name in ("content with-sidebar", "no-sidebar", "sidebar"):
        assert page_text.main_text(f'<div class="{name}"><article>{text}</article></div>').endswith("matter.")
        assert page_text.main_text(f'<div class="{name}">{text}</div><div>Imprint</div>').startswith("A paragraph")
    headed = f'<article>{text}<section id="related-work"><h2 id="social-impact">Impact</h2>{text}</section></article>'
    assert page_text.main_text(headed).split("\n")[1:] == ["Impact", "A paragraph of the article that is long enough to matter."]
    replies = f'<main><article>{text}</article><div class="related-posts"><article>{text * 3}</article></div></main>'
    assert page_text.main_text(replies).count("matter") == 1


def test_short_lines_beside_long_paragraphs_are_kept():
    long = "word " * 160
    paragraphs = f"<p>{long}</p>" * 3
    assert page_text.main_text(f"<main><h1>A title of its own</h1><article>{paragraphs}</article></main>").startswith("A title of its own\nword")
    short = "<div><h1>Title</h1></div>", "<table><tr><td>cell</td></tr></table>", "<section><ul><li>item</li></ul></section>", "<div><p>Short.</p></div>"
    page = f"<body><div><a href=x>Home</a> | <a href=y>News</a></div><div>{short[0]}<div>{paragraphs}</div>{''.join(short[1:])}</div>"
    lines = page_text.main_text(page).split("\n")
    assert [line for line in lines if line != long.strip()] == ["Title", "cell", "item", "Short."]
    both = page_text.main_text(f"<div><article>{paragraphs}</article></div><div><article><p>Brief.</p></article></div>")
    assert both.endswith("\nBrief.")


def test_ratios_choose_the_text_of_pages_without_an_article(monkeypatch):
    text = "<p>A paragraph of the page that is long enough to matter, like those beside it.</p>" * 4
    page = f"<body><h1>Title</h1><div class=hotline>Call us</div><div>{text}<p>Short.</p></div><div class=imprint>Made here</div></body>"
    assert page_text.main_text(page).split("\n")[::5] == ["Title", "Short."]
    monkeypatch.setattr(page_text, "smooth", np.ones_like)
    assert "Call us" in page_text.main_text(page)


def test_comments_and_notices_are_known_by_their_names():
    text = "<p>A paragraph of the article that is long enough to matter.</p>"
    for name in ("class=reader-comments", "id=post-comments", "class=user_replies"):
        assert page_text.main_text(f"<article>{text * 2}<section {name}><p>I disagree.</p></section></article>").count("\n") == 1
    for name in ("top-bar", "copyright", "cookie-message"):
        assert page_text.main_text(f"<div class={name}>Be it known</div><div>{text}</div>").startswith("A paragraph")


def test_urls_are_judged_by_the_longest_rule_then_by_mined_ones(spark):
    urls = [None, "no scheme", "http://A.example.NET/en/1?x#y", "http://example.net/de/", "https://b.org/fr/", "http://net", "x://spam.io/win/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://h{i}.io/{'win' if i % 2 else 'news'}/{i}", i % 2) for i in range(200)], "url string, bad int")
    found = by_id(url_filters.filter_urls(pages, labelled), "page_id")
    assert [found[i]["verdict"] for i in range(7)] == ["allow", "allow", "allow", "block", "allow", "allow", "block"]
    assert [found[i]["rule"] for i in range(7)] == [None, None, "example.net/en/", "net/", "org/fr/", None, None]
    assert (found[2]["host"], found[2]["path"], found[0]["host"], found[5]["path"]) == ("a.example.net", "/en/1", "", "")
    unlabelled = by_id(url_filters.filter_urls(pages, labelled.limit(0)), "page_id")
    assert unlabelled[6]["verdict"] == "allow"


def test_hosts_and_query_keys_with_digits_can_be_blocked(spark):
    # Made-up hosts and keys.
    bad = [(f"http://casino777.example/{i}", 1) for i in range(30)] + [(f"http://h.example/?win4u={i}", 1) for i in range(30)]
    labelled = spark.createDataFrame(bad + [(f"http://h.example/{i}", 0) for i in range(60)], "url string, bad int")
    urls = ["http://casino777.example/new", "http://other.example/?win4u=1", "http://h.example/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_filters.filter_urls(pages, labelled), "page_id")
    assert [found[i]["verdict"] for i in range(3)] == ["block", "block", "allow"]


def test_as_many_bad_urls_block_a_host_on_a_large_table(spark):
    # Made-up hosts: one with bad URLs only, one bad just under one path.
    kinds = "CASE WHEN id < 25 THEN 'spam.example/' WHEN id < 50 THEN 'mixed.example/win/now/' WHEN id < 90 THEN 'mixed.example/now/' "
    url = F.expr(f"concat('http://', {kinds} WHEN id < 130 THEN 'h.example/win/' ELSE 'h.example/' END, id)")
    labelled = spark.range(20_000).select(url.alias("url"), (F.col("id") < 50).cast("int").alias("bad"))
    urls = ["http://spam.example/", "http://mixed.example/win/", "http://mixed.example/now/", "http://h.example/win/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_filters.filter_urls(pages, labelled), "page_id")
    assert [found[i]["verdict"] for i in range(4)] == ["block", "block", "allow", "allow"]


def test_keys_that_always_come_together_are_mined_as_one(spark):
    keys = "&".join(f"k{i}=1" for i in range(30))
    labelled = spark.createDataFrame(
        [(f"http://a.example/p?{keys}", int(i < 36)) for i in range(40)] + [("http://a.example/p?other=1", 0)] * 40, "url string, bad int"
    )
    urls = ["http://b.example/?k7=2", "http://a.example/p", f"http://c.example/?{keys}"]
    found = by_id(url_filters.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labelled), "page_id")
    assert [found[i]["verdict"] for i in range(3)] == ["block", "allow", "block"]


def test_mined_rules_block_what_a_search_of_all_combinations_does(spark):
    rng = random.Random(3)
    words = "abcdef"
    rows = []
    for _ in range(400):
        held = [w for w in words if rng.random() < 0.5]
        if "a" in held:
            held.append("twin")
        rows.append((held, int(("a" in held and "b" in held) or rng.random() < 0.1)))
    labelled = spark.createDataFrame([("http://x/?" + "&".join(held), bad) for held, bad in rows], "url string, bad int")
    rules = []
    for size in range(1, 8):
        for combination in map(set, itertools.combinations([*words, "twin"], size)):
            bad = [b for held, b in rows if combination <= set(held)]
            if sum(bad) >= 25 and sum(bad) >= 0.8 * len(bad):
                rules.append(combination)
    queries = [set(c) for size in range(4) for c in itertools.combinations([*words, "twin"], size)]
    pages = spark.createDataFrame([(i, "http://y/?" + "&".join(sorted(q))) for i, q in enumerate(queries)], "page_id long, url string")
    found = by_id(url_filters.filter_urls(pages, labelled), "page_id")
    assert rules and [found[i]["verdict"] == "block" for i in range(len(queries))] == [any(r <= q for r in rules) for q in queries]


def test_byte_pairs_equal_the_library_on_any_cut():
    whole = byte_pairs.load_ranks(RANKS)
    rng = random.Random(5)
    for alphabet in ("ab 1.,'s", "é漢 \n\t!ab", "漢字、かな。！ไทย1", "'re'll 12 ", "   \n a"):
        for _ in range(60):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 400)))
            ids = byte_pairs.encode_tree(text, whole.encode_ordinary, piece=16, reach=4)
            assert ids.tolist() == whole.encode_ordinary(text)
            assert byte_pairs.decode_ids(ids.astype(np.int64), RANKS, piece=8) == text.encode()


def test_encoded_documents_decode_to_their_texts(docs, texts):
    found = by_id(byte_pairs.digest_documents(docs, RANKS))
    for i, text in enumerate(texts):
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_quality_measures_match_plain_counts(docs, texts, no_docs):
    found = by_id(quality_rules.measure_documents(docs))
    for i, text in enumerate(texts):
        w = words_of(text)
        runs = [tuple(w[j : j + 8]) for j in range(len(w) - 7)]
        counts = {run: runs.count(run) for run in set(runs)} if len(runs) < 1000 else {}
        covered = {k for j, run in enumerate(runs) if counts.get(run, 1) > 1 for k in range(j, j + 8)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert tuple(found[i])[1:] == (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered))
    kept = {row["doc_id"] for row in quality_rules.filter_documents(docs).collect()}
    assert 5 in kept and not kept & {0, 1, 2, 3}
    assert quality_rules.filter_documents(no_docs).count() == 0


def test_tables_are_kept_and_symbol_noise_is_not(spark):
    # Both texts are made up for the test.
    table = "\n".join(f"name{i} | city{i} | street{i} | {i}" for i in range(40))
    noise = " ".join(f"wo{i}$$$ rd{i}%%%" for i in range(40))
    docs = spark.createDataFrame([(1, table), (2, noise)], "doc_id BIGINT, text STRING")
    assert [r.doc_id for r in quality_rules.filter_documents(docs).collect()] == [1]


def test_scripts_without_spaces_are_kept_and_encoded_data_is_not(spark):
    # All texts are made up for the test: lines of random letters of each script, and random encoded data.
    rng = random.Random(11)
    letters = {
        "Chinese": range(0x4E00, 0x9000),
        "Japanese": [*range(0x3042, 0x3094), *range(0x30A2, 0x30F4), *range(0x4E00, 0x5000)],
        "Thai": range(0x0E01, 0x0E2F),
        "Lao": range(0x0E94, 0x0E98),
        "Khmer": range(0x1780, 0x17A3),
        "encoded": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    }
    rows = [(name, "\n".join("".join(map(chr, rng.choices(list(a), k=60))) + "。" for _ in range(30))) for name, a in letters.items()]
    docs = spark.createDataFrame(rows, "doc_id STRING, text STRING")
    assert {r.doc_id for r in quality_rules.filter_documents(docs).collect()} == set(letters) - {"encoded"}
