"""The training-data operators on small tables built here, compared with plain Python.

All texts, secrets and labels are made up for the tests.
"""

import base64
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodlens.llm import fingerprints, language, mixing, phrase_index, quality, secret_scan, toxicity, url_rules, warc
from moodlens.llm.components import connected_components
from moodlens.llm.deobfuscate import Deobfuscator, trigram_counts

WORDS = "the river runs past old stone houses where people meet to trade bread cloth and news every single morning before work".split()
STORY = " ".join(WORDS * 3)
NEAR = " ".join(WORDS * 2 + WORDS[:-2] + ["after", "lunch"])
TEXTS = [(5, STORY), (3, STORY.upper()), (9, NEAR), (4, "something else entirely stands here today"), (7, ""), (8, None), (6, "one"), (2, "ONE"),
         (1, "word " * 3000), (None, STORY), (4, "a second row with the same id as another")]
SCHEMA = "doc_id long, text string, source string, n int, keys int, node string"


@pytest.fixture(scope="module")
def docs(spark):
    # columns named like those the operators use inside
    return spark.createDataFrame([(i, t, "ab"[k % 2] if k % 3 else None, k, k, "x") for k, (i, t) in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{k: 20 for k in range(20, 61)}, **{k: 100 for k in range(100, 130)}, 7: 7}


def test_contamination_finds_windows_short_items_and_repeats(spark, docs, empty):
    items = [("a", " ".join(WORDS[2:14])), ("b", "ONE"), ("c", ""), (None, "one"), ("d", None), ("e", "word word")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {(r["doc_id"], r["n_words"]): r for r in phrase_index.contamination(docs, benchmark).collect()}
    assert got[5, 63]["n_hit"] == 36 and got[5, 63]["items_sha256"] == hashlib.sha256(b"a").hexdigest()
    assert got[6, 1]["n_items"] == 1 and got[6, 1]["contaminated"]
    assert got[1, 3000]["n_hit"] == 3000
    assert not got[7, 0]["contaminated"] and got[8, 0]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    assert len(got) == len(TEXTS) and phrase_index.contamination(empty, benchmark).count() == 0


def test_items_without_an_id_contaminate(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    found = phrase_index.contamination(docs, spark.createDataFrame([(None, "two three")], "item_id string, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["n_items"], r["contaminated"]) for r in found.collect()} == {1: (2, 0, True), 2: (0, 0, False)}


def test_phrases_with_slack(spark):
    docs = spark.createDataFrame([(1, "red cats often chase small mice"), (2, "mice"), (3, "red")], "doc_id long, text string")
    index = phrase_index.build_index(docs, phrase_index.run_folder(spark, "slack"))
    phrase = {(b"red", b"cats", b"chase"): ["x"]}
    assert [r["doc_id"] for r in phrase_index.search(index, phrase).where("size(items) > 0").collect()] == []
    assert [r["doc_id"] for r in phrase_index.search(index, phrase, slack=1).where("size(items) > 0").collect()] == [1]


def test_edited_text_takes_the_next_document(spark, docs):
    order = sorted(TEXTS, key=lambda x: (-(x[0] if x[0] is not None else -9e18), x[1] or ""))
    want = Counter()
    for k, (i, t) in enumerate(order):
        text, following = t or "", order[(k + 1) % len(order)][1] or ""
        want[i, text[:len(text) - len(text) // 3] + following[:len(text) // 3]] += 1
    got = fingerprints.with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ["text"], ranges=4)
    assert Counter((r["doc_id"], r["text"][:len(r["text"]) - len(r["text"]) // 3] + r["next_text"][:len(r["text"]) // 3]) for r in got.collect()) == want


def test_fingerprints_follow_edits_and_order():
    of = fingerprints.OrderMinHash().fingerprint
    text = " ".join(f"{a}{b}" for a in WORDS for b in WORDS)
    halves = text[len(text) // 2:] + text[:len(text) // 2]
    assert fingerprints.likeness(of(text), of(text)) == 1 and of("") == of(None) != of("a")
    assert fingerprints.likeness(of(text), of(text[:-20])) > fingerprints.likeness(of(text), of(halves)) > 0
    assert fingerprints.likeness(of(text), of(STORY[::-1])) == 0


def test_secrets_known_and_random():
    tokens = secret_scan.token_counter(open(secret_scan.os.path.join(secret_scan.os.environ["TOKENIZER_DIR"], secret_scan.VOCABULARY), "rb").read())
    find = lambda x: [(k, x[a:b]) for k, a, b in secret_scan.all_secrets(x, tokens)]
    assert find('é Password: "abcdefghijkl"') == [("assign", 'Password: "abcdefghijkl')]
    assert find("token=short AKIAABCDEFGHIJKLMN") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert find("0123456789abcdef") == [("hex", "0123456789abcdef")]
    assert find("key q7Zt0XvLp3Rk9WmBx2Ny8HsJ4 end") == [("random", "q7Zt0XvLp3Rk9WmBx2Ny8HsJ4")]
    for harmless in ("6F9619FF-8B86-D011-B42D-00CF4FC964FF", "AB12CD34EF56AB12CD34EF56AB12CD34", "internationalization_of_services", "", None):
        assert secret_scan.random_strings(harmless or "", tokens) == []
    assert secret_scan.mask("a token=abcdefghijklmnop b", tokens) == "a [SECRET] b"
    # a made-up access token: an account number, then random characters
    long = "1234567890123456789-q7Zt0XvLp3Rk9WmBx2Ny8HsJ4dQf6TcGu5VaEi1o"
    assert find(long) == [("hex", long[:19]), ("random", long)]
    assert secret_scan.mask(f"a {long} b", tokens) == "a [SECRET] b"
    # made-up keys of letters only
    for letters in ("qzvkxjwpfhgtbnrmcdyoqzuxkvjwhpgf", "QZVKXJWPFHGTBNRMCDYOQZUXKVJWHPGF", "key-qzvkxjwpfhgtbnrmcdyoqzuxkvjwhpgf"):
        assert find(letters) == [("random", letters)]
    assert find("path/to/xq_zv_kx_jw_pf_hg_tb_nr") == []


def test_mix_stops_at_twice_a_source_and_shares_the_rest(docs, empty):
    assert mixing.share_out({"a": 100, "b": 100, "c": 1000, None: 0}) == pytest.approx({"a": 200, "b": 200, "c": 1400, None: 0})
    found = mixing.with_copies(docs)
    assert all(r["copies"] <= 2 for r in found.collect()) and found.count() == len(TEXTS)
    assert rows(mixing.mixed(docs)) == rows(mixing.mixed(docs.repartition(5)))
    assert mixing.mixed(empty).count() == 0


def test_archives_round_trip_for_any_split(spark, tmp_path):
    pages = [(k, f"http://a.example/{k}", None if k % 7 == 0 else "\x1f\x8b\x08 é" * (k % 5) * 400) for k in range(60)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), str(tmp_path / "warc"))
    last = {}
    for k, _, text in pages:
        last[text or ""] = k
    want = Counter((k, url, "response" if last[t or ""] == k else "revisit", None if last[t or ""] == k else last[t or ""], len((t or "").encode()),
                    base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()) for k, url, t in pages)
    for split in (100, 3000, 1 << 20):
        got = warc.read_archives(archives, split_bytes=split)
        assert rows(got.drop("payload", "record_id", "refers_to_id")) == want
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in got.where("payload is not null").collect()} == {v: k for k, v in last.items()}


def test_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "HTTP://Shop.Example.NET/en/x?q", ""), (2, "http://example.net/fr/", None), (3, None, None), (4, "no address", ""),
             (5, "http://a.example.org/x", link.format("http://b.example.com/de/1")), (6, "http://c.example.org/y", link.format("http://a.example.org/x")),
             (7, "http://d.example.org/z", '<meta http-equiv="refresh" content="0; url=/fr/1">'), (8, "http://net", "")]
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: ("shop.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/fr/", "net/", "block"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("a.example.org", "/x", None, "block"), 6: ("c.example.org", "/y", None, "block"),
                   7: ("d.example.org", "/z", None, "allow"), 8: ("net", "", None, "allow")}


def test_classifiers_learn_and_take_any_text():
    good, bad = [f"{' '.join(WORDS[k % 9:])} {k}" for k in range(40)], [f"buy!! now!! {k} " * 5 for k in range(40)]
    model = quality.train(good + bad, [1] * 40 + [0] * 40)
    assert model.score(STORY) > 0.9 > 0.1 > model.score("buy!! now!!") and 0 < model.score(None) < 1
    assert quality.train([], []).score("x") == 0.5
    decoder = Deobfuscator.from_counts(trigram_counts([STORY + " you nasty stupid person"] * 20))
    assert decoder.restore("5tup1d s t u p i d stuuuupid") == "stupid stupid stupid"
    # long made-up disguises, then a link and a key that stay
    assert decoder.restore(" ".join("younastystupidperson" * 2)) == "younastystupidperson" * 2
    assert decoder.restore(f"st{'u' * 60}pid {'.'.join('younastystupidperson' * 2)}") == f"stupid {'younastystupidperson' * 2}"
    for kept in ("https://houses.example/where-people-meet-to-trade-1", "q7zt0xvlp3rk9wmbx2ny8hsj4dqf6tcgu5vaei1oq7zk2"):
        assert decoder.restore(kept) == kept
    rude = toxicity.train(decoder, good + [f"{x} stupid" for x in good], [0] * 40 + [1] * 40)
    assert rude.score("the river is $tup1d") > 0.5 > rude.score("the river") and 0 < rude.score(None) < 1


def test_languages(spark, empty):
    texts = [(k, f"the houses and the people {k}", "en") for k in range(30)] + [(k, f"die häuser und die leute {k}", "de") for k in range(30, 60)] + [(None, "x", "fr")]
    model = language.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert [x[0] for x in model.predict(["the people", "die leute", None, "", "12 !"])] == ["en", "de", "und", "und", "und"]
    assert language.fit_languages(empty.withColumn("lang", F.lit(None).cast("string"))).predict(["a"]) == [("und", 0.0)]


def test_short_and_long_stretches_are_judged_alike():
    decoder = Deobfuscator.from_counts(trigram_counts([STORY + " you nasty stupid person"] * 20))
    for link in ("http://a.de/k4tz3", "http://a.de/" + "k4tz3" * 12):
        assert decoder.restore(link) == link
    assert decoder.restore("5tup1d") == "stupid"


def test_number_signs_are_no_letters():
    tree = language.ContextTree.from_counts(language.stretches(b"abc"), language.np.ones(3))
    assert [x for x, _ in language.LanguageModel({"en": tree}).predict(["½ ² Ⅷ ①", "½ a"])] == ["und", "en"]


def test_edits_of_no_documents(empty):
    assert fingerprints.with_next(empty, ["text"]).count() == 0
