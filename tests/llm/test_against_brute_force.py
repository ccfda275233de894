"""Benchmark passages and secrets against plain loops over made-up rows."""

import hashlib
import random
import re

from moodlens.llm import phrase_index, secret_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination_equals_a_scan_of_every_place(spark):
    draw = random.Random(5)

    def some(most):
        return draw.choice([" ", ", ", "\n"]).join(draw.choice(["a", "B", "é", "7"]) for _ in range(draw.randrange(most)))

    items = [(f"i{k}", some(16)) for k in range(25)] + [("i1", some(12)), ("none", None)]
    docs = [(k, some(400 if k % 9 == 0 else 40)) for k in range(60)] + [(60, None), (61, "a")]
    want = {}
    for doc_id, text in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            wanted = WORD.findall(lower(passage))
            for window in [wanted[i:i + 10] for i in range(max(1, len(wanted) - 9))] if wanted else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        want[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert len({x[1:3] for x in want.values()}) > 10
    got = phrase_index.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"]: tuple(r)[1:6] for r in got.collect()} == want


def test_known_secrets_equal_a_scan_by_character():
    draw = random.Random(6)
    parts = ["AKIA", "Z9", "ab12cd34", "0123456789abcdef", "token", "API_key", "api-key", '"', ":", "= ", " ", "é", "secretsecret", "XYZXYZ", "/+", "\n"]
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(30))
        want = []
        for kind, letters, opening, least in (("access", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "AKIA", 18), ("hex", "0123456789abcdef", "", 16)):
            at = 0
            while at < len(text):
                end = at + len(opening)
                while end < len(text) and text[end] in letters:
                    end += 1
                fits = text.startswith(opening, at) and end > at + len(opening)
                want += [(kind, at, end)] * (fits and end - at >= least)
                at = end if fits else at + 1
        assert sorted(s for s in secret_scan.known_secrets(text) if s[0] != "assign") == sorted(want)
