"""Collocations and the n-gram automata below them, compared with plain Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from moodlens.llm import collocations as c
from moodlens.llm.ngram_automata import CountAutomaton


def counts(rows, longest):
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    return found


def brute(rows, longest, least, contained, top):
    result = []
    for lang, f in counts(rows, longest).items():
        phrases, kept = {x: a for x, a in f.items() if len(x) > 1 and a >= least}, []
        for x, a in phrases.items():
            longer = [b for y, b in phrases.items() if len(y) > len(x) and any(y[k:k + len(x)] == x for k in range(len(y)))]
            if not any(100 * b >= contained * a for b in longer):
                score, _, left, right = min((10**6 * a * a // (f[x[:k]] * f[x[k:]]), k, f[x[:k]], f[x[k:]]) for k in range(1, len(x)))
                kept.append((-score, -a, " ".join(x).encode(), left, right))
        n = sum(a for x, a in f.items() if len(x) == 1)
        result += [(lang, rank, x.decode(), -a, left, right, n, -score) for rank, (score, a, x, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


def made_up(n):
    draw = random.Random(3)
    words = "the The of new york city state time é über a.b\tc x\xa0y 　 \x00 end; ! ? \n".split(" ")
    rows = [(draw.choice(["en", "en", "en", "de", None]), " ".join(draw.choices(words, k=draw.choice([0, 1, 3, 40])))) for _ in range(n)]
    return rows + [("en", None), ("en", ""), ("fr", None), (None, "new york " * 3000), ("und", "New York city")]


@pytest.mark.parametrize("small", [False, True])
def test_collocations_match_plain_counts(spark, monkeypatch, small):
    if small:  # many stretches of text and ranges
        monkeypatch.setattr(c, "STRETCH", 2000)
        monkeypatch.setattr(c, "RANGE", 3000)
    rows = made_up(400)
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, part int")
    for longest, top in ((3, 2000), (4, 5)):
        found = c.collocations(docs.repartition(3), longest, least=10, contained=50, top=top)
        assert sorted(map(tuple, found.collect())) == brute(rows, longest, 10, 50, top)


def test_no_documents(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def automata(rows):
    import pyarrow as pa
    words = [c.words_of([text]) for _, text in rows]
    heads = pa.array([(lang or "und").encode() for lang, _ in rows], pa.binary())
    return list(CountAutomaton.of_words(heads, list(map(len, words)), pa.concat_arrays(words), 3, b"\n", at_once=100))


def paths(automaton):
    return {x: w for depth in range(2, 5) for *columns, weights in [[*automaton.paths(depth)]] for x, w in zip(zip(*columns[0]), weights.tolist()) if w}


def test_cut_and_united_automata_keep_all_counts():
    rows = made_up(60)
    want = {(lang.encode(), *(w.encode() for w in x)): a for lang, f in counts(rows, 3).items() for x, a in f.items()}
    bounds = sorted({(b"en", b"new", b"yo", b"a"), (b"en", b"new", b"york", b"city"), (b"de", b"the", b"the", b"the"), (b"a", b"a", b"a", b"a")})
    parts = defaultdict(list)
    for automaton in automata(rows):
        for part, piece in automaton.cut(bounds):
            parts[part].append(CountAutomaton.from_bytes(piece.to_bytes()))
    found = {}
    for part, pieces in parts.items():
        whole = CountAutomaton.union(pieces)
        mine = paths(whole)
        assert not found.keys() & mine.keys()
        assert all(sum(x >= b for b in bounds) == part for x in mine)
        assert whole.composed([*mine, (b"en", b"no such word")]) == [*mine.values(), 0]
        assert paths(whole.frequent(5)) == {x: a for x, a in mine.items() if a >= 5}
        found |= mine
    assert found == want
