"""Corpus line parsing on hand-made lines (odd ones included)."""

from moodlens.sources import corpus


def test_parse_lines(spark):
    lines = [(1, "1\tI love it"), (2, '0\t"awful" he said'), (3, "1\tgood\tdropped"), (4, "1\t\tthird"),
             (5, "1\t"), (6, "x\tbad label"), (7, "no tab"), (8, ""), (9, " 1\tok"), (10, "1.0\tfine\r"),
             (11, "1 \tspaced\t\t"), (12, "1O\tletter"), (13, "inf\tnope"), (14, "2\tthree"), (15, "1e0\texp")]
    df = spark.createDataFrame([(i, "f.tsv", l) for i, l in lines], "line_id long, source_file string, line string")
    parsed = corpus.parse_corpus(df)
    got = {r["line_id"]: (r["label"], r["sentence"]) for r in parsed.rows.collect()}
    assert got == {1: (1.0, "I love it"), 2: (0.0, '"awful" he said'), 3: (1.0, "good"), 4: (1.0, ""),
                   9: (1.0, "ok"), 10: (1.0, "fine"), 11: (1.0, "spaced"), 14: (2.0, "three"), 15: (1.0, "exp")}
    bad = {r["line_id"]: r["reason"] for r in parsed.malformed.collect()}
    assert bad == {5: "no_sentence", 6: "bad_label", 7: "no_sentence", 8: "no_sentence", 12: "bad_label",
                   13: "bad_label"}
    report = {(r["status"]): r["n_lines"] for r in corpus.validation_report(df).collect()}
    assert report == {"ok": 8, "other_label": 1, "no_sentence": 3, "bad_label": 3}
