"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

from corpus_pipeline import repeated_passages


def test_cuts_drop_split_characters_and_keep_all_others(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    # The last byte of the letter before the passage is the same in both documents, so the cut goes through that letter.
    rows = [(1, "é" + passage, "a", 5), (2, "\ufffd own ũ" + passage + " end \ufffd", "b", 5), (3, None, "c", 0), (4, "\ufffd short", "d", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    got = repeated_passages(spark, documents, "")
    assert got.schema == documents.schema
    assert {r.doc_id: (r.text or "", r.n_chars) for r in got.collect()} == {
        1: (rows[0][1], len(rows[0][1])), 2: ("\ufffd own  end \ufffd", 12), 3: ("", 0), 4: ("\ufffd short", 7)}
