"""License scan: phrases against a plain search, notices by hand."""

from __future__ import annotations

import re

from ledgerloom.llm.licenses import PHRASES, TEMPLATES, _anchors, scan_licenses

TEXTS = {
    1: "CC-BY, All rights\nreserved. all rights RESERVED cc by", 2: None, 3: "", 4: "cc", 5: "rights reserved by all",
    6: "Code. Licensed under the Apache License, Version 2.0. More.", 7: "the Apaché license",
    8: "Under the GNU Lesser General Public License", 9: "Permission is hereby granted, free of charge, to any person",
    10: "Licensed under CC BY-NC 4.0.", 11: "x " * 3000 + "All rights reserved", 12: "a mitigated license",
}


def test_phrases_equal_a_plain_search(spark, odd_documents, no_documents):
    rows = scan_licenses(spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")).collect()
    lower = {i: i + 32 for i in range(65, 91)}
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[row.doc_id] or "").translate(lower))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
    labels = {r.doc_id: r.labels for r in rows}
    assert labels == {1: "cc-by,reserved", 2: "", 3: "", 4: "", 5: "", 6: "apache-2.0", 7: "", 8: "gpl,lgpl", 9: "mit",
                      10: "cc-by,cc-by-nc", 11: "reserved", 12: ""}
    assert all(0 <= r.score <= 1 for r in rows)
    assert scan_licenses(odd_documents).count() == 8 and scan_licenses(no_documents).count() == 0


def test_every_notice_has_an_anchor_and_its_phrase():
    anchored = {template for places in _anchors(TEMPLATES, 3).values() for template, _ in places}
    assert anchored == set(range(len(TEMPLATES))) and all(t.phrase in t.notice for t in TEMPLATES)
