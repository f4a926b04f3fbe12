"""License phrases and notices against plain searches."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehop.llm.license_notices import find_notices, fuzzy_spans, seeds
from tests.llm.conftest import ODD_TEXTS


def test_phrases_notices_and_odd_rows(documents):
    texts = [
        "Under the MIT License, or the Apache-License. CC BY 4.0; see the apache\nlicense",
        "é Licenced under the Apache Licence, Version 2.0.",  # made up: two spelling errors
        "Permission is herby granted, free of charge, to any person obtaining a copy",
        "GNU General public, License",
        "unlicensed apache licenses",
        *ODD_TEXTS,
    ]
    got = {r.doc_id: r for r in find_notices(documents(texts)).collect()}
    first = got[0]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (4, 2, 14, "apache,cc-by,mit")
    assert (got[1].n_base, got[1].first_word, got[1].base_labels, got[1].labels) == (0, None, "", "apache-2.0")
    span = got[1].spans[0]
    assert texts[1].encode()[span.begin : span.finish].decode() == "Licenced under the Apache Licence, Version 2.0"
    assert span.errors == 2 and 0.9 < got[1].score < 1
    assert got[2].labels == "mit-text" and got[3].base_labels == "gpl" and got[4].labels == ""
    for i, text in enumerate(ODD_TEXTS, 5):
        assert (got[i].n_base, got[i].labels, got[i].score) == (0, "", 0.0)
    assert [got[i].n_words for i in range(5, 12)] == [0, 0, 0, 1, 0, 3, 20000]
    assert find_notices(documents(["x"]).limit(0)).count() == 0


def test_versions_and_terms_are_told_apart():
    gpl, apache, cc = "this work is licensd under the gnu general public licence version", "licenced under the apache license version", "licensed under cc"
    cases = {f"{gpl} 2 ": "gpl-2.0", f"{gpl} 3 or later": "gpl-3.0", f"{gpl} 30 ": None, f"{apache} 1 1 ": "apache-1.1", f"{apache} 2 0\n": "apache-2.0"}
    cases |= {f"{cc} by nc 4 0 ": "cc-by-nc-4.0", f"{cc} by nd 4 0 ": "cc-by-nd-4.0", f"{cc} by nc 3 0 ": None, f"{cc} by nc sa 4 0 ": None}
    for text, label in cases.items():
        assert {f[2] for f in fuzzy_spans(f"see {text}".encode())} == ({label} if label else set()), text


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 3))
def test_edited_notices_are_always_found(seed, errors):
    """Any notice with at most the allowed edits contains one of its pieces unchanged."""
    import random

    own, notice = random.Random(seed), "mozilla public license version two"
    text = list(notice)
    for _ in range(errors):
        at = own.randrange(1, len(text) - 1)
        text[at : at + own.randint(0, 1)] = own.choice(["", "q", "z"])
    text = "before " + "".join(text) + " after"
    assert any(piece.decode() in text for _, piece in seeds(notice, 3))
    found = fuzzy_spans(text.encode(), [(notice, "mpl", 3)])
    assert bool(regex.search(f"(?:{notice}){{e<=3}}", text)) == bool(found)
