"""Made-up documents that list many licence notices."""

from __future__ import annotations

import random

from docmart.llm.license_scan import BSD, ISC, MIT, NOTICES, license_notices


def test_notices_beside_others_are_found(documents):
    rng, texts = random.Random(5), []
    for _ in range(60):
        notices = [text for name, text in NOTICES if name != "MIT"] + ["Released under the MIT License."]
        rng.shuffle(notices)
        texts.append("\n".join(["word"] * rng.randrange(70) + notices))
    got = {(r.doc_id, r.license) for r in license_notices(documents(list(enumerate(texts)))).collect()}
    assert got == {(i, name) for i in range(60) for name, _ in NOTICES}


def test_like_notices_are_told_apart_wherever_they_stand(documents):
    notice = dict(NOTICES)["GPL-2.0"]
    docs = documents([(i, "word " * i + notice) for i in range(130)])
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == {(i, "GPL-2.0") for i in range(130)}


def test_whole_licence_texts(documents):
    words = " ".join(f"w{i}" for i in range(400))
    docs = documents([(1, MIT), (2, f"{words} {BSD} {words}"), (3, words), (4, None), (5, ""), (6, " ".join(MIT.split()[80:])),
                      (7, f"{ISC}\n{MIT}"), (1, MIT), (8, "long " * 100_000)], share="own", notice="x")
    found = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert found == {(1, "MIT"), (2, "BSD"), (7, "ISC"), (7, "MIT")}
    assert license_notices(docs.limit(0)).count() == 0


def test_a_long_text_of_ones_own(documents):
    own = " ".join(f"term{i}" for i in range(700))
    docs = documents([(1, f"before {own} after"), (2, " ".join(own.split()[:300]))])
    assert [(r.doc_id, r.license) for r in license_notices(docs, [("Own", own)]).collect()] == [(1, "Own")]
