"""Terms that give personal data away, against a brute-force version. Names, addresses and texts are made up for the test."""

import math
import re
from collections import defaultdict

import numpy as np

from sitepulse.llm import disclosure

MAIL = re.compile(r"[a-z.]+@[a-z]+\.example")


def brute_force(texts):
    """Revealing (address, term, share) when every entity is a mail address."""
    words = [set(re.findall(r"[^\W\d_]+", t.lower())) for t in texts]
    outside = [set(re.findall(r"[^\W\d_]+", MAIL.sub(" ", t).lower())) for t in texts]
    holders = defaultdict(list)
    for i, text in enumerate(texts):
        for mail in set(MAIL.findall(text)):
            around = [
                tuple(sorted(set(w for w in re.findall(r"\S+", side) if len(w) > 3)))
                for m in re.finditer(re.escape(mail), text)
                for side in (re.sub(r"^\S+", "", text[max(0, m.start() - 80) : m.start()]), re.sub(r"\S+$", "", text[m.end() : m.end() + 80]))
            ]
            holders[mail].append((i, tuple(around)))
    found = {}
    for mail, rows in holders.items():
        for term in set().union(*(outside[i] for i, _ in rows)):
            both = [(i, around) for i, around in rows if term in outside[i]]
            if len({around for _, around in both}) >= 3:
                lost = math.log2(sum(term in own for own in words) / len(both))
                share = 1 - lost / math.log2(max(len(texts) / len(rows), 2))
                if share >= disclosure.DISCLOSURE:
                    found[mail, term] = share
    return found


def test_terms_and_spans_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    filler = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300)]
    texts = []
    for i in range(400):
        words = rng.choice(filler, 40).tolist()
        if i % 10 == 0:
            person = i // 10 % 4
            words[0] = ["Li", "Ravenholt", "Ox", "Quillfeather"][person]  # far from the address, short names too
            words[35] = f"{'abcd'[person]}.x@mail.example"
        if i % 7 == 0:
            words[3] = "Ox"
        texts.append(" ".join(words))
    texts += [texts[10]] * 60  # copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = brute_force(texts)
    assert {term for _, term in wanted} >= {"li", "ravenholt", "quillfeather"} and ("c.x@mail.example", "ox") not in wanted
    entities = disclosure.entity_rows(docs)
    codes = docs.selectExpr("doc_id", "regexp_extract(text, '[a-z.]+@[a-z]+[.]example', 0) AS mail").where("mail <> ''")
    codes = {r.entity: r.mail for r in codes.join(entities.selectExpr("doc_id", "get(entities, 0).entity AS entity"), "doc_id").collect()}
    found = {(codes[r.entity], r.term): r.share for r in disclosure.revealing_terms(docs, entities).collect()}
    assert found.keys() == wanted.keys() and all(abs(found[key] - share) < 1e-12 for key, share in wanted.items())
    for row in disclosure.find_personal_data(docs).collect():
        text, mails = texts[row.doc_id], set(MAIL.findall(texts[row.doc_id]))
        terms = [term for mail, term in wanted if mail in mails]
        spans = [m.span() for m in re.finditer(r"[^\W\d_]+", text) if m[0].lower() in terms]
        assert [(s.start, s.stop) for s in row.spans if s.kind == "term"] == spans
