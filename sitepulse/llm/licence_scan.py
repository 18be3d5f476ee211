"""Licence scanning: notice phrases and identifier tags found by one automaton, tag expressions evaluated.

Texts are reduced to their lower-case words, in which an Aho-Corasick automaton finds all phrases in one pass. Where it
meets an identifier tag, the expression behind the tag is read from the original text, brought into postfix order by the
shunting-yard algorithm, and evaluated: ``with`` binds a licence to its exception, then ``and``, then ``or``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, by label.
NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons zero": "cc0",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
OPEN_LICENCES = {"mit", "apache", "bsd", "isc", "bsl", "cc0", "cc-by", "0bsd", "unlicense", "zlib", "psf"}

# White space for every ASCII character that is no letter or digit, and lower case for A to Z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
TAG_LINE = re.compile(r"(?i:spdx-license-identifier)[\x20\t]*:[\x20\t]*([^\r\n]*)")
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
STRENGTH = {"or": 1, "and": 2, "with": 3}


def licence_family(identifier: str) -> str:
    """``Apache-2.0`` and ``GPL-3.0-or-later`` without version and scope, in lower case."""
    return re.sub(r"-?v?\d[\d.]*\+?(-(only|or-later|clause.*))?$", "", identifier.lower()) or identifier.lower()


def postfix(expression: str) -> list[str]:
    """Postfix order of the leading licence expression; reading stops where an operand or operator is missing."""
    out, waiting, operand_next = [], [], True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if word in STRENGTH or token == ")":
            if operand_next or (token == ")" and "(" not in waiting):
                break
            while waiting and waiting[-1] != "(" and (token == ")" or STRENGTH[waiting[-1]] >= STRENGTH[word]):
                out.append(waiting.pop())
            if token == ")":
                waiting.pop()
            else:
                waiting.append(word)
                operand_next = True
        elif not operand_next:
            break
        elif token == "(":
            waiting.append(token)
        else:
            out.append(token)
            operand_next = False
    # An operator without its right side is dropped.
    operators = [w for w in reversed(waiting) if w != "("]
    return out + (operators[1:] if operand_next and operators else operators)


def evaluate(expression: str) -> tuple[set[str], bool]:
    """(licence families named, whether the expression can be met by open licences alone)."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix(expression):
        if token.lower() in STRENGTH and token == token.lower():
            (names, right), (others, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((others, left))
            else:
                stack.append((others | names, left and right if token == "and" else left or right))
        else:
            family = licence_family(token)
            stack.append(({family}, family in OPEN_LICENCES))
    return stack[-1] if stack else (set(), False)


@dataclass
class Finding:
    words: int
    places: list[int]  # first word of every base phrase
    base: set[str]
    labels: set[str]
    score: float
    is_open: bool | None


class LicenceScanner:
    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase in {**NOTICES, **BASE_PHRASES, TAG: ""}:
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def scan(self, text: str) -> Finding:
        """Findings in a whole text. The score is 1 with an evaluated tag, 0.8 with notices only, and 0 without either."""
        words = [w for w in text.encode("utf-8", "replace").translate(WORD_BYTES).split(b" ") if w]
        plain = f" {b' '.join(words).decode('latin-1')} "
        places, base, labels, tagged, is_open = [], set(), set(), False, None
        counted, seen = 0, 0
        for end, phrase in self.automaton.iter(plain):
            if phrase in BASE_PHRASES:
                # Spaces up to the phrase's first word number the words; matches come in order of their end.
                counted, seen = counted + plain.count(" ", seen, end), end
                places.append(counted - len(phrase.split()))
                base.add(BASE_PHRASES[phrase])
            elif phrase == TAG:
                tagged = True
            else:
                labels.add(NOTICES[phrase])
        score = 0.8 if base or labels else 0.0
        if tagged:
            for match in TAG_LINE.finditer(text):
                names, can_be_open = evaluate(match[1])
                if names:
                    labels |= names
                    score, is_open = 1.0, can_be_open if is_open is None else is_open and can_be_open
        return Finding(len(words), places, base, base | labels, score, is_open)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence findings per row of ``docs`` (doc_id, text).

    ``is_open`` tells whether all tag expressions can be met by open licences; it is null without a tag. A null text
    counts as empty: no words, no labels, score 0. Repeated rows are returned as often as they come.
    """

    def scan(batches):
        scanner = LicenceScanner()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = scanner.scan(text if isinstance(text, str) else "")
                rows.append(
                    (
                        found.words,
                        len(found.places),
                        min(found.places, default=None),
                        max(found.places, default=None),
                        ",".join(sorted(found.base)),
                        ",".join(sorted(found.labels)),
                        found.score,
                        found.is_open,
                    )
                )
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "is_open"]
            out = pd.DataFrame(rows, columns=names).astype(
                {"first_word": "Int64", "last_word": "Int64", "is_open": "boolean"}
            )
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, is_open boolean"
    )
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(scan, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence findings of every document."""
    return scan_licences(read_table(spark, root, "documents"))
