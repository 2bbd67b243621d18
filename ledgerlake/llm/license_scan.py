"""Licence scans with one Aho-Corasick automaton.

The automaton finds notice phrases and identifier tags in the normalised words
of a text.  What follows a tag is a licence expression; a shunting-yard parser
turns it into postfix order and evaluates its AND, OR and WITH operators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    phrase: str
    label: str
    free: bool


#: Phrases whose places are counted one by one.
BASE_NOTICES = (
    Notice("cc by", "cc-by", True),
    Notice("general public license", "gpl", True),
    Notice("all rights reserved", "reserved", False),
)

#: Further phrases that only add labels.
MORE_NOTICES = (
    Notice("mit license", "mit", True),
    Notice("apache license", "apache", True),
    Notice("mozilla public license", "mpl", True),
    Notice("bsd license", "bsd", True),
    Notice("redistribution and use in source and binary forms", "bsd", True),
    Notice("permission is hereby granted free of charge", "mit", True),
    Notice("creative commons attribution", "cc-by", True),
    Notice("cc by nc", "cc-by-nc", False),
    Notice("cc by nd", "cc-by-nd", False),
    Notice("cc by sa", "cc-by-sa", True),
    Notice("public domain", "public-domain", True),
    Notice("no part of this publication may be reproduced", "reserved", False),
)

TAG = "spdx license identifier"

#: Licence identifiers, by prefix, under which a text may be reused.
FREE_IDENTIFIERS = ("mit", "apache-", "bsd-", "isc", "mpl-", "gpl-", "lgpl-", "agpl-", "cc0-", "cc-by-1", "cc-by-2",
                    "cc-by-3", "cc-by-4", "cc-by-sa-", "unlicense", "zlib")

_TO_WORDS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
                  for b in range(256))
_TAG_TEXT = re.compile(r"SPDX[^A-Za-z0-9]+License[^A-Za-z0-9]+Identifier[^A-Za-z0-9(\n]*([^\n]*)", re.I | re.A)
_PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str]:
    """Licence expression in postfix order.  Reading stops where the text no
    longer continues an expression; an open bracket closes there.  Only a name
    can follow WITH."""
    out, operators, want_name = [], [], True
    for part in _PART.findall(expression.lower()):
        if part == "(" and want_name and operators[-1:] != ["with"]:
            operators.append(part)
        elif part == ")" and not want_name and "(" in operators:
            while (top := operators.pop()) != "(":
                out.append(top)
        elif part in _PRECEDENCE and not want_name:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[part]:
                out.append(operators.pop())
            operators.append(part)
            want_name = True
        elif want_name and part not in _PRECEDENCE and part not in "()":
            out.append(part)
            want_name = False
        else:
            break
    if want_name and operators:  # an operator without a right side
        while operators and operators[-1] in ("(", *_PRECEDENCE) and want_name:
            want_name = operators.pop() == "("
    return out + [x for x in reversed(operators) if x != "("]


def evaluate(expression: str) -> tuple[list[str], bool]:
    """Licence names of an expression and whether it allows reuse: OR needs
    one side that does, AND both; an exception after WITH keeps the licence's
    own value."""
    names, stack = [], []
    for part in to_postfix(expression):
        if part in _PRECEDENCE:
            (right, right_name), (left, left_name) = stack.pop(), stack.pop()
            if part == "with":
                names.remove(right_name)
                stack.append((left, left_name))
            else:
                stack.append((left or right if part == "or" else left and right, ""))
        else:
            names.append(part)
            stack.append((part.startswith(FREE_IDENTIFIERS), part))
    return names, bool(stack) and stack[-1][0]


def notice_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    by_phrase = {}
    for kind, notices in (("base", BASE_NOTICES), ("more", MORE_NOTICES)):
        for notice in notices:
            by_phrase[notice.phrase] = (kind, notice)
    by_phrase[TAG] = ("tag", None)
    for phrase, value in by_phrase.items():
        found.add_word(f" {phrase} ", value)
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """Licence notices of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, verdicts, tagged = [], set(), set(), [], False
    for end, (kind, notice) in automaton.iter(line):
        if kind == "tag":
            tagged = True
            continue
        labels.add(notice.label)
        verdicts.append(notice.free)
        if kind == "base":
            base.add(notice.label)
            places.append(end - len(notice.phrase) - 1)
    for expression in _TAG_TEXT.findall(text) if tagged else ():
        names, free = evaluate(expression)
        labels.update(names)
        verdicts += [free] * bool(names)
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": line.count(" ", 0, min(places)) if places else None,
        "last_word": line.count(" ", 0, max(places)) if places else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
        "score": verdicts.count(False) / len(verdicts) if verdicts else 0.0,
    }


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                     ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = notice_automaton()
    for batch in batches:
        rows = [{"doc_id": i.as_py(), **scan(text.as_py(), automaton)} for i, text in zip(*batch.columns, strict=True)]
        yield pa.RecordBatch.from_pylist(rows, _RESULT)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every whole text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  Returns one row per row of `docs`: `doc_id`, `n_words`,
    `n_base` (places of the base phrases), `first_word` and `last_word` (their
    smallest and largest start, counted in words, else null), `base_labels`,
    `labels` (all notices and identifiers) and `score`, the share of the text's
    notices that forbid reuse (0 without notices).  Null and empty texts have
    no words; null and repeated ids pass through; other columns are ignored.
    """
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_scan_batches, schema)
