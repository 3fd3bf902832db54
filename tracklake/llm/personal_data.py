"""Personal data in texts: exact patterns, and a span classifier trained without labels.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Whatever else looks like an identifier - a long number, a written-out
address, a quoted credential - is a candidate.  Labelers vote on every candidate:
patterns, lists of known prefixes and endings (gazetteers), and the words around
it.  None of them is right all the time.  Expectation maximisation over the votes
of all candidates estimates how reliable each one is, and a logistic regression
learns from the resulting probabilities to judge a span by its features.

Votes follow from a span's features, which are bits, so the corpus is reduced to
counts of their combinations, at most 1,024 rows however many documents there are.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

_DIGIT = re.compile("[0-9]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates, by the kind they get if they are found to be personal.
_NUMBER = re.compile(r"(?<![\w.,-])[(+]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-]|[.,][0-9])")
_WRITTEN = re.compile(r"(?<!\w)[\w.+-]{1,64} ?(?:\[at\]|\(at\)|\{at\}| at (?=[\w-]{1,63} (?:dot|punto|punkt|point) )) ?[\w-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)| dot | punto | punkt | point ) ?[\w-]{2,63}){1,4}(?!\w)", re.I)
_WRITTEN_HINT = re.compile(r"[\[({]at[\])}]| (?:dot|punto|punkt|point) ", re.I)
_CREDENTIAL = re.compile(r"(?<=[=:\"' ])[A-Za-z0-9_/+-]{20,200}(?![\w/+-])")

# Words that stand before personal data, or before other numbers, in the languages of the corpus.
_NEAR = re.compile(r"\b(?:phone|tel|telephone|mobile|fax|call|card|visa|mastercard|iban|account|ssn|passport|mail|e-mail|email|contact|token|secret|password|passwd|api_key|apikey|key|teléfono|tarjeta|correo|cuenta|contraseña|téléphone|carte|courriel|compte|telefon|karte|konto|kennwort|passwort)\b", re.I)
_OTHER = re.compile(r"(?:\b(?:version|isbn|issn|doi|page|pages|vol|no|section|license|licence|copyright|year|years|total|price|seite|año|página|prix|preis)\b\W{0,3}|(?<![\W_])[ ]?[$€£§]\s?)$", re.I)
# First digits of payment cards, calling codes of countries, and endings of hosts.
_KNOWN = {
    "card": re.compile(r"^(?:3[04678]|4|5[0-5]|2[2-7]|6[0245])"),
    "phone": re.compile(r"^[(+]*(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"),
    "email": re.compile(r"\b(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|it|nl|ch|at|be|us|mx|ar)$", re.I),
}
_AMOUNT = re.compile(r"[0-9]{1,3}(?:[., ][0-9]{3})+|[0-9]+\.[0-9]+|(?:19|20)[0-9]{2}[-./ ]?[01][0-9][-./ ]?[0-3][0-9](?:[ -]?[0-9]{2,6})?|([0-9])\1+")

FEATURES = ("card", "phone", "credential", "shaped", "known", "near", "other", "plain", "grouped")
_EXACT = 1 << len(FEATURES)  # set for spans of the exact patterns; the classifier doesn't see it
_ROUNDS = 50


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the four exact patterns, by kind and start; each is searched on its own."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = _local_start(text, end, at) if domain else at
        if start < at:
            spans.append(("email", start, domain.end()))
            end = domain.end()
        at = text.find("@", max(at + 1, end))
    if not _DIGIT.search(text):
        return spans
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _local_start(text: str, end: int, at: int) -> int:
    """Where the part of an address before its ``at`` starts, ``end`` at the earliest."""
    while at > end:
        piece = text[max(end, at - 256) : at]
        found = _LOCAL.match(piece[::-1])
        at -= found.end() if found else 0
        if not found or found.end() < len(piece):
            break
    return at


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what else looks like an identifier, apart from ``base`` and from each other, by start."""
    found = []
    if _DIGIT.search(text):
        for match in _NUMBER.finditer(text):
            found.append(("card" if len(_digits(match[0])) >= 13 else "phone", *match.span()))
        for match in _CREDENTIAL.finditer(text):
            if _DIGIT.search(match[0]) and re.search("[A-Za-z]", match[0]):
                found.append(("credential", *match.span()))
    if _WRITTEN_HINT.search(text):
        found += [("email", *match.span()) for match in _WRITTEN.finditer(text)]
    apart, last = [], 0
    taken = sorted((start, end) for _, start, end in base)
    for span in sorted(found, key=lambda span: (span[1], -span[2])):
        near = bisect.bisect_left(taken, (span[2], 0))  # spans of ``base`` that start before this one ends
        if span[1] >= last and all(end <= span[1] for _, end in taken[max(0, near - len(KINDS)) : near]):
            apart.append(span)
            last = span[2]
    return apart


def features(text: str, span: tuple[str, int, int]) -> int:
    """``FEATURES`` of a span, a bit each."""
    kind, start, end = span
    part, before = text[start:end], text[max(0, start - 40) : start]
    plain = kind != "ip" and bool(_AMOUNT.fullmatch(part))
    grouped = bool(re.search(r"[ ().-]", part))
    shaped = {
        "card": len(_digits(part)) in (15, 16),
        "phone": part[0] in "+(" or (grouped and len(_digits(part)) >= 9 and bool(re.search("[0-9]{3}", part))),
        "credential": len(set(part)) >= 10,
    }.get(kind, True)
    known = kind not in _KNOWN or bool(_KNOWN[kind].search(part))
    near, other = bool(_NEAR.search(before)), bool(_OTHER.search(before))
    found = [kind == "card", kind == "phone", kind == "credential", shaped and not plain, known, near, other, plain, grouped]
    return sum(bit << i for i, bit in enumerate(found))


def votes(found: np.ndarray) -> np.ndarray:
    """What the labelers say of spans with these features: 1 personal, -1 other, 0 nothing.

    They are the exact patterns, the shape, the lists of known prefixes and
    endings, the words before the span, and the look of an amount or a date.
    """
    bit = dict(zip((*FEATURES, "exact"), np.asarray(found) >> np.arange(len(FEATURES) + 1)[:, None] & 1, strict=True))
    listed = np.where(bit["credential"] == 1, 0, 2 * bit["known"] - 1)
    context = np.where(bit["near"] == 1, 1, -bit["other"])
    return np.stack([bit["exact"], 2 * bit["shaped"] - 1, listed, context, -bit["plain"]], 1)


@dataclass(frozen=True)
class SpanModel:
    """How reliable each labeler is, and the weights of the span classifier, the last for all spans."""

    reliability: np.ndarray
    weights: np.ndarray

    def score(self, found: np.ndarray) -> np.ndarray:
        """Probabilities that spans with these features are personal."""
        return 1 / (1 + np.exp(-_bits(found) @ self.weights))

    def found(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``spans`` of every row of ``docs``; a null text has none.

        Spans of the exact patterns come first (``base``), by kind and start.  The
        classifier adds candidates that do not touch them.  Offsets count code points.
        """
        accepted = {int(x) for x in np.flatnonzero(self.score(np.arange(_EXACT)) >= 0.5)}

        def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for text in batch.column(1):
                    text = text.as_py() or ""
                    base = base_spans(text)
                    more = [span for span in candidates(text, base) if features(text, span) in accepted]
                    rows.append([
                        {"kind": kind, "start": start, "end": end, "base": exact}
                        for found, exact in ((base, True), (more, False))
                        for kind, start, end in found
                    ])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(_SPAN))], names=["doc_id", "spans"])

        return _texts(docs).mapInArrow(spans, f"doc_id bigint, spans {SPANS}")


def fitted(docs: DataFrame) -> SpanModel:
    """Learn from all candidates in ``docs`` (``text``) which of them are personal; no labels are needed."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                found += [features(text, span) | _EXACT for span in base] + [features(text, span) for span in candidates(text, base)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["found"])

    rows = _texts(docs).mapInArrow(described, "found bigint").groupBy("found").count().collect()
    found, counts = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 2).T
    right = reliabilities(votes(found), counts)
    # One imagined span for each combination, so that features the corpus lacks follow the labelers too.
    found, counts = np.r_[found, np.arange(_EXACT)], np.r_[counts, np.ones(_EXACT)]
    return SpanModel(right, _logistic(_bits(found), likely_personal(votes(found), right), counts))


def likely_personal(cast: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How likely spans with these votes are personal, given how often each labeler is right."""
    return 1 / (1 + np.exp(-cast @ np.log(right / (1 - right))))


def reliabilities(cast: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes, by expectation maximisation.

    ``cast`` has rows of votes, and each occurs ``counts`` times.  Labelers count as
    right in 7 of 10 votes at first, are never taken to be worse than chance, and
    keep ten imagined votes, so that one that hardly votes doesn't become certain.
    """
    right = np.full(cast.shape[1], 0.7)
    voted = np.abs(cast) * counts[:, None]
    for _ in range(_ROUNDS):
        personal = likely_personal(cast, right)[:, None]
        agreed = np.where(cast > 0, personal, 1 - personal) * voted
        right = np.maximum((agreed.sum(0) + 7) / (voted.sum(0) + 10), 0.5)
    return right


def _bits(found: np.ndarray) -> np.ndarray:
    return np.c_[found[:, None] >> np.arange(len(FEATURES)) & 1, np.ones(len(found))].astype(float)


def _logistic(inputs: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights by Newton's method, drawn slightly to 0 so that they exist for any data."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(_ROUNDS):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (guess - target)) + weights
        bend = (inputs * (counts * guess * (1 - guess))[:, None]).T @ inputs + np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
