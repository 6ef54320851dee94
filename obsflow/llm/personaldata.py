"""Find personal data in texts by weak supervision.

Strict patterns find e-mail and IP addresses, card and phone numbers; what they
find is always reported. Looser patterns propose further spans, such as
"name (at) host (dot) org" or a phone number without a country code. Labelers
vote on every span: the strict pattern, a gazetteer of endings and number
ranges, the words before it, and its shape. Expectation-maximisation over all
votes of the corpus estimates how reliable each labeler is, without any
labelled text. A classifier is trained on the resulting probabilities and
decides which of the proposed spans are reported too.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.spans import overlaps
from obsflow.session import fresh_path, ship_library

KINDS = ("email", "ip", "card", "phone")
REPORTED = 0.9  # least probability of a proposed span

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = frozenset("0123456789")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _grown_left(text: str, at: int, least: int, allowed: frozenset) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def find_emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = _grown_left(text, at, end, _LOCAL)
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def find_ips(text: str) -> list[tuple[int, int]]:
    found, end, dots = [], 0, _DOTTED.search(text)
    while dots:
        at = dots.start()
        start = _grown_left(text, at, end, _DIGIT)
        if start == at:
            dots = _DOTTED.search(text, at + 1)
            continue
        end = dots.end()
        parts = [p.lstrip("0") for p in text[start:end].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((start, end))
        dots = _DOTTED.search(text, end)
    return found


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGIT)


def find_cards(text: str) -> list[tuple[int, int]]:
    spans = ((m.span(), _digits(m[0])) for m in _CARD.finditer(text))
    return [span for span, digits in spans if len(digits) <= 19 and passes_luhn(digits)]


def find_phones(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


STRICT = {"email": find_emails, "ip": find_ips, "card": find_cards, "phone": find_phones}

# Proposals begin at a rare sign or are anchored, so that long texts take linear time.
_AT = re.compile(r"[ ]?(?:@|[(\[]at[)\]])[ ]?[A-Za-z0-9-]{1,63}(?:[ ]?(?:\.|[(\[]dot[)\]])[ ]?[A-Za-z0-9-]{1,63})+", re.I)
_LOCAL_PHONE = re.compile(r"(?<![0-9.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")

# Words before a span that speak for or against its kind.
_CUES = {
    "email": re.compile(r"e-?mail|contact|write|reach|courriel|correo", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|client|login", re.I),
    "card": re.compile(r"card|visa|pay|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|telefon|téléphone|teléfono", re.I),
}
_AGAINST = re.compile(r"version|isbn|invoice|order|serial|\bv\.? ?$", re.I)
# Endings of domains that are in wide use.
_ENDINGS = frozenset("com org net edu gov io de fr es uk it nl eu info biz".split())


def _gazetteer(kind: str, span: str) -> int:
    """1 for a known ending or range, -1 for one not in use, 0 for neither."""
    if kind == "email":
        return 1 if re.split(r"[^a-z0-9]+", span.lower().rstrip(")]"))[-1] in _ENDINGS else 0
    if kind == "ip":
        return -1 if span.startswith(("0.", "127.", "255.")) else 0
    if kind == "card":
        return 1 if span[0] in "3456" else -1
    area = _digits(span)[-10:-7]
    return 1 if area[:1] in tuple("23456789") else -1


def _votes(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """A letter for each labeler: y, n, or - where it has no opinion."""
    before, span = text[max(0, start - 40) : start], text[start:end]
    context = 1 if _CUES[kind].search(before) else -1 if _AGAINST.search(before) else 0
    digits = _digits(span)
    shape = -1 if len(digits) > 6 and len(set(digits)) < 3 else 1 if kind == "card" and passes_luhn(digits) else 0
    return "".join("n-y"[1 + v] for v in (1 if strict else 0, _gazetteer(kind, span), context, shape))


def scan_text(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, str, bool]]]:
    """Strict spans in order, and all spans with their votes."""
    strict = [(kind, *span) for kind in KINDS for span in STRICT[kind](text)]
    voted = [(kind, start, end, _votes(text, kind, start, end, True), True) for kind, start, end in strict]
    if "@" in text or "(at)" in text.lower() or "[at]" in text.lower():
        end = 0
        for m in _AT.finditer(text):
            start = _grown_left(text, m.start(), end, _LOCAL)
            if start < m.start():
                voted.append(("email", start, end := m.end(), _votes(text, "email", start, end, False), False))
    voted += [("phone", *m.span(), _votes(text, "phone", *m.span(), False), False) for m in _LOCAL_PHONE.finditer(text)]
    taken = overlaps((start, end) for _, start, end in strict)
    free = [v for v in voted if v[4] or not taken(v[1], v[2])]
    return _in_order(strict), free


def _in_order(spans: list[tuple]) -> list[tuple]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def spans_text(spans: list[tuple]) -> str:
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for two classes. ``votes`` has a row for each
    distinct pattern and a column for each labeler (1, -1, or 0 for none).
    Returns each pattern's probability of being personal data, and for each
    labeler and class how often it votes 1, 0 and -1. A weak prior says that
    labelers are better than chance."""
    prior = np.array([[[4.0, 8.0, 1.0], [1.0, 8.0, 4.0]]] * votes.shape[1])  # labeler, class, vote -1 0 1
    share, rates = 0.5, prior / prior.sum(axis=2, keepdims=True)
    chosen = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, labeler, vote
    p = np.zeros(len(votes))
    for _ in range(rounds):
        log = np.einsum("plv,lcv->pc", chosen, np.log(rates)) + np.log([1 - share, share])
        new = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        weight = np.stack([counts * (1 - new), counts * new])  # class, pattern
        rates = prior + np.einsum("cp,plv->lcv", weight, chosen)
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        if np.abs(new - p).max() < 1e-9:
            break
        p = new
    return new, rates


def train_span_classifier(patterns: pd.DataFrame) -> dict[tuple[str, str], float]:
    """The probability of each kind and vote pattern. ``patterns`` has columns
    kind, votes and n. The classifier is a logistic regression on the kind and
    the votes, fitted to the estimated probabilities."""
    if not len(patterns):
        return {}
    votes = np.array([["n-y".index(c) - 1 for c in v] for v in patterns["votes"]])
    counts = patterns["n"].to_numpy(dtype=float)
    target, _ = estimate_reliabilities(votes, counts)
    kinds = np.array([[k == kind for kind in KINDS] for k in patterns["kind"]], dtype=float)
    x = np.hstack([votes > 0, votes < 0, kinds]).astype(float)
    w, weight = np.zeros(x.shape[1]), np.sqrt(counts)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (weight * (p - target)) + 0.1 * w)
    return dict(zip(zip(patterns["kind"], patterns["votes"]), 1 / (1 + np.exp(-x @ w))))


def _scanned(batches):
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            strict, voted = scan_text(text or "")
            rows.append((doc, spans_text(strict), [f"{k}:{s}:{e}:{v}:{int(sure)}" for k, s, e, v, sure in voted]))
        yield pd.DataFrame(rows, columns=["doc_id", "base", "voted"]).astype({"doc_id": "Int64"})


def _reported(model: dict[tuple[str, str], float]):
    def report(batches):
        for batch in batches:
            rows = []
            for doc, base, voted in zip(batch["doc_id"].astype("Int64"), batch["base"], batch["voted"]):
                split = [v.split(":") for v in voted]
                spans = [(k, int(s), int(e)) for k, s, e, votes, sure in split if sure == "1" or model[k, votes] >= REPORTED]
                kinds = [part.split(":")[0] for part in base.split(",")]
                rows.append((doc, *map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), spans_text(_in_order(spans))))
            yield pd.DataFrame(rows, columns=_COLUMNS).astype({"doc_id": "Int64"})

    return report


_COLUMNS = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
_SCHEMA = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the number of strict spans of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` of their
    list, and ``spans``, the list of all reported spans as ``kind:start:end``
    in code points, comma-joined.

    A null text is empty and has no spans. Repeated rows are scanned each;
    other columns are ignored. Each text is read once.
    """
    spark = docs.sparkSession
    ship_library(spark)
    path = fresh_path(spark, "spans")
    docs.select("doc_id", "text").mapInPandas(_scanned, "doc_id bigint, base string, voted array<string>").write.parquet(path)
    scanned = spark.read.parquet(path)
    part = F.split("v", ":")
    patterns = scanned.select(F.explode("voted").alias("v")).groupBy(part[0].alias("kind"), part[3].alias("votes")).agg(F.count(F.lit(1)).alias("n"))
    model = train_span_classifier(patterns.orderBy("kind", "votes").toPandas())  # at most 3^4 patterns a kind
    return scanned.mapInPandas(_reported(model), _SCHEMA)


def mask_text(text: str, spans: str) -> str:
    """The text with each listed span replaced by its kind in brackets.
    Overlapping spans are masked as one, named for the first."""
    parts, at = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= at:
            parts += [text[at : int(start)], f"[{kind}]"]
        at = max(at, int(end))
    return "".join(parts) + text[at:]
