"""Find secrets in texts by patterns and by how badly they compress.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings; what they find is always reported. Other strings near
words such as "auth" or "credential" are measured: a Zstandard compressor,
primed with a dictionary of common identifiers, compresses the surrounding text
with and without the string. Names and repeated values add few bytes, while
random keys add nearly all of theirs and are reported as novel. A run of such
strings, like the lines of a private key, is followed to its end.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from obsflow.llm.spans import overlaps
from obsflow.session import ship_library

KINDS = ("assign", "access", "hex", "novel")
CONTEXT = 1000  # characters on each side of a string that it is compared with
NEAR = 60  # characters between a sensitive word, or the string before, and the string's start
LEAST_LENGTH = 16
NOVELTY = 0.55  # least share of a string's bytes that it adds
WORD_NOVELTY = 0.62  # the same for strings without a digit, which are often names; about 1% of random ones of 16 letters add less

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE_WORDS = (*_ASSIGN_WORDS, "auth", "bearer", "credential", "private key", "private_key", "passphrase", "signature", "access key", "access_key")
_SENSITIVE = re.compile("|".join(_SENSITIVE_WORDS), re.I | re.A)
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH)
_LAST_LINE = re.compile(r"\s{1,20}([A-Za-z0-9+/]{1,%d}={0,2})\s{1,20}-----END" % (LEAST_LENGTH - 1))  # of a key block

# Identifiers and literals that code is full of; strings made of them are no secrets.
_IDENTIFIERS = """
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 xxxxxxxx example placeholder changeme your_token_here
application configuration environment authentication authorization Authorization Bearer Content-Type content-length client_id
client_secret access_token refresh_token session_id user_name username password secret_key private_key public_key api_key apiKey
getElementById addEventListener constructor prototype undefined function return import export default interface implements
exception controller repository service manager factory provider component request response connection database transaction
certificate signature algorithm localhost https://www. http:// .com/ /usr/local/bin /home/user production development staging
"""


def _primed() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(_IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def novelty(compressor: zstandard.ZstdCompressor, around: str, string: str) -> float:
    """The share of a string's bytes that it adds to the compressed text around it."""
    context = around.encode("utf-8", "surrogatepass")
    more = len(compressor.compress(context + string.encode())) - len(compressor.compress(context))
    return more / len(string)


def find_secrets(text: str, compressor: zstandard.ZstdCompressor) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans of the patterns, and novel strings beside them."""
    lower, base = text.lower(), []
    if any(word in lower for word in _ASSIGN_WORDS):
        base += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    base += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    base += [("hex", *m.span()) for m in _HEX.finditer(text)]
    base.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    novel, seen = [], 0
    if any(word in lower for word in _SENSITIVE_WORDS):
        taken = overlaps((start, end) for _, start, end in base)
        for word in _SENSITIVE.finditer(text):
            seen, near = max(seen, word.end()), word.end() + NEAR
            while seen <= near and (start := _STRING.search(text, seen, near + LEAST_LENGTH)):
                m = _STRING.match(text, start.start())  # all of it; the search ends where no string may begin
                seen, near = m.end(), m.end() + NEAR
                around = text[max(0, m.start() - CONTEXT) : m.start()] + text[m.end() : m.end() + CONTEXT]
                least = NOVELTY if any(c.isdigit() for c in m[0]) else WORD_NOVELTY
                if not taken(*m.span()) and novelty(compressor, around, m[0]) >= least:
                    novel.append(("novel", *m.span()))
                    if rest := _LAST_LINE.match(text, m.end()):
                        novel.append(("novel", *rest.span(1)))
    return base, novel


def _scanned(batches):
    compressor = _primed()
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            base, novel = find_secrets(text or "", compressor)
            kinds = [s[0] for s in base]
            listed, every = (",".join(f"{k}:{s}:{e}" for k, s, e in spans) for spans in (base, sorted(base + novel, key=lambda s: (s[1], KINDS.index(s[0])))))
            rows.append((doc, *map(kinds.count, KINDS[:3]), hashlib.sha256(listed.encode()).hexdigest(), every))
        yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]).astype({"doc_id": "Int64"})


def secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the number of spans of each pattern
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` of their list, and
    ``spans``, the list of all spans, novel strings included, as
    ``kind:start:end`` in code points, comma-joined.

    A null text is empty and has no spans. Repeated rows are scanned each;
    other columns are ignored.
    """
    ship_library(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(
        _scanned, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )
