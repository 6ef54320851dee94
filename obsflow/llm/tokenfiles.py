"""Token ids of documents in seekable Zstandard files.

A file holds one independent Zstandard frame per document, with its ids as
little-endian unsigned 32-bit integers; then a skippable frame with the
documents' ids (64-bit, the least value for null); then a seek table in the
public seekable format: compressed size, plain size and checksum of each frame
(the low half of XXH64). Any Zstandard tool decompresses the file; a reader
that looks for single documents reads the table and only their frames.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import fresh_path, ship_library

END_ID = 0
_TABLE, _IDS, _SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
_NULL = -(2**63)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    def __init__(self, stream):
        self.stream, self.entries, self.docs = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), _checksum(ids)))
        self.docs.append(_NULL if doc_id is None else doc_id)

    def close(self) -> None:
        docs = np.array(self.docs, dtype="<i8").tobytes()
        self.stream.write(struct.pack("<II", _IDS, len(docs)) + docs)
        self.entries.append((len(docs) + 8, 0, _checksum(b"")))
        table = np.array(self.entries, dtype=_ENTRY).tobytes()
        self.stream.write(struct.pack("<II", _TABLE, len(table) + 9) + table)
        self.stream.write(struct.pack("<IBI", len(self.entries), 0x80, _SEEKABLE))
        self.stream.close()


class TokenFile:
    """Reads documents from an open, seekable file. Raises ValueError if the
    file is not whole or a frame does not match its checksum."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.seek(0, 2)
        count, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        self.entries = np.frombuffer(self._read(size - 9 - count * _ENTRY.itemsize, count * _ENTRY.itemsize), dtype=_ENTRY)
        self.starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        self.docs = np.frombuffer(self._read(int(self.starts[-1]) + 8, int(self.entries["packed"][-1]) - 8), dtype="<i8")

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at a position in the file."""
        entry = self.entries[position]
        data = zstandard.ZstdDecompressor().decompress(self._read(int(self.starts[position]), int(entry["packed"])))
        if len(data) != entry["plain"] or _checksum(data) != entry["check"]:
            raise ValueError(f"frame {position} is damaged")
        return np.frombuffer(data, dtype="<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Token ids of the documents with an id; other frames are not read."""
        return [self.ids(int(k)) for k in np.flatnonzero(self.docs == doc_id)]


_OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_BETWEEN = re.compile(r"(?<=\S)(?= \S)")
_MAX_PIECES = 1_000_000
_SPACE = "\u0120"  # how byte-level vocabularies write a space


class PieceEncoder:
    """Encodes texts by a byte-level BPE tokenizer that splits before a space
    between two words, as all with the usual split pattern do. Pieces between
    such places are encoded once and remembered, up to a number of pieces.

    A text's new words go to the tokenizer as one string, as a call for each
    costs more than the encoding. The ids are cut where one starts with a space.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        words = [p for p in pieces if p[:1] == " " and len(p.split()) == 1 and not (p[1:2].isspace() or p[-1].isspace())]
        found = {}
        if len(words) > 1:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = [*(np.flatnonzero(self.starts_word[ids])[1:] * 4).tolist(), len(ids) * 4]
            data, start = ids.tobytes(), 0
            for word, end in zip(words, ends, strict=True):
                found[word] = data[start:end]
                start = end
        others = [p for p in pieces if p not in found]
        for piece, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else []):
            found[piece] = np.array(encoded.ids, dtype="<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or _OTHER_SPACE.search(text):
            pieces = _BETWEEN.split(text)
        else:
            first, *others = text.split(" ")
            pieces = [first, *map(" ".__add__, others)]
        known = self.known
        new = [piece for piece in set(pieces) if piece not in known]
        if new:
            if len(known) > _MAX_PIECES:  # common words are known by then; the rest is for this text only
                known = {piece: known[piece] for piece in set(pieces) if piece in known}
            known.update(self._encode_new(new))
        return b"".join(map(known.__getitem__, pieces))


_encoders: dict[int, PieceEncoder] = {}  # one for each tokenizer, kept while a Python worker lives


def _encoder(tokenizer_json: str) -> PieceEncoder:
    name = zlib.crc32(tokenizer_json.encode())
    if name not in _encoders:
        _encoders[name] = PieceEncoder(tokenizer_json)
    return _encoders[name]


def _open(path: str):
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> DataFrame:
    """Write the documents' ids, each ended by ``end_id``, to files in a new
    folder, in order of ``doc_id``. Returns the files in that order:
    ``file``, ``n_docs``, ``n_tokens`` and ``start``, the ids in files before.

    A null text is empty and has the end id alone. Null ids come first, rows
    with equal ids follow each other by text. A task that runs again writes a
    file of its own; only files of tasks that ended are listed.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    folder = f"{path.rstrip('/')}/files"

    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        encoder = writer = first = None
        tokens = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if writer is None:
                    encoder, first, name = _encoder(tokenizer.value), None if doc is pd.NA else doc, f"{folder}/{uuid.uuid4().hex}.ids.zst"
                    store, place = _open(name)
                    store.create_dir(os.path.dirname(place), recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(place, compression=None))
                ids = encoder.encode(text or "") + end
                writer.add(None if doc is pd.NA else int(doc), ids)
                tokens += len(ids) // 4
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"first": pd.array([first], dtype="Int64"), "file": [name], "n_docs": [len(writer.docs)], "n_tokens": [tokens]})

    written = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(write, "first bigint, file string, n_docs bigint, n_tokens bigint")
    )
    written.write.parquet(f"{path.rstrip('/')}/list")
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    listed = spark.read.parquet(f"{path.rstrip('/')}/list")
    return listed.select("file", "n_docs", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def _summaries(batches):
    for batch in batches:
        for name, start in zip(batch["file"], batch["start"]):
            store, place = _open(name)
            with store.open_input_file(place) as stream:
                file, rows = TokenFile(stream), []
                for k, doc in enumerate(file.docs.tolist()):
                    ids = file.ids(k)
                    rows.append((None if doc == _NULL else doc, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})


def token_index(files: DataFrame) -> DataFrame:
    """What the files hold, read from them: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` with the end id, and ``ids_crc32``."""
    ship_library(files.sparkSession)
    return files.repartition(max(1, files.count())).mapInPandas(_summaries, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encode_corpus(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents to token files in the session's shared work folder
    and return their index, read back from the files."""
    return token_index(write_token_files(docs, tokenizer_file, fresh_path(docs.sparkSession, "tokens")))
