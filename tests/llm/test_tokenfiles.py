"""Token files: exact round trip against the tokenizer itself."""

import io
import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from obsflow.llm.tokenfiles import PieceEncoder, TokenFile, TokenFileWriter, encode_corpus

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "  a  b ", "a\n b \n\n c", "tab\t x", "x  y 　z", "it's  don't 'll", "<|endoftext|> a <|endoftext|>",
    "1 234 5,6", "日本 語 é 🙂 🙂", "a \x1c b\x1f c", "word " * 3000, "  x", " lead", "trail ",
]


def plain(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [np.array([*e.ids, 0], dtype="<u4") for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_give_the_same_ids():
    encoder = PieceEncoder(open(FILE, encoding="utf-8").read())
    for text, ids in zip(ODD, plain(ODD)):
        assert encoder.encode(text) == ids[:-1].tobytes(), repr(text)


def test_file_reads_single_documents_and_notices_damage():
    buffer = io.BytesIO()
    buffer.close = lambda: None
    writer = TokenFileWriter(buffer)
    ids = [np.arange(n, dtype="<u4") for n in (5, 0, 9000)]
    for doc, x in zip((7, None, 9), ids):
        writer.add(doc, x.tobytes())
    writer.close()
    file = TokenFile(buffer)
    assert [list(x) for x in file.find(9)] == [list(ids[2])] and file.find(8) == []
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(buffer.getvalue()), read_across_frames=True).read()
    assert whole == b"".join(x.tobytes() for x in ids)
    buffer.getbuffer()[int(file.starts[2]) + 40] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        file.find(9)


def test_corpus_round_trip(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in encode_corpus(docs, FILE).collect())
        start, want = 0, []
        for (doc, _), ids in zip(rows, plain([t for _, t in rows])):
            want.append((start, doc, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert got == want
    assert encode_corpus(docs.limit(0), FILE).count() == 0
