"""Sentence encoders behind one interface.

``HashingEncoder`` runs entirely as Spark expressions (see
:mod:`obsflow.functions.hashing`). ``SentenceModelEncoder`` runs an ONNX
export of a MiniLM-style sentence model (mean pooling, L2 normalisation) in an
iterator pandas UDF: each task loads the model once and encodes Arrow batches.
It needs the ``onnxruntime`` and ``tokenizers`` packages on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.hashing import ENCODER_NAME, hashed_vector
from obsflow.schemas import VECTOR_DIM

MODEL_FILES = ("model.onnx", "tokenizer.json")
MAX_MODEL_BYTES = 1 << 30


@dataclass(frozen=True)
class HashingEncoder:
    dim: int = VECTOR_DIM

    @property
    def name(self) -> str:
        return f"{ENCODER_NAME}-{self.dim}"

    def vector(self, text: Column) -> Column:
        return hashed_vector(text, self.dim)


@dataclass(frozen=True)
class SentenceModelEncoder:
    """A sentence model in ONNX form, e.g. all-MiniLM-L6-v2, whose files are
    broadcast to the executors. A null text has a null vector; a text of more
    than ``max_tokens`` tokens is an error, as the model cannot read all of it."""

    files: Broadcast
    dim: int = VECTOR_DIM
    max_tokens: int = 512
    batch_size: int = 64
    name: str = "all-MiniLM-L6-v2"

    def vector(self, text: Column) -> Column:
        files, max_tokens, batch_size = self.files, self.max_tokens, self.batch_size

        @F.pandas_udf("array<float>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            import onnxruntime
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(files.value["tokenizer.json"].decode("utf-8"))
            tokenizer.no_truncation()
            tokenizer.enable_padding()
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1  # Spark runs a task per core
            model = onnxruntime.InferenceSession(files.value["model.onnx"], options, providers=["CPUExecutionProvider"])
            wanted = {i.name for i in model.get_inputs()}
            for texts in batches:
                known = texts.dropna()
                vectors = []
                for start in range(0, len(known), batch_size):
                    tokens = tokenizer.encode_batch(known.iloc[start : start + batch_size].tolist())
                    ids = np.array([t.ids for t in tokens], dtype=np.int64)
                    if ids.shape[1] > max_tokens:
                        raise ValueError(f"a text has {ids.shape[1]} tokens; the sentence model reads {max_tokens}")
                    mask = np.array([t.attention_mask for t in tokens], dtype=np.int64)
                    feed = {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}
                    hidden = model.run(None, {k: v for k, v in feed.items() if k in wanted})[0]
                    pooled = (hidden * mask[:, :, None]).sum(axis=1) / np.maximum(mask.sum(axis=1, keepdims=True), 1)
                    pooled /= np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)
                    vectors.extend(pooled.astype(np.float32))
                yield pd.Series(vectors, index=known.index, dtype=object).reindex(texts.index).where(texts.notna(), None)

        return encode(text)


def load_sentence_model(files: DataFrame) -> SentenceModelEncoder:
    """The encoder held by rows of ``name`` and ``content``: ``model.onnx`` and
    ``tokenizer.json``, of at most 1 GB in all."""
    rows = files.filter(F.col("name").isin(*MODEL_FILES)).select("name", "content")
    size = rows.agg(F.sum(F.length("content"))).first()[0] or 0
    if size > MAX_MODEL_BYTES:
        raise ValueError(f"the sentence model has {size} bytes, over {MAX_MODEL_BYTES}")
    found = {r["name"]: bytes(r["content"]) for r in rows.collect()}
    missing = set(MODEL_FILES) - set(found)
    if missing:
        raise FileNotFoundError(f"sentence model files missing: {', '.join(sorted(missing))}")
    return SentenceModelEncoder(files.sparkSession.sparkContext.broadcast(found))


def embed_text(df: DataFrame, col: str, encoder, out: str = "vector") -> DataFrame:
    """Add the encoder's vector of ``col``."""
    return df.withColumn(out, encoder.vector(F.col(col)))
