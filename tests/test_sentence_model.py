"""The sentence model against one text at a time, and the upsert it feeds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.operators.embed import embed_text, load_sentence_model
from obsflow.plans.anomaly_table import vectorize_anomaly_table
from obsflow.session import read_table


def encode_alone(files, text):
    import onnxruntime
    from tokenizers import Tokenizer

    ids = np.array([Tokenizer.from_str(files["tokenizer.json"].decode()).encode(text).ids])
    model = onnxruntime.InferenceSession(files["model.onnx"])
    feed = {"input_ids": ids, "attention_mask": np.ones_like(ids), "token_type_ids": np.zeros_like(ids)}
    mean = model.run(None, feed)[0][0].mean(axis=0)
    return mean / np.linalg.norm(mean)


def test_batches_give_the_vectors_of_single_texts(spark, sf001):
    encoder = load_sentence_model(read_table(spark, sf001, "encoder_files"))
    texts = ["Heart rate was 120", None, "", "a much longer sentence about the oxygen of a patient at night", "SpO2"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    found = {r["text"]: r["vector"] for r in embed_text(df, "text", encoder).collect()}
    assert found.pop(None) is None
    for text, vector in found.items():
        assert np.allclose(vector, encode_alone(encoder.files.value, text), atol=1e-5)


def test_text_beyond_the_model_is_refused(spark, sf001):
    encoder = load_sentence_model(read_table(spark, sf001, "encoder_files"))
    df = spark.range(1).select(F.repeat(F.lit("heart "), 600).alias("text"))
    with pytest.raises(Exception, match="the sentence model reads 512"):
        embed_text(df, "text", encoder).collect()


def test_missing_model_file_is_refused(spark, sf001):
    with pytest.raises(FileNotFoundError, match="tokenizer.json"):
        load_sentence_model(read_table(spark, sf001, "encoder_files").filter("name = 'model.onnx'"))


def test_upsert_replaces_numbered_points_and_keeps_the_rest(spark, sf001):
    n = read_table(spark, sf001, "critical_vitals").count()
    before = {r["id"]: r for r in read_table(spark, sf001, "anomaly_points").collect()}
    after = {r["id"]: r for r in vectorize_anomaly_table(spark, sf001).collect()}
    assert set(after) == set(range(1, n + 1)) | set(before)
    assert all(after[i] == row for i, row in before.items() if i > n)
    encoder = load_sentence_model(read_table(spark, sf001, "encoder_files"))
    for i in (1, n):
        assert np.allclose(after[i]["vector"], encode_alone(encoder.files.value, after[i]["payload"]["context"]), atol=1e-5)
