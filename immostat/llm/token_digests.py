"""Digests of encoded and decoded texts, to compare vocabularies and detect changed ids between runs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from immostat.llm.bpe import decode, encode
from immostat.llm.tables import documents

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every text, decodes the ids again and returns digests of both."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (batch[i : i + 500] for batch in batches for i in range(0, batch.num_rows, 500))
        for batch in decode(small, ranks_file):
            ids = [hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes() if x.values is not None else b"").hexdigest() for x in batch["ids"]]
            texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch["decoded"]]
            sizes = batch["ids"].value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(ids), pa.array(texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(documents(spark, folder), ranks_file).mapInArrow(digests, SCHEMA)
