"""Token counts kept in a cache that is keyed by digests of text and tokenizer.

Only texts whose digest the cache lacks are encoded, each once however many
documents share it, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfold.llm.staging import new_folder
from newsfold.llm.words import slices

#: Bytes of text that a tokenizer encodes in one call.
CALL = 1 << 18
CACHE = "tokenizer string, digest string, n_tokens bigint"


def _counter(name: str, data: bytes):
    """A function from texts to their numbers of tokens, without begin, end or padding."""
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(data.decode())
    model.no_padding()
    model.no_truncation()
    return lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]


def _encode(batches: Iterator[pa.RecordBatch], name: str, model) -> Iterator[pa.RecordBatch]:
    count = _counter(name, model.value)
    for batch in slices(batches, "text", CALL):
        counts = count(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs(doc_id, text, ...)``.

    ``tokenizer`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece, readable on the driver. ``cache`` is a
    folder of counts that may serve many runs and tokenizer versions; without
    one the run starts its own. Texts are counted whole and as they are,
    since white space and case change the tokens; null counts as empty.
    Repeated rows and null ids keep their rows. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        data = file.read()
    version = hashlib.sha256(data).hexdigest()
    cache = cache or new_folder(spark, "token-counts")
    # Runs write to folders of their own: a job that ends cleans up the folder it wrote to.
    own = f"{cache}/run={uuid.uuid4().hex}"
    spark.createDataFrame([], CACHE).write.parquet(f"{own}-start")

    def known() -> DataFrame:
        counts = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == version)
        # Two runs may have added the same text at the same time.
        return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"))
    # One text for each digest leaves a map task, so a text with very many copies stays small.
    misses = texts.groupBy("digest").agg(F.first("text").alias("text"))
    before = known()
    if not before.isEmpty():
        misses = misses.join(before, "digest", "left_anti")
    encode = partial(_encode, name=tokenizer, model=spark.sparkContext.broadcast(data))
    counted = misses.select("digest", "text").mapInArrow(encode, "digest string, n_tokens bigint")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.parquet(own)

    rows = docs.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    missing = F.raise_error(F.concat(F.lit("no token count in the cache for text "), "digest")).cast("long")
    return rows.join(known(), "digest", "left").select("doc_id", "n_bytes", F.coalesce("n_tokens", missing).alias("n_tokens"))
