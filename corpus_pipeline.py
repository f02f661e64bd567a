"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` stores
it and hands it to the next one. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import language, mixing, ngram_join, packing, secrets
from hirelake.llm.tables import bounded, read, stored, with_small_batches
from hirelake.session import checkpoint_root

#: A byte of a document may cost so many bits at most. Prose in a learned language costs 2 to 3, another script over 10.
MOST_BITS = 6.0


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents without letters and those that no learned language explains; writes the language found to ``lang``."""
    with_small_batches(spark)
    model = language.train(docs)
    found = docs.withColumn("_found", language.identified(model, spark, "text"))
    found = found.where((F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.bits") <= MOST_BITS))
    return found.withColumn("lang", F.col("_found.lang")).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    with_small_batches(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = stored(ngram_join.near_duplicate_groups(keyed, id_column="_key"))
    gone = stored(groups.where("_key != component_id").select("_key").distinct())
    kept = keyed.join(bounded(gone), "_key", "left_anti")
    # Rows with the same id and text have one key; of these, too, one stays.
    repeated = bounded(stored(groups.groupBy("_key").count().where("count > 1").select("_key")))
    once = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.join(repeated, "_key", "left_anti").unionByName(once).drop("_key")


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes ``[secret]`` over the secrets in each text."""
    with_small_batches(spark)
    clean = docs.withColumn("text", secrets.redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of scarce sources, up to twice, in favour of more even weights."""
    return mixing.mix(docs).drop("mix")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of at most 4096."""
    with_small_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is stored in the session's shared folder."""
    docs, root = read(spark, folder, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
