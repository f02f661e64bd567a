"""The operators applied to the tables of a corpus folder, each to its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import collocations, language, licenses, mixing, neighbours, ngram_join, packing, quality, secrets, toxicity, url_filter, warc
from hirelake.llm.tables import read, with_small_batches
from hirelake.session import checkpoint_root

#: The crawl's rules for hosts and paths.
URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture with evened-out sources takes, how often, and in which of its blocks."""
    docs = read(with_small_batches(spark), folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "source", "mix.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document, with the share of the notice's wording that is there."""
    return read(with_small_batches(spark), folder, "documents").select("doc_id", licenses.notices("text").alias("notices"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return read(with_small_batches(spark), folder, "pages").select("page_id", url_filter.judged("url", URL_RULES).alias("found")).select("page_id", "found.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those, and all spans."""
    found = read(with_small_batches(spark), folder, "documents").select("doc_id", secrets.spans("text").alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    by_pattern = F.filter("spans", lambda x: x["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select("doc_id", *map(count, secrets.PATTERN_KINDS), F.sha2(written(by_pattern), 256).alias("base_sha256"), written("spans").alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, from archives written to the session's shared folder and read back."""
    pages = read(with_small_batches(spark), folder, "pages")
    checkpoint_root(spark)
    # Spark's own name of the folder, with the store that it is in.
    files = warc.write(pages, f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4()}")
    kind = pages.schema["page_id"].dataType
    return warc.read(files).select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.near_duplicate_groups(read(with_small_batches(spark), folder, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the others are held out."""
    docs = read(with_small_batches(spark), folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.identified(model, spark, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 4096, with a checksum of each piece."""
    rows = packing.pack(read(with_small_batches(spark), folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return rows.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it is kept, by rules that its language and source set."""
    return quality.judged(read(with_small_batches(spark), folder, "documents").select("doc_id", "lang", "source", "text")).drop("lang", "source")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding by inner product."""
    return neighbours.nearest(read(spark, folder, "embeddings"), "vec_id % 20 = 0")


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.collocations(read(with_small_batches(spark), folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones; the others are held out."""
    docs = read(with_small_batches(spark), folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = toxicity.train(docs, read(spark, folder, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.scored(network, spark, "text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
