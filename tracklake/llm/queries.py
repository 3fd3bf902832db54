"""The corpus operations over a folder of tables, each a function of (spark, tables folder)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import (
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    personal_data,
    quality_rules,
    sentencepiece_codec,
    sharding,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from tracklake.llm.storage import small, stored
from tracklake.session import work_dir
from tracklake.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality_rules.judged(read_table(spark, tables_dir, "documents"))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines of every page, without those that much of its site repeats."""
    pages = read_table(spark, tables_dir, "pages")
    lines = line_dedup.html_lines(F.col("html")).alias("lines")
    return line_dedup.without_boilerplate(pages.select("page_id", line_dedup.url_host(F.col("url")).alias("host"), lines))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: that with the largest id."""
    return exact_dedup.deduplicated(read_table(spark, tables_dir, "documents"))


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 90% equal three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record has it, after writing and reading the archives."""
    path = f"{work_dir(spark, 'warc')}/archives"
    warc.archive_pages(read_table(spark, tables_dir, "pages"), path)
    page = lambda column: F.expr(f"try_cast(substring({column}, 10) AS bigint)")
    return warc.warc_reader(spark, path, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring("payload_digest", 6, 32).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of what they decode to."""
    return token_digests(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The ids are hashed as little-endian 32-bit integers, the text in UTF-8.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(x.values, "<u4") for x in batch.column(1)]
            columns = {
                "doc_id": batch.column(0),
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": batch.column(2),
            }
            yield pa.RecordBatch.from_pydict(columns)

    tokens = sentencepiece_codec.encoded(docs, model_path)
    texts = sentencepiece_codec.decoded(tokens, model_path)
    return texts.withColumn("text", F.sha2("text", 256)).mapInArrow(
        hashed, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow or block rule that fits each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.url_verdicts(read_table(spark, tables_dir, "pages"), rules)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    return mixing.mixed_copies(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = toxicity.fitted(docs, read_table(spark, tables_dir, "labels")).scored(docs)
    return scores.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and slot for every document in a uniform shuffle over 24 shards."""
    text = F.encode(F.col("text"), "UTF-8")
    sizes = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return sharding.sharded(sizes, 24).select(
        "row.*", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard")
    )


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code of every vector, its error and that of all vectors with its label."""
    vectors = vector_codes.usable(read_table(spark, tables_dir, "embeddings"))
    books = vector_codes.fitted(vectors, parts=16, entries=64, rounds=2)
    folder = work_dir(spark, "codes")
    codes = stored(vector_codes.encoded(vectors, books), folder, "codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(small(stored(totals, folder, "totals")), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind the exact patterns find."""
    docs = read_table(spark, tables_dir, "documents")
    kinds = F.array(*map(F.lit, (*personal_data.KINDS, "credential")))

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda x: F.struct(F.array_position(kinds, x.kind).alias("at"), x.start, x.end, x.kind)))
        return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    base = F.filter("spans", lambda x: x.base)
    count = lambda kind: F.size(F.filter(base, lambda x: x.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return personal_data.fitted(docs).found(docs).select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
