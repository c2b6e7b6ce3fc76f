"""The corpus operators applied to the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes ``(spark, source_dir)`` and reads its whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, fingerprints, mixing, near_duplicates, quality, recurring_lines, token_counts, token_files, toxicity, vector_codes, web_archive
from panelcast.llm.storage import read, stored
from panelcast.session import fresh_dir

HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file on the machine that starts the job; its folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps documents that pass the base rules and resemble documents labelled good."""
    trusted = read(spark, source_dir, "labels").where("quality = 1")
    return quality.score_quality(read(spark, source_dir, "documents"), trusted)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores every document; a quarter of the labels is held out to measure accuracy."""
    docs, labels = read(spark, source_dir, "documents").select("doc_id", "text"), read(spark, source_dir, "labels")
    weights = toxicity.train(docs, labels.where(f"not ({HELD_OUT})"))
    scored = toxicity.score_toxicity(docs, weights)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    sized = stored(read(spark, source_dir, "documents").select("doc_id", "source", mixing.text_size().alias("size")), "sized")
    mixed = mixing.mix(sized, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy that ends like the next document.

    ``near_docs`` counts, for each hundredth document id, the other documents
    whose fingerprints differ in at most three bits; it is null for the rest.
    """
    pairs = fingerprints.with_next(read(spark, source_dir, "documents"))
    n = F.char_length("text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring("next_text", F.lit(1), tail))
    pairs = pairs.withColumn("edited", edited)
    both = pairs.select(
        "doc_id", "next_id", n.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.inline(F.array(*(F.struct(F.lit(c == "edited").alias("is_edited"), F.col(c).alias("text")) for c in ("text", "edited")))),
    )
    prints = stored(fingerprints.fingerprints(both, ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"]), "fingerprints")
    own, changed = prints.where("not is_edited").drop("is_edited"), prints.where("is_edited").select("doc_id", F.col("fingerprint").alias("edited"))
    after = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    counts = own.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("docs"))
    near = fingerprints.near_fingerprints(own.where("doc_id % 100 = 0"), own).join(counts, "fingerprint")
    near = near.groupBy("query").agg((F.sum("docs") - 1).alias("near_docs")).withColumnRenamed("query", "fingerprint")
    asked = own.where("doc_id % 100 = 0").select("doc_id", "fingerprint").join(near, "fingerprint").select("doc_id", "near_docs")
    out = own.join(changed, "doc_id").join(after, "next_id").join(asked, "doc_id", "left")
    hexed = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return out.select(
        "doc_id", "n_chars", "edited_sha256", hexed("fingerprint").alias("fingerprint"), hexed("edited").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"), fingerprints.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"), "near_docs",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word runs."""
    return near_duplicates.near_duplicates(read(spark, source_dir, "documents"), shingle_words=4)


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that recur in other documents."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return recurring_lines.drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes every text and decodes its ids; digests of both show that nothing is lost."""
    ranks = byte_bpe.rank_file(tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.round_trip(read(spark, source_dir, "documents"), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every text under a sentence-piece vocabulary, and where 4,096 tokens end."""
    pieces = token_counts.read_pieces(tokenizer_path("piece_bpe_32k.model"))
    return token_counts.count_tokens(read(spark, source_dir, "documents"), pieces)


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as compressed token files and indexes them from what is read back."""
    path = fresh_dir(spark, "token-files")
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        token_files.write_token_files(read(spark, source_dir, "documents"), f.read(), path, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every page to web archives and lists the captures that are read back."""
    path = fresh_dir(spark, "archives")
    web_archive.write_archives(read(spark, source_dir, "pages"), path)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, path)).select(
        F.col("response.record_id").alias("record_id"), F.expr("cast(get(filter(metadata.fields, f -> f.key = 'page-id'), 0).value as bigint)").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("refers_to_id"),
    )
    captures = stored(captures, "captures")
    first = captures.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"))
    return captures.join(first, "refers_to_id", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_codes_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes every vector with codebooks fitted to all vectors, and sums the error of each label."""
    vectors = read(spark, source_dir, "embeddings")
    books = vector_codes.train(vectors)
    coded = stored(vector_codes.encode(vectors, books), "codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    out = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return out.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
