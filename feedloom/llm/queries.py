"""The operators of this package over a folder of tables.

Every function takes a session and the folder, reads whole tables and returns one result.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (chat, exact_copies, infilling, language, language_model, mixing, near_texts, near_vectors, packing, source_divergence,
                          toxicity, vector_search, warc)
from feedloom.llm.common import bucket_of
from feedloom.storage import load, shared_root

_CHATS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) chats and tell what is read back from each: its turns and the text under the loss mask."""
    chats = chat.format_chats(turns.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                read = chat.read_chat(text)
                loss = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in spans)
                out.append((conv, len(read), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in read).encode()).hexdigest(),
                            len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [c.split()[0] for c in _CHATS.split(", ")])

    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(digest, _CHATS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = load(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(bucket_of("doc_id", 3) != 1))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(bucket_of("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs.where(bucket_of("doc_id", 5) != 0), load(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(bucket_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of nine tenths of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model, counts = language_model.fit_and_count(docs.where(bucket_of("doc_id", 10) != 0))
    return language_model.score_documents(docs, model, counts).select(
        "doc_id", F.coalesce(bucket_of("doc_id", 10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it is read back from WARC archives, equal payloads stored once."""
    index = warc.write_archives(load(spark, tables_dir, "pages"))
    return warc.read_records(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their four-word shingles."""
    return near_texts.near_texts(load(spark, tables_dir, "documents"), width=4, percent=85)


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_vectors.near_vectors(load(spark, tables_dir, "embeddings"), threshold=0.9)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(load(spark, tables_dir, "documents"), capacity=1024)
    return packed.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes of every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                                   F.col("_target").alias("target"), (F.col("_copies") * F.col("_size")).alias("taken"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return vector_search.nearest_vectors(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each text, by a new digest index of the whole table."""
    folder = f"{shared_root(spark)}/feedloom/text_digests/{uuid.uuid4().hex}"
    found = exact_copies.copies_by_age(load(spark, tables_dir, "documents"), folder)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill-in-the-middle example of every document, with digests of it and of the text rebuilt from it."""
    examples = infilling.restore_texts(infilling.fill_in_middle(load(spark, tables_dir, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("text", 256).alias("restored_sha256"))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language diverge, and by which terms."""
    return source_divergence.source_divergence(load(spark, tables_dir, "documents"))
