"""The text jobs, each a function of ``(spark, data_dir)``, over whole tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import alignment, decontamination, fingerprints, html_text, line_templates, lm_scoring, mixing, packing, simhash, token_counts, token_files, toxicity, whitening
from airshed.llm.text import crc_remainder
from airshed.session import checkpoint_dir
from airshed.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, which defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def lm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh, drawn by ``doc_id``, is held out of the model."""
    held_out = crc_remainder("doc_id", 7) == 2
    scores = lm_scoring.lm_scores(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with how near they are."""
    return fingerprints.edited_fingerprints(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth, drawn by ``doc_id``, is held out of the model."""
    docs = table(spark, data_dir, "documents")
    held_out = crc_remainder("doc_id", 5) == 0
    scores = toxicity.toxicity_scores(docs, *toxicity.learn(docs, table(spark, data_dir, "labels"), ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes from each document."""
    units = mixing.per_document(mixing.mix_units(table(spark, data_dir, "documents")))
    return units.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edits."""
    return decontamination.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into new token files in the shared folder and read their index and checksums back."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    token_files.write_tokens(table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER).decode(), END_ID, path)
    return token_files.read_documents(spark, path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return html_text.main_texts(table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of all documents."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier one has, variable fields aside."""
    return line_templates.without_recurring_lines(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents when the pieces of a vocabulary file are a unigram model with the scores stored there."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), token_counts.read_pieces(tokenizer_file(PIECES)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings projected on their 32 strongest components, with unit variance."""
    return whitening.whitened(table(spark, data_dir, "embeddings"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents."""
    return alignment.alignments(table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE).decode(), tokenizer_file(PIECES))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of each piece of all documents in training sequences of 1,024 tokens; id 0 ends a document."""
    pieces = packing.packed(table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE).decode(), 0)
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset").cast("long"),
    )
