"""The corpus operators applied to the tables of a corpus folder, one function per job.

Each takes the Spark session and the folder that holds the Parquet tables
(``documents.parquet`` and so on), reads the whole table and returns one row
per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinderlens.llm.chat import format_chats
from kinderlens.llm.embedding_links import link_embeddings
from kinderlens.llm.manifest import leaf_digest, verify_documents
from kinderlens.llm.mixing import mix, mixing_plan, text_size
from kinderlens.llm.near_duplicates import near_duplicates
from kinderlens.llm.personal_data import PATTERNS, find_personal_data, span_list
from kinderlens.llm.quality import assess_quality
from kinderlens.llm.repeated_passages import remove_repeated_passages
from kinderlens.llm.sentence_pieces import encode_and_restore
from kinderlens.llm.storage import fresh_folder
from kinderlens.llm.token_alignment import align_tokens
from kinderlens.llm.token_files import read_token_files, write_token_files
from kinderlens.llm.toxicity import draw_labels, fit_toxicity, score_toxicity
from kinderlens.llm.url_filter import filter_urls

# Listed URL rules: host, path prefix, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 5-word shingles overlap by 85 % or more; one document per group is kept."""
    return near_duplicates(_table(spark, folder, "documents")).drop("text_hash")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    judged = assess_quality(_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality", "votes")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn, with no
    source repeated more than three times."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix(docs, mixing_plan(docs, (5, 2, 1), max_epochs=3))
    size = text_size(F.col("text"))
    return mixed.select("doc_id", size.alias("size"), "source_size", "target", (F.col("copies") * size).alias("taken"), "source")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, or terms that reveal them."""
    found = find_personal_data(_table(spark, folder, "documents"), ["doc_id"])
    kinds = tuple(PATTERNS)
    return found.select("row.doc_id", *[F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(span_list(kinds), 256).alias("base_sha256"), span_list((*kinds, "term")).alias("spans"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training texts, without snapshots of longer ones and copies."""
    return format_chats(_table(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL: listed rules first, mined ones for the rest."""
    rows = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    rules = spark.sql(f"select * from values {rows} as rules(host, path, verdict)")
    return filter_urls(_table(spark, folder, "pages"), rules)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more; one vector per group is kept."""
    return link_embeddings(_table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents as files of token ids and read them back: where each document starts, its
    length and a checksum. ``tokenizer_folder`` defaults to the environment variable TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = fresh_folder(spark, "token-files")
    files = write_token_files(_table(spark, folder, "documents"), target, tokenizer, end_id=2)
    return read_token_files(spark, target, files, with_ids=False)


def sentence_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives the text back."""
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_restore(_table(spark, folder, "documents"), model, ["doc_id"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of three quarters of the documents."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = labels.where(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs, docs.join(draw_labels(known), "doc_id").select("text", "toxic"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle root over all documents, every document's proof, and whether a tampered copy is noticed:
    in about half of the documents, line breaks are deleted before the check."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return verify_documents(_table(spark, folder, "documents").select(
        "doc_id", "source", leaf_digest(*fields, F.col("text")).alias("leaf"), leaf_digest(*fields, tampered).alias("changed")))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document, and how
    common their links are in the corpus."""
    models = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, folder, "documents"), os.path.join(models, "byte_bpe_50k.json"), os.path.join(models, "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document remain when passages of 13 words that an earlier document has are removed."""
    return remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")
