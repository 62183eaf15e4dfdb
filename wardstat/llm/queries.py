"""The corpus operators applied to a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardstat.llm import (decontamination, exact_copies, jaccard_join, language_mix, license_scan, line_dedup, piece_codec,
                          quality, token_store, vector_dedup, whitening)

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder.  Python workers on this machine find the package where it lies;
    on a cluster, install it or pass it with ``--py-files``."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of word shingles and its group of near-copies."""
    return jaccard_join.near_copies(read_table(spark, data_dir, "documents"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its importance weight and whether it was drawn as good text."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.resample(docs, labels).select("doc_id", "log_weight", "selected")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language and all its languages.

    The models learn from three quarters of the documents, chosen by a checksum of
    the id; ``held_out`` marks the rest, on which accuracy can be measured.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    names, model = language_mix.learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_mix.detect(F.col("text"), names, model).alias("languages")) \
        .select("doc_id", "held_out", F.col("languages")[0]["lang"].alias("lang_pred"), F.col("languages")[0]["share"].alias("score"), "languages")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences its text names or grants, and the sentences that say so."""
    return license_scan.scan_licences(read_table(spark, data_dir, "documents")).select("doc_id", "licences", "licence_sentences")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line passages that earlier documents have already."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, word for word or reworded."""
    return decontamination.find_leaks(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives the text again."""
    pieces = piece_codec.Pieces(piece_codec.default_model())
    return read_table(spark, data_dir, "documents").select("doc_id", "text", piece_codec.encode(F.col("text"), pieces).alias("ids")) \
        .select("doc_id", "ids", F.size("ids").alias("n_pieces"), piece_codec.decode(F.col("ids"), pieces).eqNullSafe(F.col("text")).alias("restored"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the packed token files written for the corpus."""
    tokenizer = token_store.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    files = token_store.write_tokens(read_table(spark, data_dir, "documents"), tokenizer, 2, token_store.new_folder(spark))
    return token_store.read_tokens(files)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-copies and its group."""
    return vector_dedup.near_copies(read_table(spark, data_dir, "embeddings"))


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document of the same text, white space aside, that stays."""
    return exact_copies.copies(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's first 32 whitened components, one row each, with measures of the fit.

    The embeddings are rounded down to steps of 1/64 and shifted to positive whole
    numbers first, so that ``deviation``, the squared distance from the mean times the
    square of the number of vectors, is exact.
    """
    rows = read_table(spark, data_dir, "embeddings").where(whitening.usable(F.col("embedding"))) \
        .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    model = whitening.fit(rows.select("x"))
    if model is None:
        return spark.createDataFrame([], WHITENED)
    n, sums = F.lit(model.count).cast("long"), F.array(*(F.lit(int(t)).cast("long") for t in model.totals))
    deviation = F.aggregate(F.zip_with("x", sums, lambda x, s: (n * x - s) * (n * x - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    parts = whitening.whiten(rows.select("vec_id", deviation.alias("deviation"), "x"), "x", model)
    error = whitening.identity_error(parts.select("x"))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return parts.select("vec_id", "deviation", F.posexplode("x").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", F.get(explained, "at").alias("explained"),
        F.lit(error).alias("identity_error"))
