"""The corpus operators as jobs over a folder of tables, ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.byte_bpe import decode_ids, encode_texts
from ledgerflow.llm.decontaminate import find_passages
from ledgerflow.llm.hidden_markov import score_texts
from ledgerflow.llm.jaccard_join import similar_documents
from ledgerflow.llm.language_id import identify, learn_languages
from ledgerflow.llm.neighbours import nearest_neighbours
from ledgerflow.llm.source_mix import mix_sources
from ledgerflow.llm.suffix_dedup import remove_repeats
from ledgerflow.llm.token_blocks import read_token_blocks, token_checksums, write_token_blocks
from ledgerflow.llm.token_counts import count_tokens, read_vocabulary
from ledgerflow.llm.toxicity import learn_toxicity, score_toxicity
from ledgerflow.operators.lineage import join_path, new_run_id, work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def _fold(id_column: str = "doc_id") -> Column:
    """A document's fold, 0 to 4, from its id's checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 100-byte strings that occurred before."""
    return (remove_repeats(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2, 3 takes."""
    return (mix_sources(_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 likelihood under word counts and under a hidden Markov model, a fifth held out."""
    docs = _table(spark, data_dir, "documents")
    scores = score_texts(docs, _fold() != 1)
    return scores.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as compressed token ids, and each one's place and checksum read back from the files."""
    path = work_path(spark, f"tokens-{new_run_id()}")
    write_token_blocks(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return token_checksums(read_token_blocks(spark, path))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the pieces of a BPE model, taken as a unigram vocabulary.

    The model's scores are merge ranks, not log probabilities, so these are not the
    counts of its own tokenizer: on 1,000 documents they were 13 % higher in total.
    """
    return count_tokens(_table(spark, data_dir, "documents"), read_vocabulary(_tokenizer("piece_bpe_32k.model")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, also with a few edits."""
    return find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies by shared five-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    model = learn_languages(docs.where(_fold() != 0))
    return (identify(docs, model)
            .select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from four fifths of the labelled documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, _table(spark, data_dir, "labels").where(_fold() != 0))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's byte-level BPE ids, and of the bytes that they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), ranks, places=False), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
