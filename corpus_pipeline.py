"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix, and write token ids.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables.  All but the last return the columns of ``documents``, whatever
further ones there are.  Null and empty texts pass the filters as clean texts of
their own, repeated texts count as near copies, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import drop_contaminated
from ledgerflow.llm.jaccard_join import similar_documents
from ledgerflow.llm.source_mix import mix_sources
from ledgerflow.llm.token_blocks import read_token_blocks, token_checksums, write_token_blocks
from ledgerflow.llm.toxicity import learn_toxicity, score_toxicity
from ledgerflow.operators.lineage import join_path, new_run_id, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    score = "toxicity_" + new_run_id()  # no column of the documents
    return score_toxicity(docs, learn_toxicity(docs, labels), score).where(F.col(score) < 0.5).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    kept = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(join_path(sf_dir, "benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out and repeat documents so that the sources' words meet their weights."""
    taken = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id")
    return docs.join(taken, "doc_id").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as compressed token ids; returns each document's place and checksum from the files."""
    path = work_path(spark, f"tokens-{new_run_id()}")
    write_token_blocks(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return token_checksums(read_token_blocks(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written and read again by the next."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    folder = f"corpus-{new_run_id()}"
    for i, (_, stage) in enumerate(STAGES):
        path = work_path(spark, folder, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
