"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeline.llm.batches import limit_batch_size
from tapeline.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tapeline.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tapeline.llm.quality import fit_references, filter_by_quality
from tapeline.llm.queries import describe_pieces, pack_for_training, read_documents
from tapeline.llm.secret_scan import redact_secrets
from tapeline.sources.folders import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that match no language in the corpus."""
    limit_batch_size(spark)
    return filter_by_quality(docs, fit_references(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, find_duplicates(docs, keep="largest"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus rows with no words or a null id."""
    return drop_near_duplicates(docs, JaccardJoin(docs).classes())


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present. No rows are dropped."""
    limit_batch_size(spark)
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the placement of each piece."""
    limit_batch_size(spark)
    return describe_pieces(pack_for_training(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    scratch_folder = create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = (scratch_folder / name).path
        stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs
