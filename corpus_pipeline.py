"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the input schema.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.llm.exact_dedup import find_exact_duplicates
from unspent.llm.groups import exclude_ids
from unspent.llm.quality import THRESHOLD
from unspent.llm.queries import fit_quality_model, packing_layout, read_table
from unspent.llm.secret_scan import redact_secrets
from unspent.llm.simhash import find_near_duplicates
from unspent.sources.scratch import materialise

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents below the quality threshold, including null and blank texts.

    The line classifier is trained on ``labels``. Without usable labels, all non-blank texts pass.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id and one copy of any duplicate row.

    Null text is treated as empty. Rows that share an id are kept or dropped together, and texts
    with a null id are retained.
    """
    duplicates = materialise(find_exact_duplicates(docs).filter("group_size > 1"))
    deduped = exclude_ids(docs, duplicates.filter("NOT kept"), "doc_id")
    # Duplicate rows cannot be distinguished by id, so shuffle the text only when they exist.
    duplicate_ids = duplicates.groupBy("doc_id").count().filter("count > 1")
    return (
        deduped
        if duplicate_ids.isEmpty()
        else deduped.dropDuplicates(["doc_id", "text"])
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component.

    Null and blank texts form one component. Rows that share an id are kept or dropped together,
    and rows with a null id are retained.
    """
    return exclude_ids(
        docs, find_near_duplicates(docs).filter("doc_id != component_id"), "doc_id"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present. No rows are dropped."""
    masked = redact_secrets("text")
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", masked)
    length = F.when(masked != F.col("text"), F.length(masked)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": masked, "n_chars": length})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a sequence and an offset."""
    return packing_layout(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
