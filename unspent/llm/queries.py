"""Predefined queries that each apply one operator to a whole table and summarise its output.

Texts and token ids are returned as digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.llm import chat, packing
from unspent.llm.byte_bpe import ByteBpe, read_ranks
from unspent.llm.embedding_dedup import find_near_duplicate_vectors
from unspent.llm.exact_dedup import find_exact_duplicates
from unspent.llm.html_extraction import extract_main_text
from unspent.llm.quality import THRESHOLD, QualityModel, is_held_out
from unspent.llm.repeated_passages import remove_repeats
from unspent.llm.secret_scan import find_secrets
from unspent.llm.simhash import find_near_duplicates
from unspent.llm.tasks import null_to_empty
from unspent.llm.token_ids import tokenizer_path
from unspent.llm.tokenising import token_ids

RANK_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# The kinds of secret that are recognised by their pattern alone, without a checksum.
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep and the size of each document's group of exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(
        docs, carry={"text_sha256": F.sha2(null_to_empty("text"), 256)}
    )


def chat_digests(turns: DataFrame, **options) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed from the examples."""
    parsed_turns = F.when(F.col("is_last"), chat.parse_turns("text"))
    lines = F.transform(
        "said", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    examples = chat.expand_examples(turns, keep_unanswered=True, **options)
    parsed_examples = examples.withColumn("said", parsed_turns).select(
        *("conv_id", "share", "shares"),
        F.array_size("said").cast("long").alias("n_said"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("n_turns", chat.trainable_text().alias("text")).alias("target"),
        F.length("text").alias("chars"),
    )
    shards = parsed_examples.groupBy("conv_id", "share", "shares").agg(
        *(F.max(name).alias(name) for name in ("n_said", "digest")),
        F.collect_list("target").alias("targets"),
        F.sum("chars").alias("chars"),
    )

    def concat_targets(targets: Column | str) -> Column:
        return F.array_join(F.sort_array(targets)["text"], "")

    # Only replies from conversations split across shards have to be shuffled again.
    unsharded_digest = F.max(
        F.when(F.col("shares") == 1, F.sha2(concat_targets("targets"), 256))
    )
    sharded_targets = F.flatten(
        F.collect_list(F.when(F.col("shares") > 1, F.col("targets")))
    )
    return shards.groupBy("conv_id").agg(
        F.max("n_said").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.sum(F.length(concat_targets("targets"))).alias("loss_chars"),
        F.coalesce(
            unsharded_digest, F.sha2(concat_targets(sharded_targets), 256)
        ).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document repeats earlier text, and a digest of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, and decode the ids again."""
    bpe = ByteBpe(spark, read_ranks(tokenizer_path(RANK_FILE, tokenizer_dir)))
    docs = read_table(spark, data_dir, "documents")
    ids = F.col("trip.ids")
    return docs.select("doc_id", bpe.round_trip("text").alias("trip")).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the line classifier on the labels that are not held out."""
    return QualityModel.fit(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise each document into packed ``ids``, ending with the end-of-document id."""
    ids = token_ids(
        "text", tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return docs.select("doc_id", ids.alias("ids"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its ids."""
    pieces = packing.pack(tokenise(docs, tokenizer_dir), payload=F.crc32)
    return pieces.withColumnRenamed("ids", "ids_crc32")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into sequences of 2,048 tokens."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, and their counts by kind."""

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
