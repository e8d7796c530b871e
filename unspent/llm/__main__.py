"""Run one corpus job on a folder of Parquet tables, and write its full output."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from unspent.llm import chat, packing, queries
from unspent.llm.byte_bpe import ByteBpe, read_ranks
from unspent.llm.embedding_dedup import find_near_duplicate_vectors
from unspent.llm.exact_dedup import find_exact_duplicates
from unspent.llm.html_extraction import extract_main_text
from unspent.llm.repeated_passages import remove_repeats
from unspent.llm.secret_scan import redact_secrets
from unspent.llm.simhash import find_near_duplicates
from unspent.llm.token_ids import tokenizer_path
from unspent.session import start_session

TableReader = Callable[[str], DataFrame]


def _score(table: TableReader) -> DataFrame:
    model = queries.fit_quality_model(table("documents"), table("labels"))
    return table("documents").select("doc_id", model.score("text").alias("score"))


def _encode(table: TableReader) -> DataFrame:
    bpe = ByteBpe(SparkSession.active(), read_ranks(tokenizer_path(queries.RANK_FILE)))
    return table("documents").select("doc_id", bpe.encode("text").alias("ids"))


def _pack(table: TableReader) -> DataFrame:
    return packing.build_sequences(packing.pack(queries.tokenise(table("documents"))))


def _redact(table: TableReader) -> DataFrame:
    return table("documents").select("doc_id", redact_secrets("text").alias("text"))


JOBS: dict[str, tuple[str, Callable[[TableReader], DataFrame]]] = {
    "extract": (
        "the main text of pages",
        lambda table: extract_main_text(table("pages")),
    ),
    "score": ("the quality of documents, learned from labels", _score),
    "redact": ("documents without their secrets", _redact),
    "copies": (
        "groups of identical documents",
        lambda table: find_exact_duplicates(table("documents")),
    ),
    "near": (
        "groups of similar documents",
        lambda table: find_near_duplicates(table("documents")),
    ),
    "repeats": (
        "documents without repeats",
        lambda table: remove_repeats(table("documents")),
    ),
    "vectors": (
        "groups of close embeddings",
        lambda table: find_near_duplicate_vectors(table("embeddings")),
    ),
    "chat": (
        "an example per reply",
        lambda table: chat.expand_examples(table("conversations")),
    ),
    "encode": ("the byte-level BPE ids of documents", _encode),
    "pack": ("padded sequences of token ids", _pack),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(
        prog="python -m unspent.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:10}{description}" for name, (description, _) in JOBS.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="see below")
    parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or start_session()
    _, job = JOBS[args.job]
    job(partial(queries.read_table, spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
