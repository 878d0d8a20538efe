"""The command line for corpora: `python -m kindred.llm <job> --input <parquet> --output <new folder>`."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kindred.llm import bpe
from kindred.llm.lexical_index import LexicalIndex
from kindred.llm.lexical_search import search_index
from kindred.llm.near_duplicates import drop_near_duplicates
from kindred.llm.packing import TIERS, pack_documents
from kindred.llm.quality import drop_low_quality
from kindred.llm.sharding import shard_documents, write_shards
from kindred.llm.simhash import SimHash, drop_simhash_duplicates
from kindred.llm.sketches import Resemblance
from kindred.llm.spelling import find_spelling_variants, extract_word_occurrences
from kindred.llm.token_counts import length_histogram, suffix_sums
from kindred.llm.token_files import write_token_files
from kindred.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from kindred.llm.url_filter import apply_url_rules
from kindred.llm.vector_search import find_nearest_vectors
from kindred.plans.scratch import scratch_scope
from kindred.session import build_session

Job = Callable[[DataFrame, Namespace], DataFrame | None]


def filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Judge the url of every page by a table of rules."""
    return apply_url_rules(pages, pages.sparkSession.read.parquet(args.rules))


def learn_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Train the toxicity classifier and store its weights."""
    fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels)).save(
        docs.sparkSession, args.output
    )


def filter_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that a stored classifier finds harmless."""
    return drop_toxic(
        docs,
        ToxicityModel.from_table(docs.sparkSession.read.parquet(args.model)),
        args.threshold,
    )


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return drop_low_quality(docs)


def deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, Resemblance(args.shingle_words, args.threshold))


def deduplicate_simhash(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group with near fingerprints."""
    return drop_simhash_duplicates(docs, SimHash(args.shingle_words, args.radius))


def group_spellings(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the common words, each with the spelling that it is a variant of."""
    return find_spelling_variants(extract_word_occurrences(docs))


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Turn every text into token ids."""
    return bpe.encode(docs, args.tokenizer)


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Report documents, quantiles and truncated totals by length in tokens."""
    return suffix_sums(length_histogram(docs, args.tokenizer))


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, args.tokenizer, args.end_id, args.tiers)


def write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write the corpus as binary token files."""
    write_token_files(docs, args.tokenizer, args.end_id, args.output)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents in shards of about the given size."""
    write_shards(
        docs,
        shard_documents(docs, args.dimensions, target_bytes=args.target_bytes),
        args.output,
    )


def search(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the nearest embeddings of each query."""
    return find_nearest_vectors(
        vectors, vectors.sparkSession.read.parquet(args.queries), args.k
    )


def index_texts(docs: DataFrame, args: Namespace) -> None:
    """Store an inverted index of all terms."""
    LexicalIndex.build(docs, args.output)


def search_texts(queries: DataFrame, args: Namespace) -> DataFrame:
    """Rank the documents of a stored index for every item_id and text of the input."""
    return search_index(
        LexicalIndex.load(queries.sparkSession, args.index), queries, args.k
    )


OPTIONS = {
    "input": {"required": True, "help": "Parquet table to work on"},
    "output": {"required": True, "help": "unused path for the result"},
    "rules": {
        "required": True,
        "help": "Parquet with name, pattern, action and priority",
    },
    "labels": {"required": True, "help": "Parquet with doc_id and toxic"},
    "model": {"required": True, "help": "what learn-toxicity wrote"},
    "threshold": {"type": float, "help": "%(default)s by default"},
    "shingle-words": {"type": int, "default": Resemblance.shingle_words},
    "radius": {
        "type": int,
        "default": SimHash.radius,
        "help": "bits in which fingerprints may differ",
    },
    "tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "end-id": {
        "required": True,
        "type": int,
        "help": "token id that closes every document",
    },
    "tiers": {"type": int, "nargs": "+", "default": TIERS, "help": "context sizes"},
    "dimensions": {
        "required": True,
        "nargs": "+",
        "help": "columns whose values should stay together",
    },
    "target-bytes": {"required": True, "type": int},
    "queries": {"required": True, "help": "Parquet with vec_id and embedding"},
    "index": {"required": True, "help": "what index-texts wrote"},
    "k": {"type": int, "default": 5, "help": "results per query"},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kindred.llm", description="Prepare a text corpus for training, on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, *names: str, **defaults: float) -> None:
        options = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name in ("input", "output", *names):
            options.add_argument(f"--{name}", **OPTIONS[name])
        options.set_defaults(job=job, **defaults)

    add(filter_urls, "rules")
    add(learn_toxicity, "labels")
    add(filter_toxic, "model", "threshold", threshold=0.5)
    add(filter_quality)
    add(deduplicate, "shingle-words", "threshold", threshold=Resemblance.threshold)
    add(deduplicate_simhash, "shingle-words", "radius")
    add(group_spellings)
    add(encode, "tokenizer")
    add(count_tokens, "tokenizer")
    add(pack, "tokenizer", "end-id", "tiers")
    add(write_tokens, "tokenizer", "end-id")
    add(shard, "dimensions", "target-bytes")
    add(search, "queries", "k")
    add(index_texts)
    add(search_texts, "index", "k")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result = args.job(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)


if __name__ == "__main__":
    main()
