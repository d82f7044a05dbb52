"""Training data preparation CLI. Each command reads an input directory and writes to a new output path."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.mixing import MixtureConfig, mix_sources, weights_by_name
from stallbook.llm.near_dedup import drop_near_duplicates
from stallbook.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from stallbook.llm.quality import (
    SAMPLE_SIZE,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
)
from stallbook.llm.sharding import shard_by_capacity, shard_evenly, write_shards
from stallbook.llm.signatures import MinHash
from stallbook.llm.substring_dedup import remove_repeated_passages
from stallbook.llm.top_k import quantize, top_k_inner_products
from stallbook.llm.warc import ARCHIVE_BYTES, read_archives, write_archives
from stallbook.session import build_session

# A step returns a DataFrame to write as Parquet, or None if it writes its own output.
Step = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv` (default: `sys.argv`), creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    result_df = options.step(spark or build_session(options.master), options)
    if result_df is not None:
        result_df.write.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m stallbook.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, step: Step) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(step=step)
        return subparser

    add_command("fit-quality", _fit_quality).add_argument(
        "--sample-size", type=int, default=SAMPLE_SIZE
    )
    filter_parser = add_command("filter", _filter)
    filter_parser.add_argument(
        "--model",
        help="a file from fit-quality; without it, a model is fitted on the input",
    )
    filter_parser.add_argument("--threshold", type=float, default=0.5)

    add_command("dedup", _dedup).add_argument(
        "--index", help="the folder of an index that remembers earlier batches"
    )
    add_command("compact-index", _compact_index).add_argument("--buckets", type=int)
    near_dedup_parser = add_command("near-dedup", _near_dedup)
    near_dedup_parser.add_argument(
        "--shingle-words", type=int, default=MinHash.shingle_words
    )
    near_dedup_parser.add_argument("--percent", type=int, default=MinHash.percent)
    add_command("cut-passages", _cut_passages)
    add_command("scan-licenses", _scan_licenses)

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weight",
        type=_parse_named_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--budget",
        type=float,
        default=MixtureConfig.budget,
        help="the mix's words over the input's",
    )
    mix_parser.add_argument(
        "--max-repeats", type=float, default=MixtureConfig.max_repeats
    )
    mix_parser.add_argument("--seed", type=int, default=MixtureConfig.seed)
    mix_parser.add_argument(
        "--tries",
        type=int,
        default=MixtureConfig.tries,
        help="draws per source, of which the closest counts",
    )

    pack_parser = add_command("pack", _pack)
    pack_parser.add_argument(
        "--tokenizer",
        required=True,
        help="a tokenizer file that every executor can open",
    )
    pack_parser.add_argument(
        "--capacity", type=int, required=True, help="tokens per sequence"
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the token that ends a document"
    )

    shard_size_group = add_command("shard", _shard).add_mutually_exclusive_group(
        required=True
    )
    shard_size_group.add_argument("--capacity", type=int, help="bytes per shard")
    shard_size_group.add_argument(
        "--shards", type=int, help="the number of nearly equal shards"
    )

    add_command("archive", _archive).add_argument(
        "--archive-bytes", type=int, default=ARCHIVE_BYTES
    )
    add_command("unarchive", _unarchive).add_argument(
        "--report-faults", action="store_true", help="list damaged records"
    )

    search_parser = add_command("search", _search)
    search_parser.add_argument(
        "--queries", required=True, help="the embeddings to find neighbours for"
    )
    search_parser.add_argument("-k", type=int, default=5)
    search_parser.add_argument(
        "--scale",
        type=float,
        default=256,
        help="the factor before rounding down to integers",
    )
    return parser


def _parse_named_weight(text: str) -> tuple[str, float]:
    name, weight = text.rsplit("=", 1)
    return name, float(weight)


def _fit_quality(spark: SparkSession, options: Namespace) -> None:
    """Fit a quality model on unlabelled documents and save it to a file."""
    fit_quality_model(
        spark.read.parquet(options.input), sample_size=options.sample_size
    ).save(spark, options.output)


def _filter(spark: SparkSession, options: Namespace) -> DataFrame:
    """Filter out low-quality documents using a quality model."""
    model = QualityModel.load(spark, options.model) if options.model else None
    return drop_low_quality(spark.read.parquet(options.input), model, options.threshold)


def _dedup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace."""
    index = DigestIndex(spark, options.index) if options.index else None
    return drop_exact_duplicates(spark.read.parquet(options.input), index)


def _compact_index(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of a digest index, with one sorted file per bucket."""
    DigestIndex.existing(spark, options.input).compacted(
        options.output, options.buckets
    )


def _near_dedup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(options.input),
        MinHash(options.shingle_words, options.percent),
    )


def _cut_passages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    return remove_repeated_passages(spark.read.parquet(options.input))


def _scan_licenses(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the standard license notices in every document."""
    return scan_licenses(spark.read.parquet(options.input))


def _mix(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsample or downsample each source to its target weight. Sources without a weight are dropped."""
    weight_fn = weights_by_name(dict(options.weight))
    config = MixtureConfig(
        weight_fn, options.budget, options.max_repeats, options.seed, options.tries
    )
    return mix_sources(spark.read.parquet(options.input), config)


def _pack(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = tokenize_and_split(
        spark.read.parquet(options.input),
        options.tokenizer,
        options.capacity,
        options.end_id,
    )
    return assemble_sequences(pack_pieces(pieces, options.capacity))


def _shard(spark: SparkSession, options: Namespace) -> None:
    """Write documents as one file per shard, co-locating identical texts."""
    docs = spark.read.parquet(options.input)
    if options.shards is None:
        write_shards(shard_by_capacity(docs, options.capacity), options.output)
    else:
        write_shards(shard_evenly(docs, options.shards), options.output)


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Write web pages into Zstandard WARC archives."""
    pages = spark.read.parquet(options.input)
    write_archives(
        pages, options.output, datetime.now(UTC), archive_bytes=options.archive_bytes
    )


def _unarchive(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate Zstandard WARC archives and list their records."""
    return read_archives(spark, options.input, options.report_faults)


def _search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    quantized_dfs = (
        quantize(spark.read.parquet(path), options.scale)
        for path in (options.queries, options.input)
    )
    return top_k_inner_products(*quantized_dfs, options.k)
