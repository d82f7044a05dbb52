"""End-to-end CLI tests. All texts and pages are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from stallbook.llm.cli import main
from stallbook.llm.queries import TOKENIZER_FILE
from tests.llm.texts import make_documents, generate_prose
from tests.support import collect_sorted


@pytest.fixture
def step(spark, tmp_path):
    """Return a helper that runs a CLI command with source and target directories under `tmp_path`."""

    def run_command(command: str, source: str, target: str, *options: object) -> str:
        main(
            [
                command,
                f"{tmp_path}/{source}",
                f"{tmp_path}/{target}",
                *map(str, options),
            ],
            spark,
        )
        return f"{tmp_path}/{target}"

    return run_command


def test_pipeline_converts_raw_documents_to_packed_sequences(spark, tmp_path, step):
    texts = [generate_prose(i) for i in range(20)]
    texts += [texts[0], f"{texts[1]} Again.", *(f"BUY{i} $$$ " * 60 for i in range(10))]
    make_documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/raw")

    step("filter", "raw", "good", "--model", step("fit-quality", "raw", "model.json"))
    step("dedup", "good", "unique")
    step("near-dedup", "unique", "distinct")
    step("mix", "distinct", "mixed", "--weight", "web=1", "--budget", 2)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed_path = step(
        "pack",
        "mixed",
        "packed",
        "--tokenizer",
        tokenizer_path,
        "--capacity",
        2048,
        "--end-id",
        2,
    )
    assert collect_sorted(
        spark.read.parquet(packed_path), "explode(doc_ids)"
    ) == sorted([(doc_id,) for doc_id in range(20)] * 2)


def test_dedup_works_with_compacted_index(spark, tmp_path, step):
    make_documents(spark, {1: "old"}).write.parquet(f"{tmp_path}/first")
    make_documents(spark, {2: "old", 3: "new"}).write.parquet(f"{tmp_path}/second")
    step("dedup", "first", "first-kept", "--index", f"{tmp_path}/index")
    deduplicated_path = step(
        "dedup",
        "second",
        "second-kept",
        "--index",
        step("compact-index", "index", "grown", "--buckets", 7),
    )
    assert collect_sorted(spark.read.parquet(deduplicated_path), "doc_id") == [(3,)]
    with pytest.raises(FileNotFoundError):
        step("compact-index", "mistyped", "empty")


def test_cut_passages_scan_licenses_and_shard_commands(spark, tmp_path, step):
    texts = {
        1: generate_prose("shared"),
        2: f"{generate_prose('shared')} Released under the MIT License.",
    }
    make_documents(spark, texts).write.parquet(f"{tmp_path}/raw")
    deduplicated_df = spark.read.parquet(step("cut-passages", "raw", "cut"))
    assert collect_sorted(deduplicated_df, "doc_id", "removed_words > 50") == [
        (1, False),
        (2, True),
    ]
    assert "MIT" in str(
        spark.read.parquet(step("scan-licenses", "raw", "notices"))
        .where("doc_id = 2")
        .first()
    )
    assert collect_sorted(
        spark.read.parquet(step("shard", "raw", "two", "--shards", 2)), "shard"
    ) == [(0,), (1,)]
    assert collect_sorted(
        spark.read.parquet(step("shard", "raw", "one", "--capacity", 9999)), "shard"
    ) == [(0,), (0,)]


def test_archive_round_trips_pages_and_rejects_existing_output(spark, tmp_path, step):
    spark.sql(
        "SELECT 1L page_id, 'https://example.org/' url, '<p>é</p>' html"
    ).write.parquet(f"{tmp_path}/pages")
    step("archive", "pages", "archives")
    records_df = spark.read.parquet(step("unarchive", "archives", "records"))
    assert collect_sorted(records_df, "page_id", "string(payload)") == [(1, "<p>é</p>")]
    with pytest.raises(AnalysisException, match="already exists"):
        step("unarchive", "archives", "pages")


def test_search(spark, tmp_path, step):
    spark.range(1, 4).selectExpr(
        "id AS vec_id", "array(double(id)) AS embedding"
    ).write.parquet(f"{tmp_path}/all")
    results_path = step(
        "search", "all", "found", "--queries", f"{tmp_path}/all", "-k", 1, "--scale", 1
    )
    assert collect_sorted(
        spark.read.parquet(results_path), "query_id", "vec_id", "score"
    ) == [(1, 3, 3), (2, 3, 6), (3, 2, 6)]
