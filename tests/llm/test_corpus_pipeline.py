"""End-to-end tests checking that each pipeline stage's output feeds the next stage."""

from collections import Counter

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    count_by_columns,
    tokenize,
)
from tests.support import collect_rows

BENCHMARK_ITEM = generate_prose(30, 999)


def run_pipeline_on_rows(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    result_df = run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}") for name, _ in STAGES[:-1]
    ]
    assert all(stage_df.columns == docs_df.columns for stage_df in stage_dfs)
    assert result_df.columns == [*docs_df.columns, "shard"]
    return *stage_dfs, result_df


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean = [
        (n, generate_prose(100 + n, n), ["a", "b", "c", None][n % 4]) for n in range(60)
    ]
    clean += [
        (None, generate_prose(90, 70), "a"),
        (71, generate_prose(20_000, 71), "long"),
    ]
    # Several kinds of synthetic low-quality text.
    low_quality = [
        None,
        "",
        *(f"{word}{n} " * 80 for word in ("WIN!!", "$$$", "again") for n in range(4)),
    ]
    low_quality = [(100 + n, text, "a") for n, text in enumerate(low_quality)]
    duplicates = [
        clean[0],
        (201, clean[1][1], "b"),
        (202, clean[2][1] + " Indeed.", "c"),
    ]
    contaminated = [(300, f"{generate_prose(100, 300)} {BENCHMARK_ITEM}", "a")]

    *filtered_dfs, mixed_df, sharded_df = run_pipeline_on_rows(
        spark, tmp_path, clean + low_quality + duplicates + contaminated
    )
    for stage_df, expected in zip(
        filtered_dfs,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert count_by_columns(stage_df, "doc_id", "text", "source") == Counter(
            expected
        )
    sampled_counts = count_by_columns(mixed_df, "doc_id", "text", "source")
    assert set(sampled_counts) <= set(clean) and max(sampled_counts.values()) == 3
    assert count_by_columns(sharded_df, "doc_id", "text", "source") == sampled_counts
    word_counts = Counter(
        source for _, text, source in sampled_counts.elements() for _ in tokenize(text)
    )
    assert word_counts["a"] > word_counts["b"] > word_counts["c"] > 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert [
        collect_rows(stage_df) for stage_df in run_pipeline_on_rows(spark, tmp_path, [])
    ] == [[]] * 5
