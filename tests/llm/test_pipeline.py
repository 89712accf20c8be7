"""Tests that each pipeline stage removes exactly the bad data injected for it."""

from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from doorstep.llm.corpus import read_table
from doorstep.sources.scratch import materialize
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    plain_words,
    generate_words,
)
from tests.support import make_arrow_table, collect_rows

FOOTER = "\nSubscribe to our letter"


def write_corpus(spark, folder, rows, labels, benchmark_items) -> str:
    tables = {
        "documents": documents(spark, rows).toArrow(),
        "labels": make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": make_arrow_table(benchmark_items, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_injected_documents_are_removed_at_expected_stage(spark, tmp_path):
    rng = Random(12)
    clean = [generate_words(rng, 300) for _ in range(120)]
    benchmark_item = generate_words(rng, 25)
    # Deliberately corrupted text to exercise the quality filter.
    low_quality = {
        200 + n: [word + "!!" for word in generate_words(rng, 1500)] for n in range(20)
    }
    duplicates = {
        300: clean[1],
        301: replace_random_words(rng, clean[1], 2),
        302: replace_random_words(rng, clean[2], 3),
    }
    contaminated = {
        400: [*generate_words(rng, 200), *replace_random_words(rng, benchmark_item, 3)]
    }
    texts = dict(enumerate(clean)) | low_quality | duplicates | contaminated
    rows = [
        (n, " ".join(t) + FOOTER * (n % 3 == 0), "en", "ab"[n % 2])
        for n, t in texts.items()
    ]
    labels = [(n, int(n not in low_quality), 0) for n in texts if n % 5 < 3] + [
        (9004, 1, 0)
    ] * 2
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows + make_edge_case_rows(),
        labels,
        [(1, " ".join(benchmark_item))],
    )

    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), injected in zip(
        filter_stages, (low_quality, {}, duplicates, contaminated), strict=True
    ):
        filtered = materialize(stage(spark, docs, data_dir), name)
        before, after = (
            dict(collect_rows(df.select("doc_id", "text"))) for df in (docs, filtered)
        )
        assert filtered.dtypes == docs.dtypes
        assert (set(before) - set(after)) & set(texts) == set(injected)
        assert (FOOTER in after[0]) == (injected is low_quality)
        docs = filtered
    before, after = (
        sum(len(plain_words(text)) for (text,) in collect_rows(df.select("text")))
        for df in (docs, mix_stage(spark, docs, data_dir))
    )
    assert abs(after - before) <= 2


def test_removes_rare_boilerplate_and_keeps_one_copy_of_heavily_duplicated_text(spark):
    rng = Random(13)
    texts = [" ".join(generate_words(rng, 30)) for _ in range(401)]
    rows = [(n, text + FOOTER * (n < 6)) for n, text in enumerate(texts)]
    rows += [(500 + n, texts[-1]) for n in range(1000)]
    cleaned = corpus_pipeline.drop_boilerplate(spark, documents(spark, rows), "")
    assert dict(collect_rows(cleaned.select("doc_id", "text"))) == dict(rows) | dict(
        enumerate(texts)
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, cleaned, "")
    assert sorted(collect_rows(deduplicated.select("doc_id", "text"))) == list(
        enumerate(texts)
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mix = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert mix.isEmpty() and {"doc_id", "text", "epoch", "progress"} <= set(mix.columns)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "4m"
