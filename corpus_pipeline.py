"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns, regardless of their names. Texts are never truncated, and empty input produces empty
output. The stages are implemented in ``doorstep.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.boilerplate import clean_pages
from doorstep.llm.corpus import read_table, use_small_batches
from doorstep.llm.decontamination import decontaminate
from doorstep.llm.importance import resample_from_labels
from doorstep.llm.jaccard_join import JaccardJoin
from doorstep.llm.mixing import mix_sources, expand_mix
from doorstep.llm.queries import SOURCE_WEIGHTS
from doorstep.sources.scratch import materialize

# A source spans many sites, so each boilerplate line appears in a smaller fraction of its texts.
SOURCE_LINE_RATIO = 0.005


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out junk and toxic text by importance resampling toward documents labelled as good.

    Null or empty texts get weight 1, and null ids are allowed. Duplicate rows are kept or dropped
    together.
    """
    use_small_batches(spark)
    return resample_from_labels(docs, read_table(spark, data_dir, "labels")).sample


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that recur within a source, and drop documents with no lines left.

    Rows with a null or empty text or a null source pass through unchanged. Duplicate texts count
    once per source, so they reach the next stage, which deduplicates them.
    """
    return clean_pages(docs, "source", SOURCE_LINE_RATIO, count_copies=False)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows also count as duplicates. Rows with no words or a null id are always kept.
    """
    use_small_batches(spark)
    return JaccardJoin(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or edited.

    Null and empty texts are kept. Rows with duplicate or null ids are checked independently.
    """
    use_small_batches(spark)
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight.

    Null is treated as its own source, duplicate rows count separately, and texts with no words are
    dropped. Adds ``epoch``, ``n_words`` and ``progress``, overwriting columns with those names.
    """
    return expand_mix(mix_sources(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", keep_good_text),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_by_weight),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
