"""Entry points that run each operator on its table in a data directory with production settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import pushdown_barrier
from doorstep.llm.boilerplate import MAX_RATIO, MIN_PAGES, remove_boilerplate
from doorstep.llm.corpus import in_fold, read_table
from doorstep.llm.decontamination import MatchSettings, flag_contamination
from doorstep.llm.embedding_dedup import EmbeddingJoin
from doorstep.llm.importance import resample_from_labels
from doorstep.llm.jaccard_join import JaccardJoin
from doorstep.llm.language import fit_language_model
from doorstep.llm.licenses import scan_licenses
from doorstep.llm.mixing import mix_sources
from doorstep.llm.suffix_tree import fit_suffix_tree
from doorstep.llm.token_counts import BoundaryRule, Vocabulary, count_tokens_by_section
from doorstep.llm.web_pages import decode_entities, extract_host, extract_visible_text
from doorstep.operators.frames import spread

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def quality_resampling(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each document's importance weight and sampling decision, based on quality labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_from_labels(docs, labels, seed=seed).decisions


def paragraph_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    rule: BoundaryRule = BoundaryRule.MAJORITY,
) -> DataFrame:
    """Count the tokens in each paragraph, encoding each document once.

    ``vocabulary`` is the path to a .tiktoken file and defaults to a file in ``TOKENIZER_DIR``.
    """
    docs = spread(read_table(spark, data_dir, "documents"))
    return count_tokens_by_section(docs, Vocabulary.load(vocabulary), rule=rule)


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Return each embedding's same-label matches, duplicate group and representative flag."""
    return EmbeddingJoin(read_table(spark, data_dir, "embeddings"), min_cosine).groups()


def page_line_dedup(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Extract each web page's text and remove lines repeated across many pages of its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = pages.selectExpr(
        "page_id",
        f"{extract_host('url')} AS host",
        f"{extract_visible_text('html')} AS text",
    )
    return remove_boilerplate(texts, "host", max_ratio, min_pages).selectExpr(
        "page.page_id",
        "page.host",
        "n_lines",
        "n_dropped",
        f"{decode_entities('page.text')} AS text",
    )


def text_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Group exact and near-duplicate documents by the Jaccard similarity of their shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_size, threshold_pct
    ).groups()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document.

    The base columns count every match of the rules' three literal phrases, even if suppressed.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    phrase_matches = pushdown_barrier("filter(matches, m -> m.kind = 'phrase')")
    return scanned.selectExpr("*", f"{phrase_matches} AS base").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"), weights, share, max_epochs
    )
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability with a suffix tree trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, folds=5)
    tree = fit_suffix_tree(docs.where(f"NOT {held_out}"))
    return tree.score(docs).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{tree.tokens}L AS train_tokens",
        "base_score",
        "score",
        "mean_depth",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    model = fit_language_model(docs.where(f"NOT {held_out}"))
    predictions = model.predict(spread(docs))
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_score: float = MatchSettings.min_score
) -> DataFrame:
    """Flag and locate exact or fuzzy matches of benchmark items in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark, MatchSettings(min_score=min_score))
