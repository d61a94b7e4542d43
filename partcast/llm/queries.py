"""Text operator queries with production settings; most take a SparkSession and a data directory.

Each query processes its full input table and returns counts and digests instead of large outputs.
Where a result can be expressed in SQL, ``sql/`` has a DuckDB query that the tests compare against.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    every,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    split,
    struct,
    transform,
    try_sum,
    when,
)

from partcast.llm import (
    bpe,
    chat,
    mixing,
    personal_data,
    secret_scan,
    simhash,
    spans,
    url_filter,
)
from partcast.llm.centroid_clustering import SubvectorKMeans
from partcast.llm.expressions import or_empty
from partcast.llm.license_scan import LICENSE_NAMES, find_licenses
from partcast.llm.quality_classifier import score_quality
from partcast.llm.quality_rules import evaluate_quality
from partcast.llm.source_divergence import DivergenceAudit
from partcast.llm.spot_signatures import SpotSigs, as_hex
from partcast.session import single_row_df

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# A host is blocklisted if its name contains any of these words.
BLOCKED_HOST_WORDS = (
    "adult",
    "betting",
    "casino",
    "gambling",
    "porn",
    "spam",
    "warez",
    "xxx",
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUALITY_SCORE_THRESHOLD = 0.7
# Fingerprints are treated as unrelated if their length-based similarity bound is below this value.
MIN_SIMILARITY = 0.05


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def duckdb_sql(name: str) -> str:
    """Load a DuckDB query from ``sql/``. It expects views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page, using the host blocklist if no rule matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    policy = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = single_row_df(spark).select(inline(policy)).toDF("verdict", "host", "path")
    blocked_hosts = pages.select(url_filter.extract_host("url").alias("host")).filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(BLOCKED_HOST_WORDS)))
    )
    return url_filter.apply_url_rules(pages, rules, blocked_hosts).drop("url")


def fingerprint_report(versions: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and compute its similarity to ``edited_text`` and ``next_text``.

    Returns one row with its ``doc_id`` per input row, including duplicates. Texts are not
    truncated, null text is treated as empty, and two empty texts have similarity 1.
    """
    matcher = SpotSigs()
    scorer = SpotSigs(threshold=MIN_SIMILARITY)
    text_sigs, edited_sigs, next_sigs = (col("sets")[i] for i in range(3))
    return versions.select(
        "doc_id",
        length(or_empty("text")).cast("bigint").alias("n_chars"),
        sha2(or_empty("edited_text"), 256).alias("edited_sha256"),
        matcher.signatures_of_each("text", "edited_text", "next_text").alias("sets"),
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex(text_sigs).alias("fingerprint"),
        as_hex(edited_sigs).alias("edited_fingerprint"),
        scorer.likeness(text_sigs, edited_sigs).alias("near_edited"),
        scorer.likeness(text_sigs, next_sigs).alias("near_next"),
        matcher.length_partition(size(text_sigs)).alias("length_partition"),
        matcher.is_match(text_sigs, edited_sigs).alias("matches_edited"),
        matcher.is_match(text_sigs, next_sigs).alias("matches_next"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Compute counts and digests per conversation using only its formatted text and loss mask.

    Nulls, ties and duplicate rows are handled as in ``chat.format_conversations``. Hashing needs
    the full text, so each conversation must fit in a single row.
    """
    formatted = col("formatted")
    newline = lit("\n")
    parsed_columns = {
        "turns": chat.parse_turns(formatted),
        "trained": array_join(
            chat.extract_loss_texts(formatted, col("loss_spans")), ""
        ),
    }
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    conversations = chat.join_pieces(chat.format_conversations(turns))
    return conversations.withColumns(parsed_columns).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )


def standard_mix() -> mixing.TrainingMix:
    """Build a corpus-sized mix that cycles source weights through 1, 2, 3 and prioritizes prose."""
    return mixing.TrainingMix(
        mixing.cycling_weights(SOURCE_WEIGHT_CYCLE), mixing.prose_ratio()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix takes from each document, and its source's target."""
    plan = standard_mix().plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of known-format matches."""
    scanned_docs = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(scanned_docs, secret_scan.KNOWN_FORMAT_DETECTORS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of seed detector matches."""
    scanned_docs = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _span_report(scanned_docs, personal_data.SEED_DETECTORS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, using those labelled good as positives, excluding a 25% holdout."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    positives = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    return score_quality(read_table(spark, data_dir, "documents"), positives).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "class_prior",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics and whether it passes the weighted quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_docs = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", "p_quality"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of ids and bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of exact common license name matches."""
    names = [notice.phrase for notice in LICENSE_NAMES]
    exact_matches = F.filter(
        "notices", lambda m: m["phrase"].isin(names) & (m["edits"] == 0)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return find_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("bigint").alias("n_base"),
        array_min(exact_matches["word"]).alias("first_word"),
        array_max(exact_matches["word"]).alias("last_word"),
        format_labels(exact_matches["label"]).alias("base_labels"),
        format_labels(concat(exact_matches["label"], "licenses")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's cluster and distance, with inertias and a centroid digest."""
    assignments, clusters = SubvectorKMeans().fit(
        read_table(spark, data_dir, "embeddings")
    )
    inertia_df = clusters.agg(
        when(every(col("inertia").isNotNull()), try_sum("inertia"))
    )
    centroid_csv = array_join(col("centroid").cast("array<string>"), ",")
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        inertia_df.scalar().alias("inertia"),
        sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    joined = assignments.join(broadcast(cluster_stats), "cluster")
    return joined.select(
        *assignments.columns, "cluster_inertia", "inertia", "centroid_sha256"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from same-language sources and its overrepresented terms."""
    return DivergenceAudit().report(read_table(spark, data_dir, "documents"))


def _span_report(
    scanned_docs: DataFrame, detectors: Sequence[spans.Detector]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in detectors]
    return scanned_docs.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(spans.format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
