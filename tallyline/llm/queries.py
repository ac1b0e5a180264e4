"""Queries that run each operator on its full table in a data directory and return a flat report."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import unigram
from tallyline.llm.decontamination import find_leaks
from tallyline.llm.jaccard_join import near_duplicate_groups
from tallyline.llm.neighbours import find_nearest_neighbours
from tallyline.llm.secret_scan import BASE_RULES, scan_secrets
from tallyline.llm.substring_dedup import remove_repeated_passages
from tallyline.llm.suffix_dedup import remove_repeated_bytes
from tallyline.llm.token_counts import count_tokens, load_encoding
from tallyline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyline.llm.url_filter import filter_urls
from tallyline.sources.order_lines import read_table

URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)
SENTENCE_END = r"[.!?]\s+|\n+"
TOXIC_FROM = 0.7
QUERY_EVERY = 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count_items(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte strings; report counts and a hash of each document's remainder."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count_items("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each sentence. An empty text produces one row with a null sentence.

    A sentence's first token includes the previous sentence's trailing space, and is counted in the
    sentence where it ends.
    """
    docs = _read_documents(spark, data_dir)
    token_counts = count_tokens(
        docs, load_encoding(), rule="last", section_end=SENTENCE_END
    )
    return token_counts.select(
        "doc_id", "n_tokens", F.posexplode_outer("sections")
    ).selectExpr(
        "doc_id",
        "pos AS sentence",
        "col.start AS char_start",
        "col.end AS char_end",
        "CAST(coalesce(col.tokens, 0) AS long) AS n_tokens",
        "coalesce(col.n_crossing, 0) AS n_crossing",
        "n_tokens AS document_tokens",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. The default is to allow."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of base rule matches, plus the spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[_count_items(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on two thirds of the labels, holding out the rest by ``doc_id`` hash."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic passages as token spans."""
    docs = _read_documents(spark, data_dir)
    spans = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage["start"], passage["end"])
    )
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("passages"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum containment."""
    leaks_by_doc = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_by_doc.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _count_items("leaks").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report counts and a hash of the remainder."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), embeddings
    )


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece ids, token count and whether the ids round-trip."""
    encoded = unigram.encode(docs.select("doc_id", "text"), unigram.load_model())
    n_tokens = _count_items("token_ids").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "round_trip", "token_ids")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, with a round-trip decoding check."""
    return encoded_documents(_read_documents(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return near_duplicate_groups(_read_documents(spark, data_dir))
