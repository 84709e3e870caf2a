"""The operators applied to the tables of a folder: ``job(spark, root)`` reads ``root``/NAME.parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm import chat, decontaminate, filter_audit, line_dedup, lm_score, mixing, quality, shingle_join, simhash, token_alignment, top_k, url_filter, wrappers

# Weights of languages in the training mix.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
TOP_K = 5
QUERY_STEP = 50  # vectors whose id it divides are queries


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages and a digest of the items they come from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read(spark, root, "benchmark"), into="found")
    ids = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        _sha256(ids).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its lines, how many repeat another document's, and a digest of the text that stays."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    marked = line_dedup.mark_repeated_lines(docs, into="drops")
    return marked.select(
        "doc_id",
        F.size(line_dedup.lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.size("drops").cast("long").alias("n_dropped"),
        _sha256(line_dedup.kept_text(F.col("text"), F.col("drops"))).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its fingerprint in hexadecimal digits and its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, root, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the rate at which it enters a mix with the languages' target weights."""
    docs = read(spark, root, "documents").select("doc_id", "source", "lang", "text")
    mixed = mix_languages(docs, read(spark, root, "labels"), into="mix")
    return mixed.select("doc_id", "source", "mix.*")


def mix_languages(docs: DataFrame, labels: DataFrame, into: str = "mix") -> DataFrame:
    """The documents with their rates. Those that ``labels`` covers teach what a language looks like."""
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    return mixing.mix_to_targets(docs, labelled, LANGUAGE_TARGETS, domain_col="lang", into=into)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per page, its host and path, the site rule that decides, and whether it is allowed."""
    return url_filter.judge_urls(read(spark, root, "pages").select("page_id", "url")).select("page_id", "judged.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the probability that it is good, and whether to keep it."""
    docs = read(spark, root, "documents").select("doc_id", "lang", "text")
    scored = quality.score_quality(docs, lang_col="lang", labelled=toxic_examples(docs, read(spark, root, "labels")))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))


def toxic_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About ``quality.LABELLED_ROWS`` labelled documents, chosen by the hash of their id, with ``toxic`` as a boolean."""
    one_in = max(1, labels.count() // quality.LABELLED_ROWS)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    return docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.limit(2 * quality.LABELLED_ROWS)), "doc_id")


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its log10 probability under a word-count model and under an attention model."""
    return lm_score.score_texts(read(spark, root, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The highest integer inner products of every 50th vector with all others."""
    vectors = top_k.usable_vectors(read(spark, root, "embeddings"), "vec_id", "embedding")
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    found = top_k.top_products(vectors.where(F.col("id") % QUERY_STEP == 0), vectors, TOP_K)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def formatted_chats(messages: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss, both read back from the formatted output."""
    chats = chat.read_back(chat.format_chats(messages))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(turns).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        _sha256(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page, its main text and the text's length."""
    found = wrappers.extract_main_text(read(spark, root, "pages"), into="text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how the tokens of two vocabularies cover its text, with a digest of the groups."""
    aligned = token_alignment.align_tokens(read(spark, root, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256(F.col("groups")))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per language, order of five cleaning filters and step, what the step removes and what of it is good or toxic."""
    labels = read(spark, root, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = read(spark, root, "documents").select("doc_id", "lang", "text")
    checked = filter_audit.failed_checks(docs, into="failed").join(labels, "doc_id", "left")
    filters = dict(zip("ABCDE", (F.col("failed")[c] for c in ("short", "repetitive", "shouting", "symbols", "copy"))))
    return filter_audit.audit_filters(checked, filters, F.col("lang"), {"good": F.col("good"), "toxic": F.col("toxic")})


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of different shingles and its group of documents that share nine in ten."""
    return shingle_join.overlapping_documents(read(spark, root, "documents").select("doc_id", "text"))
