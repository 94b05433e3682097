"""Corpus jobs over the tables in one folder, each with the parameters used in production.

Each function takes ``(spark, data_dir)`` and returns one row per document (or page,
conversation or drawn token span), with digests in place of long texts and lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.chat import collapse_conversations
from tablescrub.llm.columns import SPACED_WORD
from tablescrub.llm.decontaminate import find_contamination
from tablescrub.llm.licenses import find_licenses
from tablescrub.llm.mixture import mix_sources
from tablescrub.llm.page_text import extract_text
from tablescrub.llm.periodic_runs import find_runs
from tablescrub.llm.prefix_trie import build_trie, with_end_digests
from tablescrub.llm.repeats import remove_repeats
from tablescrub.llm.rule_ensemble import score_quality
from tablescrub.llm.rule_ledger import BASE, FULL, build_ledger, fails
from tablescrub.llm.shards import assign_shards
from tablescrub.llm.simhash import near_duplicates
from tablescrub.llm.toxicity import fit_severity, rate_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once passages of 13 words from earlier documents are cut."""
    kept = remove_repeats(_table(spark, data_dir, "documents"), width=13)
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPACED_WORD), F.lit(0))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group within 3 differing bits."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, by 13-word windows."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
                               span=13, one_in=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for each document; every fifth document by checksum is held out."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = _table(spark, data_dir, "labels").where(remainder != 0)
    scored = score_quality(_table(spark, data_dir, "documents"), labels, accept_from=0.3)
    return scored.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def document_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and rule failures of each document, and what the base and full policies say."""
    ledger = build_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails(BASE).alias("base_failed"), (~fails(FULL)).alias("kept"), "failures")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of toxic language in each document."""
    documents = _table(spark, data_dir, "documents")
    return rate_toxicity(documents, fit_severity(documents, _table(spark, data_dir, "labels")))


#: Sources by what they hold; other sources belong to ``other``.
DOMAINS = {"web": range(0, 5), "news": range(5, 10), "reference": range(10, 15), "forum": range(15, 20)}
DOMAIN_WEIGHTS = {("web",): 4.0, ("news",): 2.0, ("reference",): 3.0, ("forum",): 1.0, ("web", "en"): 2.0}


def draw_mixture(documents: DataFrame) -> DataFrame:
    """As many tokens as the corpus holds, shared out anew over domains, languages and sources.

    No document is drawn more than twice, so small branches run out and others stand in for them.
    """
    domain = F.lit("other")
    for name, members in DOMAINS.items():
        domain = F.when(F.col("source").isin([f"src{i}" for i in members]), name).otherwise(domain)
    tree = documents.select("doc_id", "text", domain.alias("domain"), "lang", "source")
    return mix_sources(tree, levels=["domain", "lang", "source"], weights=DOMAIN_WEIGHTS, budget_share=1.0, max_epochs=2)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for a training mixture, with the pass and the branch they were drawn for."""
    return draw_mixture(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = find_licenses(_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def conversation_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that are not the beginning of a longer one, rendered for training."""
    return collapse_conversations(_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The longest periodic run of each document, with digests of all runs and of the text without them."""
    found = find_runs(documents, min_words=12)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
        (-F.col("top.period")).alias("period"), F.floor(1000 * F.col("top.length") / -F.col("top.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of shared beginnings of conversations, with what each node saves in reading."""
    nodes = with_end_digests(build_trie(turns, conversations))
    return nodes.select(F.col("conv").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), F.col("parent_conv").alias("parent_conv_id"),
                        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 24 shards, and its shard once there are 25."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, 24, carry=["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard")
