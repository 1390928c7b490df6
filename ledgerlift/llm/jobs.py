"""Corpus jobs of ``(spark, base_dir)`` over a folder of tables, one result row per document, page or pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.catalog import read_table
from ledgerlift.llm import decontaminate, lines, mixing, near_duplicates, negatives, pages, quality, repeats, rules, toxicity, warc, whitening
from ledgerlift.llm.staging import joined_by_shuffle, packed, row_id, stage
from ledgerlift.session import new_work_dir

#: From this score on a text counts as label 1.
DECISION_SCORE = 0.3


def held_out(folds: int, fold: int) -> Column:
    """True for the rows whose ``doc_id`` hashes into the fold that no label is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def decide(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    """``scores(doc_id, score)`` with the fold and the decision."""
    return scores.select(
        "doc_id", held_out(folds, fold).alias("held_out"), "score", (F.col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    )


def training_labels(spark: SparkSession, base_dir: str, label: str, folds: int, fold: int) -> DataFrame:
    """``(doc_id, label)`` of the labelled rows outside the held-out fold."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col(label).alias("label"))
    return labels.where(~held_out(folds, fold) & F.col("label").isNotNull())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    labels = training_labels(spark, base_dir, "quality", 5, 0)
    return decide(quality.quality_scores(read_table(spark, base_dir, "documents"), labels), 5, 0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix with the sources' target weights takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", mixing.word_count().alias("n_words"))
    mixed = mixing.mix_sources(docs, F.col("n_words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether fixed limits and a learned decision list keep it."""
    counts = rules.with_rates(stage(rules.count_table(read_table(spark, base_dir, "documents")), "text_counts"))
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    learned = rules.fit_rules(counts.where(~rules.base_failure()).join(labels, "doc_id"))
    judged = counts.withColumns({"base_failed": rules.base_failure(), "rule": rules.rule_number(learned)})
    return judged.select("doc_id", *rules.COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    labels = training_labels(spark, base_dir, "toxic", 4, 2)
    return decide(toxicity.toxicity_scores(read_table(spark, base_dir, "documents"), labels), 4, 2)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, give each record its own gzip member, and report what the archives hold."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), f"{folder}/whole")
    index = warc.normalize_archives(spark, f"{folder}/whole", f"{folder}/members")
    return warc.read_records(index, f"{folder}/members")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = pages.extract_text(read_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and a digest of the items found."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    marked = decontaminate.find_hits(docs, read_table(spark, base_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that several sources share, and how many it lost."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return lines.remove_spread_lines(docs).select("doc_id", "n_removed", "text")


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links", "n_texts")


def text_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left without its 400-byte strings that occur elsewhere, with a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, mined against all others.

    The label of every seventh row moves on by one class first, so that the
    labels are not simply the clusters of the vectors.
    """
    rows = read_table(spark, base_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


# Stages of a corpus pipeline: (spark, docs, base_dir) -> DataFrame with the columns of docs.


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, each judged by its own text."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("key"), "doc_id", "text")
    known = keyed.select("key", "doc_id").join(labels, "doc_id").select(F.col("key").alias("doc_id"), "label").distinct()
    scores = quality.quality_scores(keyed.select(F.col("key").alias("doc_id"), "text"), known)
    rejected = scores.where(F.col("score") < DECISION_SCORE).select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(packed(docs).alias("row"), key.alias("key"))
    return rows.join(joined_by_shuffle(rejected), "key", "left_anti").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that several sources share; a document of which nothing is left goes."""
    cut = lines.remove_spread_lines(docs.select(packed(docs).alias("row"), "doc_id", "source", "text"))
    left = (F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0)
    return cut.where(left).select(*[(F.col("text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every near-duplicate class, once if it was delivered twice."""
    classes = near_duplicates.near_duplicates(docs)
    copies = classes.where(~F.col("is_first")).select("doc", "text_key").distinct()
    rows = docs.select(packed(docs).alias("row"), row_id(docs).alias("doc"), F.xxhash64("text").alias("text_key"))
    kept = rows.join(joined_by_shuffle(copies), ["doc", "text_key"], "left_anti")
    return kept.dropDuplicates(["doc", "text_key"]).select("row.*")


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.remove_documents(docs, read_table(spark, base_dir, "benchmark"))


def take_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mixed corpus: every document as often as its source's target weight asks for."""
    return mixing.expand_copies(mixing.mix_sources(docs))
