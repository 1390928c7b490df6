"""Find and remove passages of benchmark texts in training documents.

Benchmark texts are cut into windows of ten words (a shorter text is one
window). The hashes of all windows form a set that is broadcast, every window
of every document is looked up in it, and the few hits are then compared word
by word with the benchmark. Everything runs in built-in expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import joined_by_shuffle, stage, without

WINDOW = 10
#: Up to this many windows (8 bytes each) the set is broadcast; a larger one is joined by shuffle.
MAX_BROADCAST_WINDOWS = 5_000_000
#: A word: ASCII letters and digits and every non-ASCII character.
_WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

HIT_COLUMNS = ("n_words", "n_hit", "items")


def _row_key() -> Column:
    """What hits are joined back on: ``doc_id``, or a hash of the text of a row without one.

    Rows may share a key, as each compares the hits with its own words.
    """
    return F.coalesce(F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WORD_BREAK), "")


def words_of(text: str = "text") -> Column:
    """Words of a text with A to Z in lower case; empty for NULL."""
    return split_words(F.translate(text, ascii_uppercase, ascii_lowercase))


def with_window_keys(df: DataFrame, length: int) -> DataFrame:
    """Add ``keys_<length>``: a hash of every ``length`` consecutive elements of ``h1``.

    Hashes of 2, 4 and 8 elements are built from one another, so a window
    costs a few steps whatever its length.
    """
    have = {1}

    def add(df: DataFrame, name: str, left: str, right: str, offset: int) -> DataFrame:
        n = F.greatest(F.size(right) - offset, F.lit(0))
        return df.withColumn(name, F.zip_with(F.slice(left, 1, n), F.slice(right, offset + 1, n), lambda a, b: F.xxhash64(a, b)))

    done, current = 0, ""
    for power in (1 << i for i in range(length.bit_length())):
        if power not in have and f"h{power}" not in df.columns:
            df = add(df, f"h{power}", f"h{power // 2}", f"h{power // 2}", power // 2)
        if length & power:
            df = add(df, f"w{length}_{power}", current, f"h{power}", done) if current else df
            current = f"w{length}_{power}" if current else f"h{power}"
            done += power
    return df.withColumn(f"keys_{length}", F.col(current))


def _keyed_windows(texts: DataFrame, lengths: list[int], *columns: str) -> DataFrame:
    """``columns``, ``length``, ``start`` and ``key`` of every window of ``text``, letter case ignored.

    Upper case follows from each letter alone; lower case depends on the next
    one for a Greek sigma.
    """
    df = texts.select(*columns, F.transform(split_words(F.upper("text")), lambda w: F.xxhash64(w)).alias("h1"))
    for n in lengths:
        df = with_window_keys(df, n)
    each = F.array(*[F.struct(F.lit(n).alias("length"), F.col(f"keys_{n}").alias("keys")) for n in lengths])
    # The outer forms keep Spark from testing the arrays for emptiness first, which would compute them twice.
    sized = df.select(*columns, F.explode_outer(each).alias("w")).select(*columns, "w.length", "w.keys")
    return sized.select(*columns, "length", F.posexplode_outer("keys").alias("start", "key")).where(F.col("key").isNotNull())


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(key, phrase, items)``: each distinct window of ``benchmark(item_id, text)``, its hash and its items."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text", words_of().alias("words"))
    items = stage(items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window))), "benchmark_items")
    lengths = sorted(r[0] for r in items.select("size").distinct().collect())  # at most `window` values
    if not lengths:
        return items.select(F.lit(0).cast("long").alias("key"), F.col("words").alias("phrase"), F.array("item").alias("items"))
    cut = _keyed_windows(items, lengths, "item", "words", "size").where("length = size")
    phrases = cut.select("item", "key", F.slice("words", F.col("start") + 1, F.col("length")).alias("phrase"))
    return phrases.groupBy("key", "phrase").agg(F.collect_set("item").alias("items"))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans`` for every row.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` lists the benchmark items with an occurring window (as sorted
    strings) and ``spans`` the hit ranges of words as ``(first, after)``,
    counted from 0 and disjoint. A NULL or empty text has no words. Input
    columns named like an added column are replaced.
    """
    windows = stage(benchmark_windows(benchmark, window), "benchmark_windows")
    lengths = [r[0] for r in windows.select(F.size("phrase")).distinct().collect()]  # at most `window` values
    keys = windows.select("key").distinct()
    if keys.count() <= MAX_BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    scanned = _keyed_windows(docs.select("text", _row_key().alias("row_key")), lengths or [window], "row_key")
    found = scanned.join(keys, "key").join(windows, "key").where(F.size("phrase") == F.col("length"))
    # A document's hits are at most its words.
    by_doc = found.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "phrase", "items"))).alias("hits"))
    return _verified(docs, stage(by_doc, "benchmark_hits"))


def _verified(docs: DataFrame, by_doc: DataFrame) -> DataFrame:
    """Join the hits to their documents and keep those whose words equal the benchmark's."""
    rows = without(docs, *HIT_COLUMNS, "spans", "hits", "words", "row_key").withColumn("row_key", _row_key())
    rows = rows.join(joined_by_shuffle(by_doc), "row_key", "left")
    rows = rows.withColumn("words", F.when(F.col("hits").isNotNull(), words_of()))
    same = F.filter("hits", lambda h: F.slice("words", h["start"] + 1, F.size(h["phrase"])) == h["phrase"])
    checked = rows.withColumn("hits", F.coalesce(same, F.array().cast(by_doc.schema["hits"].dataType)))

    def merge(spans: Column, hit: Column) -> Column:
        """Extend the last span when the hit touches it, else begin a new one; hits come in order."""
        end = hit["start"] + F.size(hit["phrase"])
        last = F.try_element_at(spans, F.lit(-1))
        grown = F.struct(last["first"].alias("first"), F.greatest(last["after"], end).alias("after"))
        new = F.struct(hit["start"].alias("first"), end.alias("after"))
        touches = F.coalesce(last["after"] >= hit["start"], F.lit(False))
        return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(grown))).otherwise(F.concat(spans, F.array(new)))

    spans = F.aggregate("hits", F.array().cast("array<struct<first:int,after:int>>"), merge)
    counted = checked.withColumns(
        {
            "n_words": F.size(F.coalesce("words", split_words(F.col("text")))).cast("long"),
            "items": F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))),
            "spans": spans,
        }
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    kept = [F.col(f"`{c}`") for c in without(docs, *HIT_COLUMNS, "spans", "hits", "words", "row_key").columns]
    return counted.select(*kept, "n_words", n_hit.alias("n_hit"), "items", "spans")


def remove_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, columns unchanged."""
    marked = find_hits(docs.withColumn("doc", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("doc_id", "text", "doc"), benchmark)
    return marked.where(F.col("n_hit") == 0).select("doc.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit word cut out of ``text``; what stands between words stays."""
    marked = find_hits(docs, benchmark)
    words = F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))
    between = F.split("text", _WORD, -1)
    inside = lambda i: F.exists("spans", lambda s: (i >= s["first"]) & (i < s["after"]))
    pieces = F.zip_with(
        F.transform(words, lambda w, i: F.when(inside(i), F.lit("")).otherwise(w)), between, lambda w, b: F.concat(b, F.coalesce(w, F.lit("")))
    )
    cut = F.when(F.col("n_hit") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return marked.withColumn("text", cut).select(*[F.col(f"`{c}`") for c in docs.columns if c in marked.columns])
