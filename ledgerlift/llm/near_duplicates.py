"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

A text is the set of its five-word shingles. Texts with equal sets are one
class from the start. MinHash signatures are cut into bands; sharing a band
makes two texts candidates, and the number of bands and rows follows from the
wanted recall. Candidate groups are then compared on their full shingle sets by
matrix products, which return counts and a spanning forest instead of pairs: no
link is lost, and none is written out one by one.

A large group is mostly many versions of one text. Jaccard distance is a
metric, so the distance of two texts from that common text often settles
whether they are linked: both near it, they are; one near and one far, they are
not. Texts near it are therefore counted, not compared. The others are split
into blocks, and each pair of blocks that is still open is compared in a task
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import joined_by_shuffle, own_key, row_id, stage
from ledgerlift.llm.words import ALPHANUMERIC, hash_spans, mix, ngram_hashes, text_bytes, word_spans
from ledgerlift.operators.graph import connected_components

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
BLOCK = 400
#: Texts of a large group, about, from which its common text is taken.
CENTRE_TEXTS = 50
_CHUNK = 4096
CORE, RING, FAR = 0, 1, 2


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows for each: the longest bands that find a pair at the threshold with the wanted chance."""
    for rows in range(16, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def shingle_set(text: str | None, n: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of a whole text's word n-grams, letter case and punctuation ignored.

    A text of fewer words is one shingle; a text without words has none.
    """
    data = text_bytes((text or "").lower())
    words = hash_spans(data, *word_spans(data, ALPHANUMERIC))
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words


def signature_bands(shingles: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash signature."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), _CHUNK):
        least = np.minimum(least, (shingles[i : i + _CHUNK, None] * factors).min(axis=0))
    parts = mix(least).reshape(-1, rows)
    total = np.arange(len(parts), dtype=np.uint64)
    for k in range(rows):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return total


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(doc_id, doc, text_key, content, bands)``: a digest of the shingle set and the band hashes; NULL for texts without words."""
    factors = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, values = [], []
            for text in batch.column(3):
                grams = shingle_set(text.as_py())
                if len(grams):
                    second = mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                    contents.append(f"{int(grams.sum(dtype=np.uint64)):016x}{int(second.sum(dtype=np.uint64)):016x}-{len(grams)}")
                    values.append(signature_bands(grams, factors, rows).view(np.int64))
                else:
                    contents.append(None)
                    values.append(None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(contents, pa.string()), pa.array(values, pa.list_(pa.int64()))],
                names=["doc_id", "doc", "text_key", "content", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id(docs).alias("doc"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, doc long, text_key long, content string, bands array<long>"
    )


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``(node, component)`` of the texts of ``texts(doc_id, bands)`` that share a band with another one."""
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # The band as text is a new key, so that Spark can split a hot one in the join.
    linked = banded.withColumn("band", F.col("band").cast("string")).join(heads.select(F.col("band").cast("string").alias("band"), "head"), "band")
    edges = linked.where(F.col("doc_id") != F.col("head")).select(F.col("doc_id").alias("src"), F.col("head").alias("dst")).distinct()
    return connected_components(stage(edges, "candidate_edges"))


def compare(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each set of ``first`` and each of ``second`` (index arrays) reach the Jaccard threshold."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0) if len(column) else column
    common = np.zeros((len(first), len(second)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _CHUNK):
        a, b = np.searchsorted(column, [low, low + _CHUNK])
        holds = np.zeros((len(sets), _CHUNK), dtype=np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += holds[first] @ holds[second].T
    return common >= threshold * (sizes[first][:, None] + sizes[second][None, :] - common) - 1e-3


def _centre(threshold: float):
    """Shingles that most versions of a group's most copied text have."""

    def centre(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(g.as_py(), dtype=np.uint64) for g in table["grams"]]
        everyone = np.arange(len(sets))
        links = compare(sets, everyone, everyone, threshold)
        np.fill_diagonal(links, True)
        versions = np.flatnonzero(links[links.sum(axis=1).argmax()])
        grams, found = np.unique(np.concatenate([sets[i] for i in versions]), return_counts=True)
        common = grams[2 * found > len(versions)]
        return pa.table({"component": table["component"][:1], "centre": pa.array([common.tobytes()], pa.binary())})

    return centre


def zone(grams: np.ndarray, centre: np.ndarray, threshold: float) -> int:
    """``CORE`` texts are all linked with each other, and none with a ``FAR`` one."""
    common = len(np.intersect1d(grams, centre, assume_unique=True))
    distance = 1 - common / (len(grams) + len(centre) - common)
    if distance <= (1 - threshold) / 2:
        return CORE
    return RING if distance <= 1.5 * (1 - threshold) + 1e-9 else FAR


def place_in_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """``(node, component, copies, grams, zone)``: where each text lies around the common text of its group."""
    chosen = sets.where(F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / CENTRE_TEXTS)) == 0)
    centres = stage(chosen.groupBy("component").applyInArrow(_centre(threshold), "component string, centre binary"), "group_centres")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(3), batch.column(4))
            zones = [zone(*(np.frombuffer(v.as_py() or b"", dtype=np.uint64) for v in pair), threshold) for pair in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(zones, pa.int32())], names=["node", "component", "copies", "grams", "zone"])

    return sets.join(centres, "component", "left").select("node", "component", "copies", "grams", "centre").mapInArrow(
        place, "node long, component string, copies long, grams binary, zone int"
    )


def open_blocks(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts dealt to the pairs of blocks that must be compared, and the links inside each group's core."""
    texts = placed.select("node", "component", "copies", "zone").distinct()  # a row delivered twice is there twice
    in_core = F.col("zone") == CORE

    def blocks(which: int) -> Column:
        return F.ceil(F.count_if(F.col("zone") == which) / BLOCK).cast("int")

    layout = stage(
        texts.groupBy("component").agg(
            blocks(CORE).alias("core"), blocks(RING).alias("ring"), blocks(FAR).alias("far"),
            F.count_if(in_core).alias("core_texts"), F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"), F.min(F.when(in_core, F.col("node"))).alias("root"),
        ),
        "group_layout",
    )
    linked = texts.where(in_core).select("node", own_key("component").alias("component"), "copies").join(layout, "component").select(
        F.col("node").alias("doc_id"), "root", (F.col("core_copies") - F.col("copies")).alias("n_links"), (F.col("core_texts") - 1).alias("n_texts")
    )
    core, ring, end = F.col("core"), F.col("core") + F.col("ring"), F.col("core") + F.col("ring") + F.col("far")

    def by_zone(of_core: Column, of_ring: Column, of_far: Column) -> Column:
        return F.when(in_core, of_core).when(F.col("zone") == RING, of_ring).otherwise(of_far)

    # Blocks are numbered core first, then ring, then far; those that a text is still to meet follow one another.
    start, stop = by_zone(core, F.lit(0), core), by_zone(ring, end, end)
    width = F.greatest(by_zone(core, F.col("ring"), F.col("far")), F.lit(1))
    block = by_zone(F.lit(0), core, ring) + F.pmod(F.xxhash64("node"), width).cast("int")
    dealt = placed.join(layout, "component").select(
        F.col("node").alias("doc_id"), "component", "copies", "grams", block.alias("block"),
        F.explode(F.when(start < stop, F.sequence(start, stop - 1))).alias("other"),
    )
    return dealt, linked


def _verify(threshold: float):
    """Compare one pair of blocks: partial link counts for each text and the edges of a spanning forest."""

    def verify(table: pa.Table) -> pa.Table:
        # A row delivered twice brings its text twice.
        table = table.combine_chunks()
        table = table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])
        ids = table["doc_id"].to_numpy()
        copies = table["copies"].to_numpy()
        sets = [np.frombuffer(g.as_py(), dtype=np.uint64) for g in table["grams"]]
        left, right = table["low"][0].as_py(), table["high"][0].as_py()
        block = table["block"].to_numpy()
        first, second = np.flatnonzero(block == left), np.flatnonzero(block == right)
        links = compare(sets, first, second, threshold)
        if left == right:
            np.fill_diagonal(links, False)
        partners, texts = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
        partners[first] += links @ copies[second]
        texts[first] += links.sum(axis=1)
        if left != right:
            partners[second] += links.T @ copies[first]
            texts[second] += links.sum(axis=0)
        root = ids.copy()
        while True:  # every text takes the smallest id it can reach
            before = root.copy()
            if links.any():
                big = np.iinfo(np.int64).max
                root[first] = np.minimum(root[first], np.where(links, root[second][None, :], big).min(axis=1))
                root[second] = np.minimum(root[second], np.where(links, root[first][:, None], big).min(axis=0))
            if (root == before).all():
                break
        return pa.table({"doc_id": ids, "root": root, "n_links": partners, "n_texts": texts})

    return verify


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``(doc_id, class_id, n_links, n_texts, doc, text_key, is_first)`` for every row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest ``doc_id`` that a chain of links leads to,
    ``n_links`` the number of other rows at or above the threshold and
    ``n_texts`` how many different texts they hold. Texts without words (also
    NULL) are classes of their own. Every row is a document, also if rows share
    a ``doc_id``; one without takes a hash of its text for it, in ``doc``.
    ``is_first`` marks the row that stands for its class: the one with the
    smallest ``doc``, then ``text_key`` (a hash of the text). Equal rows are
    marked alike.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = stage(signatures(docs, bands, rows), "signatures")
    # From here on a text is known by a hash of its shingle set's digest.
    texts = stage(
        signed.where(F.col("content").isNotNull()).groupBy("content")
        .agg(F.min(F.struct("doc", "text_key")).alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))
        .withColumn("node", F.xxhash64("content")),
        "distinct_texts",
    )
    groups = candidate_groups(texts.select(F.col("node").alias("doc_id"), "bands"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = groups.withColumn("component", F.col("component").cast("string")).join(
        sizes.select(F.col("component").cast("string").alias("component"), "n"), "component"
    )
    members = stage(
        members.join(texts.select("node", "first", "copies"), "node").select("first.doc", "first.text_key", "node", "component", "n", "copies"),
        "candidates",
    )

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t).tobytes() for t in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())], names=["node", "component", "n", "copies", "grams"])

    chosen = docs.select(row_id(docs).alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    whole = joined_by_shuffle(members).join(chosen, ["doc", "text_key"]).select("node", "component", "n", "copies", "text")
    sets = stage(whole.mapInArrow(grams, "node long, component string, n long, copies long, grams binary"), "shingle_sets")
    dealt, in_core = open_blocks(stage(place_in_groups(sets.where(F.col("n") > BLOCK), threshold), "large_groups"))
    small = sets.where(F.col("n") <= BLOCK).select(
        F.col("node").alias("doc_id"), "component", "copies", "grams", F.lit(0).alias("block"), F.lit(0).alias("other")
    )
    paired = small.unionByName(dealt).select(
        "doc_id", "component", "copies", "block", "grams", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    compared = paired.groupBy("component", "low", "high").applyInArrow(_verify(threshold), "doc_id long, root long, n_links long, n_texts long")
    found = stage(compared.unionByName(in_core), "links")
    counts = found.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"), F.sum("n_texts").alias("n_texts")).withColumnRenamed("doc_id", "node")
    joined = connected_components(found.where("root <> doc_id").select(F.col("doc_id").alias("src"), F.col("root").alias("dst")).distinct())
    classes = texts.select("content", "node", "first", "copies").join(counts, "node", "left").join(joined, "node", "left")
    classes = stage(classes.withColumn("class", F.coalesce("component", "node").cast("string")), "text_classes")
    firsts = classes.groupBy("class").agg(F.min("first").alias("of_class")).select(own_key("class").alias("class"), "of_class")
    by_content = classes.join(firsts, "class").select(own_key("content").alias("content"), "of_class", "copies", "n_links", "n_texts")
    own = F.struct("doc", "text_key")
    return signed.select("doc_id", "doc", "text_key", "content").join(by_content, "content", "left").select(
        "doc_id",
        F.coalesce("of_class.doc", "doc").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
        "doc", "text_key", (F.col("of_class").isNull() | (F.col("of_class") == own)).alias("is_first"),
    )
