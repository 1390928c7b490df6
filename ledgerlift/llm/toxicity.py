"""Toxicity scores from a lexicon that also catches misspelled terms.

A lexicon of abusive words and word stems is learned from labelled texts and
joined to a short built-in list. Its terms form a trie, and every distinct
word of the corpus is matched by walking the trie with the word's Levenshtein
automaton, so one walk finds all terms within the allowed edits. How far a
match can be trusted is measured for each term and distance on labelled texts:
a near miss that is an ordinary word counts for nothing. A window around each
match separates quoted use from direct abuse.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import stage

#: English insults that the lexicon holds whatever the labels show.
SEED_TERMS = (
    "asshole", "bastard", "bitch", "clown", "coward", "cretin", "degenerate", "disgusting", "dumbass", "failure",
    "filthy", "idiot", "imbecile", "loser", "moron", "pathetic", "pervert", "retard", "scumbag", "scum", "stupid",
    "trash", "vermin", "worthless",
)
#: Labelled texts at most that terms and their reliability are learned from.
MAX_FIT_DOCS = 8_000
STEM_LENGTHS = range(4, 10)
WINDOW_CHARS = 200
_WORD = re.compile(r"\w+(?:[*@$!]+\w+)*")
#: ASCII marks that end a word; those that hide a letter (as in id*ot) do not.
_BREAKS = bytes(b if b >= 0x80 or chr(b).isalnum() or b in b"_*@$!" else 0x20 for b in range(256))
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‹": "›"}


def allowed_edits(term: str, stem: bool) -> int:
    """Edits that still count as a misspelling: none in short terms, two in long ones."""
    return 0 if len(term) < 5 + stem else 1 if stem or len(term) < 9 else 2


class LexiconTrie:
    """Terms by their letters; a stem also matches words that go on after it."""

    def __init__(self, terms: dict[str, bool]):
        """``terms`` maps each term to whether it is a stem."""
        self.root: dict = {}
        self.longest = max((len(t) + allowed_edits(t, s) for t, s in terms.items()), default=0)
        self.most_edits = max((allowed_edits(t, s) for t, s in terms.items()), default=0)
        self.shortest = min((len(t) - allowed_edits(t, s) for t, s in terms.items()), default=0)
        for term, stem in terms.items():
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node.setdefault("", []).append((term, stem, allowed_edits(term, stem)))
        # With k edits, one of k + 1 parts of the term stays whole: the first at the
        # word's start, the last at its end (not for a stem), or one in between.
        starts, ends, inner = set(), set(), set()
        for term, stem in terms.items():
            n = allowed_edits(term, stem) + 1
            parts = [term[len(term) * i // n : len(term) * (i + 1) // n] for i in range(n)]
            starts.add(parts[0])
            inner.update(parts[1:] if stem else parts[1:-1])
            ends.update(parts[-1:] if not stem else ())
        self.starts, self.ends = tuple(starts), tuple(ends)
        self.inner = re.compile("|".join(map(re.escape, sorted(inner))) or r"(?!)")

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term within its allowed edits and the distance; None when there is none.

        The automaton's state is one bit set for each number of edits: bit i is
        set when the path so far equals the first i letters of the word after
        that many edits. A branch ends when no bit is left.
        """
        # No whole term reaches further than this, and a stem looks no further.
        word = word[: self.longest + 1]
        if len(word) < self.shortest or not (word.startswith(self.starts) or word.endswith(self.ends) or self.inner.search(word)):
            return None
        places: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(word):
            places[letter] |= 1 << i
        full, k = (1 << (len(word) + 1)) - 1, self.most_edits
        best: tuple[int, int, str] | None = None
        waiting = [(self.root, [(1 << (d + 1)) - 1 & full for d in range(k + 1)])]
        while waiting:
            node, state = waiting.pop()
            for letter, child in node.items():
                if letter == "":
                    for term, stem, edits in child:
                        for d in range(edits + 1):
                            if state[d] if stem else state[d] >> len(word):
                                best = min(best or (99, 0, ""), (d, -len(term), term))
                                break
                    continue
                here = places.get(letter, 0)
                after = [(state[0] & here) << 1]
                for d in range(1, k + 1):
                    after.append((((state[d] & here) | state[d - 1] | after[d - 1]) << 1 | state[d - 1]) & full)
                if after[k]:
                    waiting.append((child, after))
        return best and (best[2], best[0])


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around ``text[start:end]`` opens a quotation before it and closes it after it."""
    before = text[max(0, start - WINDOW_CHARS) : start].rpartition("\n")[2]
    after = text[end : end + WINDOW_CHARS].partition("\n")[0]
    for opening, closing in _QUOTES.items():
        if opening == closing:
            if before.count(opening) % 2 and closing in after:
                return True
        elif before.rfind(opening) > before.rfind(closing) and closing in after:
            return True
    return False


@dataclass
class Lexicon:
    """Terms, and how often a text with such a match is toxic."""

    terms: dict[str, bool]
    #: Share of toxic texts by (term, edits), and for a term without evidence by edits.
    trust: dict[tuple[str, int], float] = field(default_factory=dict)
    usual: tuple[float, ...] = (0.9, 0.6, 0.4)
    #: For a near miss of a learned term without evidence: too weak to decide alone.
    unproven: float = 0.2
    quoted_factor: float = 0.3
    no_match: float = 0.02

    def hits(self, trie: LexiconTrie, known: dict[bytes, bool], text: str | None) -> dict[tuple[str, int], bool]:
        """Each (term, edits) that a whole text holds, and whether all its places are quoted.

        ``known`` remembers which raw words hold a match; only texts with one are searched for places.
        """
        text = (text or "").lower()
        words = set(text.encode("utf-8", "replace").translate(_BREAKS).split())
        for word in words.difference(known):
            known[word] = any(self.trusted(trie.match(w)) for w in _WORD.findall(word.decode()))
        found: dict[tuple[str, int], bool] = {}
        if any(map(known.__getitem__, words)):
            matches = {w: trie.match(w) for w in set(_WORD.findall(text))}
            for place in _WORD.finditer(text):
                key = matches[place[0]]
                if self.trusted(key) and found.get(key, True):
                    found[key] = is_quoted(text, *place.span())
        return found

    def trusted(self, key: tuple[str, int] | None) -> bool:
        """False for a near miss that turned out to be harmless more often than not."""
        return key is not None and self.trust.get(key, 1.0) >= 0.5

    def score(self, hits: dict[tuple[str, int], bool]) -> float:
        """Chance that at least one match is abuse."""
        clean = 1 - self.no_match
        for key, quoted in hits.items():
            usual = self.unproven if key[1] and key[0] not in SEED_TERMS else self.usual[key[1]]
            clean *= 1 - self.trust.get(key, usual) * (self.quoted_factor if quoted else 1)
        return 1 - clean


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    for batch in batches:
        yield batch, batch.column(column).to_pylist()


def learn_terms(labelled: DataFrame, base_rate: float, min_precision: float = 0.9, max_terms: int = 2_000) -> dict[str, bool]:
    """Words and stems of ``labelled(doc_id, text, label)`` that mark toxic texts.

    A text counts for a term through the word before the term's first place,
    and each such pair counts once, so a thousand copies of one text weigh as
    much as one. A term must be toxic in ``min_precision`` of its pairs and
    beat chance among all terms tried (log-likelihood ratio).
    """

    schema = pa.schema([("term", pa.string()), ("before", pa.string()), ("label", pa.int32())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: list[str] = []
        befores: list[str] = []
        toxic: list[int] = []
        for batch, texts in _texts(batches, 0):
            for text, label in zip(texts, batch.column(1).to_pylist()):
                seen: dict[str, str] = {}
                before = ""
                for word in _WORD.findall((text or "").lower()):
                    if len(word) >= STEM_LENGTHS[0] and word not in seen:
                        seen[word] = before
                        for n in STEM_LENGTHS:
                            if n < len(word):
                                seen.setdefault(word[:n] + "-", before)
                    before = word
                terms += seen
                befores += seen.values()
                toxic += [label] * len(seen)
                if len(terms) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(befores), pa.array(toxic, pa.int32())], schema=schema)
                    terms, befores, toxic = [], [], []
        if terms:
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(befores), pa.array(toxic, pa.int32())], schema=schema)

    rows = labelled.select("text", F.col("label").cast("int")).mapInArrow(pairs, "term string, before string, label int")
    counts = rows.distinct().groupBy("term").agg(F.sum("label").alias("up"), F.count("label").alias("n")).where("up > 1")
    share, base = F.col("up") / F.col("n"), min(max(base_rate, 1e-3), 0.999)
    clean = F.col("n") - F.col("up")
    gain = F.col("up") * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0.0)
    best = counts.where(share >= min_precision).withColumn("gain", gain)
    top = best.orderBy(F.desc("gain"), F.desc(F.length("term")), "term").limit(max_terms).collect()
    limit = 1 + np.log(1 + labelled.count() * 10)
    chosen: dict[str, int] = {}
    for term, up, n, row_gain in sorted(top, key=lambda r: (-r[3], r[0].endswith("-"), -len(r[0]), r[0])):
        stem = term.rstrip("-")
        covered = any(term.startswith(c[:-1]) for c in chosen if c.endswith("-"))
        rest = up - sum(v for c, v in chosen.items() if term.endswith("-") and c.startswith(stem))
        if row_gain >= limit and not covered and rest > 0.2 * up:
            chosen[term] = up
    return {t.rstrip("-"): t.endswith("-") for t in chosen}


def fit_lexicon(labelled: DataFrame, seeds: tuple[str, ...] = SEED_TERMS) -> Lexicon:
    """Learn terms and their reliability from ``labelled(doc_id, text, label)``; NULL labels are left out.

    Without labelled rows the lexicon holds the seeds with their usual trust.
    """
    labelled = labelled.where(F.col("label").isNotNull())
    n, up = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    terms = dict.fromkeys(seeds, False)
    if not up:
        return Lexicon(terms)
    base_rate = up / n
    lexicon = Lexicon(terms | learn_terms(labelled, base_rate))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = LexiconTrie(lexicon.terms), {}
        for batch, texts in _texts(batches, 0):
            out = []
            for text, label in zip(texts, batch.column(1).to_pylist()):
                found = lexicon.hits(trie, known, text)
                exact = any(not edits and not quoted for (_, edits), quoted in found.items())
                # A near miss beside an exact term says nothing about itself.
                out += [(t, e, q, label) for (t, e), q in found.items() if not (e or q) or not exact]
                out += [("", 0, False, label)] * (not found)
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.bool_(), pa.int32()))],
                names=["term", "edits", "quoted", "label"],
            )

    seen = (
        labelled.select("text", F.col("label").cast("int"))
        .mapInArrow(evidence, "term string, edits int, quoted boolean, label int")
        .groupBy("term", "edits", "quoted")
        .agg(F.sum("label"), F.count("label"))
        .collect()
    )
    quoted_up = quoted_n = 0
    for term, edits, quoted, toxic, total in seen:
        if not term:
            lexicon.no_match = (toxic + 0.02) / (total + 1)
        elif quoted:
            quoted_up, quoted_n = quoted_up + toxic, quoted_n + total
        else:
            prior = lexicon.usual[edits]
            lexicon.trust[term, edits] = (toxic + 2 * prior) / (total + 2)
    lexicon.quoted_factor = (quoted_up + 10 * lexicon.quoted_factor) / (quoted_n + 10)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score, terms)`` for every row of ``docs``: the chance of abuse and the terms found."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = LexiconTrie(lexicon.terms), {}
        for batch, texts in _texts(batches, 1):
            found = []
            for text in texts:
                if len(known) > 1_000_000:
                    known.clear()
                found.append(lexicon.hits(trie, known, text))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([lexicon.score(f) for f in found], pa.float64()),
                    pa.array([sorted({t for t, _ in f}) for f in found], pa.list_(pa.string())),
                ],
                names=["doc_id", "score", "terms"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, terms array<string>")


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_fit_docs: int = MAX_FIT_DOCS) -> DataFrame:
    """Score every row of ``docs``, learning from at most ``max_fit_docs`` rows of ``labels(doc_id, label)``.

    The labelled rows are chosen by a hash of ``doc_id``. Only the text enters a
    score. NULL and empty texts score as texts without a match.
    """
    chosen = labels.where(F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_docs)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_fit_docs bounds the broadcast
    return score_toxicity(docs, fit_lexicon(stage(labelled, "toxicity_sample")))
