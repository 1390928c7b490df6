"""Quality rules learned as a decision list over simple text statistics.

Sequential covering (as in RIPPER, Cohen 1995): a rule is a conjunction of
thresholds that is grown on one part of the labelled rows until it covers no
good text, then pruned on the rest. Rows it covers leave, and the next rule is
learned from what remains. The list is applied as one ordered Spark
conditional expression, so it can be read, stored and edited as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.words import NOT_SPACE, hash_spans, ngram_hashes, text_bytes, word_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Further statistics that rules may test; all are counts over the whole text.
EXTRAS = ("n_upper_words", "n_same_words", "n_distinct_words", "n_bare_marks", "n_lines")
REPEAT_WINDOW = 5
#: Labelled rows at most that the list is learned from.
MAX_FIT_ROWS = 50_000

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS_UP = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_LETTERS_LOW = np.isin(np.arange(256), list(range(ord("a"), ord("z") + 1)))
_LETTERS = _LETTERS_UP | _LETTERS_LOW | (np.arange(256) >= 0x80) | np.isin(np.arange(256), list(b"0123456789"))


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` and ``EXTRAS`` of one whole text; all 0 for NULL and empty texts.

    A word is a run of characters other than ASCII white space. A repeated
    word lies in a window of five words that occurs twice or more in the text.
    """
    data = text_bytes(text)
    starts, ends = word_spans(data, NOT_SPACE)
    if not len(starts):
        return (0,) * (len(COUNTS) + len(EXTRAS))
    words = hash_spans(data, starts, ends)
    _, inverse, found = np.unique(ngram_hashes(words, REPEAT_WINDOW), return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    repeated = np.flatnonzero(found[inverse] > 1)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + REPEAT_WINDOW, -1)
    breaks = np.concatenate([[-1], np.flatnonzero(data == 0x0A), [len(data)]])
    filled = np.searchsorted(starts, breaks[:-1], side="right") < np.searchsorted(starts, breaks[1:])
    lines = hash_spans(data, (breaks[:-1] + 1)[filled], breaks[1:][filled])
    first = starts
    total = lambda table: np.add.reduceat(table[data].astype(np.int64), first)
    upper, lower, letters = total(_LETTERS_UP), total(_LETTERS_LOW), total(_LETTERS)
    return (
        len(words),
        int((NOT_SPACE[data] & ((data & 0xC0) != 0x80)).sum()),
        int(_SYMBOLS[data].sum()),
        len(lines) - len(np.unique(lines)),
        int((np.cumsum(edge)[:-1] > 0).sum()),
        int(((upper > 0) & (lower == 0) & (letters > 1)).sum()),
        int((words[1:] == words[:-1]).sum()),
        len(np.unique(words)),
        int((letters == 0).sum()),
        len(lines),
    )


def count_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``COUNTS`` and ``EXTRAS`` for every row of ``docs``."""
    names = ["doc_id", *COUNTS, *EXTRAS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_counts(t.as_py()) for t in batch.column(1)], dtype=np.int64).reshape(-1, len(names) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in table.T]], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(count, ", ".join(f"{n} long" for n in names))


#: What rules test: a rate per word, or the number of words.
RATES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "same_word_share": ("n_same_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "bare_mark_share": ("n_bare_marks", "n_words"),
}


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the ``RATES``; each is 0 for a text without words."""
    return counts.withColumns({k: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for k, (a, b) in RATES.items()})


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``<`` when ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] >= self.threshold if self.above else table[self.feature] < self.threshold

    def expression(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.above else F.col(self.feature) < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.mask(table)
    return rows


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain (FOIL) on ``rows``, midway between two values."""
    labels = bad[rows]
    p0, n0 = labels.sum(), (~labels).sum()
    base = np.log2(p0 / (p0 + n0))
    best: tuple[float, Condition | None] = (0.0, None)
    for feature, column in table.items():
        values = column[rows]
        order = np.argsort(values, kind="stable")
        v, l = values[order], labels[order]
        cut = np.flatnonzero(v[1:] > v[:-1]) + 1
        if not len(cut):
            continue
        p_low, n_low = np.cumsum(l)[cut - 1], np.cumsum(~l)[cut - 1]
        for above, p, n in ((False, p_low, n_low), (True, p0 - p_low, n0 - n_low)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(p + n, 1)) - base), 0.0)
            i = int(gain.argmax())
            if gain[i] > best[0] + 1e-9:
                best = (float(gain[i]), Condition(feature, above, float((v[cut[i] - 1] + v[cut[i]]) / 2)))
    return best


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 3, max_rules: int = 20, seed: int = 5
) -> list[Rule]:
    """Ordered conjunctions that each pick out bad rows; empty when nothing reliable is found.

    Two thirds of the rows grow a rule and the rest prune it. A rule is kept
    when it adds at least ``min_covered`` rows to the list and ``min_precision``
    of them are bad, over both parts and also over the pruning rows alone, which
    must hold one at least; the first rule that fails ends the list.
    """
    grow = np.random.Generator(np.random.PCG64(seed)).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules and (left & bad & grow).any():
        rule: Rule = ()
        rows = left & grow
        while (rows & ~bad).any():
            _, condition = _best_condition(table, bad, rows)
            if condition is None:
                break
            rule, rows = (*rule, condition), rows & condition.mask(table)

        def worth(candidate: Rule) -> float:
            hit = _covered(candidate, table, left & ~grow)
            good, wrong = (hit & bad).sum(), (hit & ~bad).sum()
            return (good - wrong) / max(1, good + wrong)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covered(rule, table, left)
        precise = all((part & bad).sum() >= max(1, min_precision * part.sum()) for part in (hit, hit & ~grow))
        if not rule or hit.sum() < min_covered or not precise:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(labelled: DataFrame, max_fit_rows: int = MAX_FIT_ROWS, **settings) -> list[Rule]:
    """Learn a list from ``labelled``: rows of :func:`with_rates` with ``label`` (0 is bad, NULL is left out).

    At most ``max_fit_rows`` rows are read, chosen by a hash of ``doc_id``.
    """
    features = ["n_words", *RATES]
    rows = labelled.where(F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").select("label", *features)
    sample = rows.limit(max_fit_rows).toPandas()
    return learn_rules({f: sample[f].to_numpy(float) for f in features}, sample["label"].to_numpy() == 0, **settings)


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that a row of :func:`with_rates` meets, from 1; NULL when it meets none."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = rule[0].expression()
        for condition in rule[1:]:
            met = met & condition.expression()
        verdict = F.when(met, F.lit(i)).otherwise(verdict)
    return verdict


def base_failure() -> Column:
    """Fewer than ten words, or more than a fifth of the words repeated in five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
