"""Repeated rows, several texts under one id and missing ids lose no text; pages and words that need care."""

import hashlib
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlift.llm import decontaminate, jobs, lines, mixing, near_duplicates, pages, toxicity, warc
from ledgerlift.session import new_work_dir
from tests.llm.test_corpus_jobs import prose

NOTICE = "All rights reserved by the makers"
#: A row delivered twice, two texts under one id, rows without an id and a near copy; made up for the tests.
ROWS = [
    (1, prose(1, 80), "a"), (1, prose(1, 80), "a"), (5, prose(2, 80), "b"), (5, prose(1, 80), "c"),
    (None, prose(3, 80), "a"), (None, prose(4, 80), "b"), (7, prose(4, 80) + " end", "c"), (8, None, "a"), (8, "", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, i, "x", {"k": 1}) for i, r in enumerate(ROWS)], "doc_id long, text string, source string, cuts int, text_key string, row map<string,int>")


def bag(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates.near_duplicates(docs)
    links = Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in found.where("doc_id is not null").collect())
    none = found.where("doc_id is null").collect()
    classes = {r["class_id"] for r in none}
    assert links[1, 1, 2] == 2 and links[5, 1, 2] == 1 and links[5, 5, 0] == 1 and links[8, 8, 0] == 2
    assert sorted(r["n_links"] for r in none) == [0, 1] and len(classes | {r["class_id"] for r in found.where("doc_id = 7").collect()}) in (2, 3)


def test_one_of_each_class_stays_with_its_own_text(spark, docs):
    kept = jobs.keep_one_of_each_class(spark, docs, "")
    assert kept.columns == docs.columns
    left = bag(kept)
    assert left[1, ROWS[0][1]] == 1 and left[5, ROWS[2][1]] == 1 and (5, ROWS[3][1]) not in left
    assert left[None, ROWS[4][1]] == 1 and left[None, ROWS[5][1]] + left[7, ROWS[6][1]] == 1 and left[8, None] == left[8, ""] == 1


def test_shared_lines_go_from_their_own_text_only(spark, docs):
    rows = [(i, t and f"{t}\n{NOTICE}" if n % 2 else t and f"{NOTICE}\n{t}", s) for n, (i, t, s) in enumerate(ROWS)]
    frame = spark.createDataFrame([(*r, n, 0) for n, r in enumerate(rows)], "doc_id long, text string, source string, cuts int, parts int")
    cut = lines.remove_spread_lines(frame)
    assert cut.columns == [*frame.columns, "n_removed"]
    result = {r["cuts"]: r for r in cut.collect()}
    keepers = [n for n in range(len(rows)) if rows[n][1] and result[n]["text"] == rows[n][1]]
    assert len({rows[n][0] for n in keepers}) == 1
    for n, (_, text, _) in enumerate(ROWS):
        assert result[n]["text"] == (rows[n][1] if n in keepers else text) and result[n]["n_removed"] == (bool(text) and n not in keepers)
    stage = jobs.drop_shared_lines(spark, frame.withColumn("n_removed", F.lit("own")), "")
    assert stage.columns == [*frame.columns, "n_removed"] and {r[0] for r in stage.select("n_removed").collect()} == {"own"}


def test_lines_on_exactly_three_sites_are_all_found(spark):
    wide = spark.range(60000).select(F.col("id").alias("line"), F.explode(F.array(*[F.lit(s) for s in (1, 2, 3)])).alias("s"))
    table = wide.select("line", F.concat(F.lit("site "), F.col("line") * 7 + F.col("s")).alias("site"), F.lit(1).alias("doc"))
    assert lines.spread_lines(table).count() == 60000


def test_every_payload_of_pages_with_one_id_is_stored(spark):
    big = {c: c * 1500 for c in "xyz"}
    rows = [(1, "u", big["x"]), (3, "u", big["x"]), (3, "u", big["y"]), (3, "u", big["z"]), (9, "u", big["z"]), (None, "u", big["z"])]
    folder = new_work_dir(spark, "repeated_pages")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/whole")
    read = warc.read_records(warc.normalize_archives(spark, f"{folder}/whole", f"{folder}/members"), f"{folder}/members").collect()
    digest = {c: hashlib.sha1(t.encode()).hexdigest() for c, t in big.items()}
    found = Counter((r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in read)
    assert found == Counter([
        (1, digest["x"], "revisit", 3), (3, digest["x"], "response", None), (3, digest["y"], "response", None),
        (3, digest["z"], "revisit", 9), (9, digest["z"], "response", None), (None, digest["z"], "response", None),
    ])


def test_final_sigma_hides_no_passage(spark):
    found = decontaminate.find_hits(
        spark.createDataFrame([(1, "ab ΟΔΟΣ.ΔΕΖ cd")], "doc_id long, text string"), spark.createDataFrame([("q", "ΟΔΟΣ ΔΕΖ")], "item_id string, text string")
    )
    assert found.first()["n_hit"] == 2


def test_mixing_rows_with_maps(docs):
    assert mixing.mix_sources(docs).count() == len(ROWS)


def test_long_words_are_matched_like_short_ones():
    trie = toxicity.LexiconTrie({"blorfing": False, "snark": True})
    begin = time.perf_counter()
    assert trie.match("snark" + "x" * 500_000) == ("snark", 0) and trie.match("blorfing" + "x" * 500_000) is None
    assert trie.match("blorfin") == ("blorfing", 1) and time.perf_counter() - begin < 2


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ('<article><h2 id="related-work">R</h2><p class="notice-period">P</p><p>a <span class="ad-hoc">b</span></p></article>', "R\nP\na b"),
        ("<div><p>" + "The story. " * 9 + "</p></div><article>A teaser</article>", ("The story. " * 9).strip() + "\nA teaser"),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be.</p>", "Let x=1 be."),
        ("<p data-x=it's>One</p><p>Two's</p>", "One\nTwo's"),
        ('<p title="a > b">q</p><p x="open>r</p><p>s</p>', "q\nr\ns"),
        ('<div class="site-footer">f</div><div id="cookieBanner">c</div><p>k</p>', "k"),
    ],
)
def test_text_that_element_names_must_not_hide(source, text):
    assert pages.main_text(source, set()) == text


@pytest.mark.parametrize("broken", ['<a href="x" ', "<b>x", '<p x="', "<p a='>", "<!", "<div></p>"])
def test_a_megabyte_of_broken_markup_is_read_in_one_pass(broken):
    begin = time.perf_counter()
    pages.main_text(broken * (1_000_000 // len(broken)), set())
    assert time.perf_counter() - begin < 20


def test_menus_go_by_importance_where_nothing_is_named(spark):
    page = lambda i: f"<div><ul><li>Home</li><li>Contact</li></ul><div><p>{prose(i, 40)}</p><p>{prose(100 + i, 30)}</p></div></div>"
    rows = [(i, f"https://site.test/{i}", page(i)) for i in range(30)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"{prose(i, 40)}\n{prose(100 + i, 30)}" for i in range(30)}
