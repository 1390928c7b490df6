"""Corpus operators against brute-force versions on small rows invented for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.llm import decontaminate, jobs, lines, mixing, near_duplicates, pages, preferences, quality, rules, toxicity, warc
from ledgerlift.session import new_work_dir

DOCS = "doc_id long, text string, source string, copies int, Size string"


def prose(seed, n):
    """Made-up words in random order."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["anre", "thon", "besti", "ouro", "kelm", "virt", "soba", "élan", "drix", "mopu"]) + draw.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = prose(1, 4000)
    data = [(1, None, None), (2, "", "a"), (3, "x", "a"), (4, long_text, "b"), (5, long_text, "c"), (5, long_text, "c"), (6, " \n\t ", "b")]
    return spark.createDataFrame([(i, t, s, 1, "z") for i, t, s in data], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_targets_share_all_text_and_respect_the_limit():
    targets = mixing.share_targets({"b": 10, "a": 1, None: 100, "c": 9}, (5, 2, 1), 3)
    # "a" is held to three times its size; the other 117 are shared 2 : 1 : 5.
    assert targets == {"a": 3, "b": 29.25, "c": 14.625, None: 73.125}


def test_mix_is_repeatable_and_near_its_targets(spark):
    rows = [(i, prose(i, 5 + i % 40), f"s{i % 3}", 1, "z") for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    first, second = (mixing.mix_sources(docs.repartition(n)) for n in (2, 7))
    taken = {tuple(r) for r in first.select("doc_id", "copies").collect()}
    assert taken == {tuple(r) for r in second.select("doc_id", "copies").collect()}
    for row in first.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("w")).collect():
        assert abs(row.w - row.t) <= 45
    assert mixing.expand_copies(first).count() == first.agg(F.sum("copies")).first()[0]


def test_mix_of_odd_and_empty_tables(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.count() == 7 and mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "copies"]
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert mixing.mix_sources(no_docs).count() == 0


def test_quality_model_separates_held_out_texts(spark):
    good = [(i, prose(i, 60), 1) for i in range(120)]
    bad = [(1000 + i, " ".join(w + "%%%" for w in prose(i, 60).split()), 0) for i in range(40)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    scores = quality.quality_scores(rows, rows.where("doc_id % 2 = 0").select("doc_id", "label"))
    tested = {r.doc_id: r.score for r in scores.where("doc_id % 2 = 1").collect()}
    assert min(s for i, s in tested.items() if i < 1000) > 0.5 > max(s for i, s in tested.items() if i >= 1000)


def test_quality_scores_odd_rows_without_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in quality.quality_scores(odd_docs, none).collect()] == [0.5] * 7
    assert quality.quality_scores(no_docs, none).count() == 0


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)})


@pytest.mark.parametrize("text", ["", "a b c d e a b c d e f", "x\ny\nx\n \n \nx", "é #é é é é é é", prose(3, 300) + " " + prose(3, 9)])
def test_text_counts(text):
    found = dict(zip(rules.COUNTS, rules.text_counts(text)))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    filled = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    assert found["n_words"] == len(words) and found["word_chars"] == sum(map(len, words))
    assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert found["n_dup_lines"] == len(filled) - len(set(filled))
    assert found["n_repeat_words"] == repeated_words(text)


def test_decision_list_finds_the_planted_rule():
    draw = np.random.Generator(np.random.PCG64(1))
    table = {"a": draw.random(3000), "b": draw.random(3000)}
    bad = (table["a"] > 0.7) & (table["b"] < 0.4)
    learned = rules.learn_rules(table, bad)
    covered = np.zeros(3000, dtype=bool)
    for rule in learned:
        covered |= np.logical_and.reduce([c.mask(table) for c in rule])
    assert (covered == bad).mean() > 0.98
    assert rules.learn_rules(table, draw.random(3000) < 0.1) == []


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_trie_matches_what_edit_distance_allows():
    terms = {"idiot": False, "worthless": False, "scum": False, "lumpex": True}
    trie, draw = toxicity.LexiconTrie(terms), random.Random(2)
    for _ in range(3000):
        word = list(draw.choice(list(terms)))
        for _ in range(draw.randrange(4)):
            place = draw.randrange(len(word) + 1)
            word[place : place + draw.randrange(2)] = draw.choice(["", "e", "x", "s"])
        word = "".join(word) or "e"
        near = []
        for term, stem in terms.items():
            distance = min(edit_distance(word[:n], term) for n in range(len(word) + 1)) if stem else edit_distance(word, term)
            near += [distance] if distance <= toxicity.allowed_edits(term, stem) else []
        found = trie.match(word)
        assert (found and found[1]) == (min(near) if near else None), word


def test_toxicity_tells_quotes_and_misspellings(spark, odd_docs):
    # Invented insults, one of them misspelled and one quoted.
    texts = ["you idiot", "you idiott", 'they said "you idiot" to us', "a calm day", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    score = [r.score for r in toxicity.toxicity_scores(docs, none).orderBy("doc_id").collect()]
    assert score[0] > score[1] > 0.3 > score[2] > score[3] == score[4]
    assert toxicity.toxicity_scores(odd_docs, none).count() == 7


def test_archives_return_every_page(spark):
    big = "<p>" + "ü" * 600 + "\r\n\r\nWARC/1.1</p>"
    html = [big, big, "short", "short", None, "", big + "x", big]
    docs = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "test-archives")
    warc.write_archives(docs.repartition(3), f"{folder}/whole")
    index = warc.normalize_archives(spark, f"{folder}/whole", f"{folder}/members")
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_records(index, f"{folder}/members").collect()}
    for i, text in enumerate(html):
        data, again = (text or "").encode(), i in (0, 1)
        assert found[i] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 7 if again else None)


def test_main_text_leaves_out_what_is_not_the_article():
    page = (
        "<html><body><header>Site</header><div id='cookie-notice'>We use</div><main><header><h2>Ti &amp; tle</h2></header>"
        "<p>One<br>two <b>three</b>\nfour<p>five<ul><li>a<li>b</ul><div class=comments><p>bad</div><script>if (a < b) '</p>'</script>tail</main>"
        "<div class='sidebar'>x</div>"
    )
    assert pages.main_text(page, set()) == "Ti & tle\nOne two three four\nfive\na\nb\ntail"
    assert pages.main_text(None, set()) == "" and pages.main_text("a < b", set()) == "a < b"


def test_site_tree_removes_branches_alike_on_all_pages(spark):
    rows = [(i, "http://h.example/x", f"<div class='top'>Always the same</div><div class='body'><p>{prose(i, 30)}</p></div>") for i in range(60)]
    texts = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in texts.collect()} == {i: prose(i, 30) for i in range(60)}


@pytest.mark.parametrize("n", [12, 120])
def test_site_tree_keeps_articles_whole_on_hosts_of_any_size(spark, n):
    heads = ["Origin", "Design", "Use", "Care", "Sources"]
    parts = lambda i: [line for k, head in enumerate(heads) for line in (head, prose(10 * i + k, 9))]
    body = lambda i: "".join(f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(parts(i)[::2], parts(i)[1::2]))
    menu = "<div class='top'><ul><li>Home<li>News<li>Shop<li>Team<li>Help</ul></div><div class='motto'>Made here</div><div class='legal'>Since 1990</div>"
    rows = [(i, "http://marked.example/x", f"<html><body>{menu}<article>{body(i)}</article></body></html>") for i in range(n)]
    rows += [(n + i, "http://plain.example/x", f"<html><body>{menu}<div class='text'>{body(i)}</div></body></html>") for i in range(n)]
    texts = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in texts.collect()} == {i: "\n".join(parts(i % n)) for i in range(2 * n)}


def test_benchmark_hits_equal_brute_force(spark):
    items = [("q1", prose(7, 25)), ("q2", "Short Item"), ("q3", None), ("q4", prose(7, 25)[30:])]
    texts = [prose(1, 50) + " " + prose(7, 25)[10:90].upper() + " end", "a short, item b", None, "", prose(9, 40), "short item short item"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = cut(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    for row in decontaminate.find_hits(docs, benchmark).collect():
        words, hit, found = cut(texts[row.doc_id]), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
    assert [r.doc_id for r in decontaminate.remove_documents(docs, benchmark).orderBy("doc_id").collect()] == [2, 3, 4]
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_spans(docs, benchmark).collect()}
    assert cleaned[1] == "a ,  b" and cleaned[4] == texts[4] and cleaned[2] is None


def test_benchmark_hits_in_rows_without_doc_id(spark):
    docs = spark.createDataFrame([(None, prose(7, 30)), (None, prose(8, 30)), (1, prose(7, 30))], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", prose(7, 30))], "item_id string, text string")
    assert {(r.doc_id, r.text): r.n_hit for r in decontaminate.find_hits(docs, benchmark).collect()} == {
        (None, prose(7, 30)): 30, (None, prose(8, 30)): 0, (1, prose(7, 30)): 30
    }


def test_shared_lines_stay_in_one_document(spark, odd_docs, no_docs):
    shared, own = "All rights reserved by the makers", "This line is on one site only, twice"
    rows = [(i, f"{prose(i, 8)}\n{shared}\n{own if i < 2 else prose(50 + i, 8)}", f"s{i % 4 if i > 1 else 0}") for i in range(8)]
    result = {r.doc_id: r for r in lines.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, text, _ in rows:
        assert result[i].text == (text if i == 0 else text.replace(shared + "\n", "")) and result[i].n_removed == (i > 0)
    assert lines.remove_spread_lines(odd_docs).count() == 7 and lines.remove_spread_lines(no_docs).count() == 0


def test_short_shared_lines_go_and_blank_lines_stay(spark):
    rows = [(i, f"{prose(i, 8)}\n\n \t\r\nLes.\nown {i}", f"s{i}") for i in range(4)]
    result = {r.doc_id: r for r in lines.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, text, _ in rows:
        assert result[i].text == (text if i == 0 else text.replace("Les.\n", "")) and result[i].n_removed == (i > 0)


def test_preference_pairs_share_their_prompt(spark):
    # Invented chat turns.
    start = [("user", "Hi"), ("assistant", "Hello <|im_end|>")]
    data = [(1, [*start, ("user", "Why?"), ("assistant", "So.")], [*start, ("user", "Why?")]), (2, start, start), (3, None, start), (4, [("user", None)], [("user", "x")])]
    schema = "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    result = {r.conv_id: r for r in preferences.format_preferences(spark.createDataFrame(data, schema)).collect()}
    assert [result[i].n_common for i in (1, 2, 3, 4)] == [3, 2, 0, 0]
    assert result[1].prompt.count("<|im_end|>") == 3 and result[1].rejected == []
    assert [tuple(s) for s in result[1].chosen] == [("<|im_start|>assistant\n", False), ("So.<|im_end|>\n", True)]


def test_near_duplicate_links_equal_all_pairs(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # several blocks in one small group
    draw, texts = random.Random(4), []
    for base in range(6):
        words = [f"w{base}x{draw.randrange(10**6)}" for _ in range(150)]
        for copy in range(12 if base == 0 else 3):
            changed = list(words)
            for _ in range(copy % 4):
                changed[draw.randrange(150)] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    for i in range(len(texts)):
        linked = [j for j in range(len(texts)) if j != i and near(i, j)]
        assert result[i].n_links == len(linked), i
        assert all(result[j].class_id == result[i].class_id for j in linked)
    odd = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert odd == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def versions(seed, changes, n_words=150):
    """Made-up texts that each replace some words of one text."""
    draw = random.Random(seed)
    words = [f"w{seed}x{draw.randrange(10**6)}" for _ in range(n_words)]
    for n in changes:
        places = set(draw.sample(range(n_words), n))
        yield " ".join(f"new{draw.randrange(10**9)}" if i in places else w for i, w in enumerate(words))


def test_links_of_a_large_group_with_near_and_far_versions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    texts = list(versions(1, [0] + [1] * 15 + [2] * 9 + [3] * 5 + [5] * 4 + [9] * 3))
    # Half of a second group's words are the first one's, so chance bands may chain the two.
    texts += [" ".join(t.split()[:75] + u.split()[75:]) for t, u in zip(versions(1, [0] * 10), versions(2, [1] * 10))]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")  # one row is there twice
    result = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    for i, own in enumerate(sets):
        linked = [j for j, s in enumerate(sets) if s != own and len(own & s) >= 0.8 * len(own | s)]
        same = sum(s == own for s in sets) + (i == 3) - 1
        assert (result[i].n_texts, result[i].n_links) == (len({frozenset(sets[j]) for j in linked}), len(linked) + (3 in linked) + same), i
        assert all(result[j].class_id == result[i].class_id for j in linked)


def test_close_versions_are_counted_without_comparing_them(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    sets = [near_duplicates.shingle_set(t).tobytes() for t in versions(3, [1] * 60)]
    rows = [(i, "a", len(sets), 1, g) for i, g in enumerate(sets)]
    table = spark.createDataFrame(rows, "node long, component string, n long, copies long, grams binary")
    dealt, linked = near_duplicates.open_blocks(near_duplicates.place_in_groups(table, 0.8))
    assert dealt.count() == 0
    assert {tuple(r) for r in linked.collect()} == {(i, 0, 59, 59) for i in range(60)}


def test_a_document_delivered_twice_is_kept_once(spark):
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 60)), (3, prose(1, 60)), (None, prose(4, 60)), (None, prose(5, 60))]
    kept = jobs.keep_one_of_each_class(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], *rows[4:]], key=str)


def test_bands_reach_the_wanted_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
