import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.functions.address import wrap_lines


def greedy_wrap(text, widths):
    """Word-by-word greedy wrap, written independently of the regex form."""
    words = (text or "").split()
    lines, i = [], 0
    for n, width in enumerate(widths):
        line = []
        while i < len(words):
            candidate = " ".join(line + [words[i]])
            if len(candidate) <= width or (n > 0 and not line):
                line.append(words[i])
                i += 1
            else:
                break
        lines.append(" ".join(line))
    return tuple(lines) + (" ".join(words[i:]),)


def wrap_all(spark, texts, widths):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    from pyspark.sql import functions as F

    return [tuple(r) for r in df.select(*wrap_lines(F.col("s"), widths)).collect()]


CASES_555 = [
    (None, ("", "", "", "")),
    ("", ("", "", "", "")),
    (" \t", ("", "", "", "")),
    ("ab cd", ("ab cd", "", "", "")),
    ("ab cde", ("ab", "cde", "", "")),
    ("ab cd\t\tef", ("ab cd", "ef", "", "")),
    ("abcdefg hi", ("", "abcdefg", "hi", "")),
    ("ab cdefghi j k", ("ab", "cdefghi", "j k", "")),
    ("aaaa bbbb cccc dddd e", ("aaaa", "bbbb", "cccc", "dddd e")),
    ("aaaaaa bbbbbb c", ("", "aaaaaa", "bbbbbb", "c")),
    ("😀😀 😀😀 é", ("😀😀 😀😀", "é", "", "")),
]


def test_hand_traced_cases(spark):
    got = wrap_all(spark, [c[0] for c in CASES_555], (5, 5, 5))
    assert got == [c[1] for c in CASES_555]


@pytest.mark.parametrize(
    "text,widths,expected",
    [
        ("10 avenue des exemples anonymes batiment nord", (10, 20, 20), ("10 avenue", "des exemples", "anonymes batiment", "nord")),
        ("12 avenue de la migration enterprise data platform", (10, 15, 20), ("12 avenue", "de la migration", "enterprise data", "platform")),
        ("", (60, 40, 40), ("", "", "", "")),
    ],
)
def test_documented_examples(spark, text, widths, expected):
    assert wrap_all(spark, [text], widths) == [expected]


WORD = st.text(alphabet=st.sampled_from("abcdéZ😀-"), min_size=1, max_size=12)
SEP = st.sampled_from([" ", "  ", "\t", " ", " ", "\n", " 　 "])


@st.composite
def streets(draw):
    words = draw(st.lists(WORD, max_size=14))
    seps = draw(st.lists(SEP, min_size=len(words) + 1, max_size=len(words) + 1))
    return seps[0] + "".join(w + s for w, s in zip(words, seps[1:]))


@settings(max_examples=25, deadline=None)
@given(st.lists(streets(), min_size=1, max_size=30), st.sampled_from([(5, 5, 5), (10, 8, 12), (60, 40, 40), (3, 20, 4)]))
def test_matches_greedy_wrap_and_rebuilds_text(spark, texts, widths):
    got = wrap_all(spark, texts, widths)
    for text, lines in zip(texts, got):
        assert lines == greedy_wrap(text, widths)
        assert " ".join(p for p in lines if p) == " ".join(text.split())
