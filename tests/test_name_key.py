"""The JVM-side key of ASCII names equals the Python key, and the split keying gives
every value the same key as the Pandas UDF alone."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from waymark.functions.names import _key, name_key, with_name_key

ASCII_TEXT = st.text(alphabet=st.characters(max_codepoint=127), max_size=12)
# ASCII and Unicode white space, letters, composed and decomposed A-ring, a ligature
PIECES = list(" \t\n\x0b\x0c\r\x1c\x1f\xa0 aAzZ0-") + ["å", "Å", "Å", "ø", "Ø", "ﬁ"]
ANY_TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=4, deadline=None)
@given(st.lists(ASCII_TEXT, min_size=1, max_size=300))
def test_ascii_key_equals_python_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.k for r in with_name_key(df, "v", "k").collect()}
    assert got == {v: _key(v) for v in values}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(ANY_TEXT, st.none()), min_size=1, max_size=300))
def test_split_keying_matches_udf(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    split = sorted((r.v or "", r.k or "") for r in with_name_key(df, "v", "k").collect())
    udf = sorted((r.v or "", r.k or "") for r in df.withColumn("k", name_key("v")).collect())
    assert split == udf
    assert len(split) == len(values)
