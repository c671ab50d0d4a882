"""Property tests of the text keys against Python's own Unicode handling."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from camadas.functions.text import name_key, plain_key

LETTERS = "aeioucnAEIOUCNãáàâäéêëíïóôõöúüçñÁÉÍÓÚÂÊÔÃÕÇ"
MARKS = "\u0300\u0301\u0302\u0303\u0308\u0327"
SPACES = " \t\n  "
TEXT = st.text(alphabet=LETTERS + MARKS + SPACES + ".-'", max_size=25)


def _python_name_key(s):
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


def _python_plain_key(s):
    stripped = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(stripped.lower().split())


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_keys_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(name_key(F.col("v")).alias("n"), plain_key(F.col("v")).alias("p")).collect()
    for v, r in zip(values, got):
        assert r.n == _python_name_key(v)
        assert r.p == _python_plain_key(v)
