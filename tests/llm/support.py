"""Text generators and edge-case tables for testing the corpus operators. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import accumulate

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / (rank + 10) for rank in range(len(_VOCABULARY)))
)

# Names likely to collide with the operators' temporary columns.
COLLIDING_COLUMNS = "id key node row digest _rank _node _key _found _owner _edit _doc _plan _block".split()


def words(seed, count):
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=count
    )


def generate_text(seed, count):
    return " ".join(words(seed, count))


def replace_words(text, seed, count):
    """Replace ``count`` randomly chosen words with tokens that occur nowhere else."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), count):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_shingles(text, size):
    tokens = plain_words(text)
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return Counter(tuple(tokens[start : start + size]) for start in starts)


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in zip(ids, texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_row = (1, generate_text("twice", 80), "en", "web", 0)
    return [
        duplicate_row,
        duplicate_row,
        (2, None, None, None, None),
        (3, "", "en", "web", 0),
        (4, " \n\t ", "de", "books", 4),
        (5, "?!", "fr", None, 2),
        (6, generate_text("long", 150_000), "en", "books", 0),
        (7, "z" * 700_000, None, "web", 0),
        (8, "中文没有空格 😀 \x00 İß", "zh", "web", 0),
        (9, generate_text("one", 60), "en", "web", 0),
        (9, generate_text("other", 60), "en", "web", 0),
        (None, generate_text("nameless", 60), "en", "web", 0),
        (None, None, None, None, None),
    ]


def make_edge_case_documents(spark):
    """Build a DataFrame of the edge-case rows plus ``COLLIDING_COLUMNS``, each set to its own name."""
    docs = spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS]
    )


def assert_extra_columns_preserved(df):
    assert df.select(*COLLIDING_COLUMNS).distinct().collect() == [
        tuple(COLLIDING_COLUMNS)
    ]


def collect_by_id(df, column):
    return dict(df.select("doc_id", column).collect())
