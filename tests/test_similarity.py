import random
from itertools import product

import pytest

from clinicrelay.algorithms.similarity import edit_distance_join


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    short_strings = {
        "".join(chars)
        for length in range(1, 5)
        for chars in product("ab", repeat=length)
    }
    strings = sorted(
        short_strings
        | {"".join(rng.choices("abc", k=rng.randint(3, 9))) for _ in range(170)}
    )
    df = spark.createDataFrame([(text,) for text in [*strings, None]], "text string")
    matches_df = edit_distance_join(
        df.toDF("probe"), "probe", df.toDF("listed"), "listed", max_edits
    )
    all_pairs = [
        (left, right, edit_distance(left, right))
        for left, right in product(strings, strings)
    ]
    assert sorted(matches_df.collect()) == [
        pair for pair in all_pairs if pair[2] <= max_edits
    ]
