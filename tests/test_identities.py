from collections import Counter

import pytest

from leafline.operators.identities import merge_identities
from leafline.plans.load import merge_botanist_identities
from leafline.plans.transform import transform_rows
from leafline.sources.tables import read_table


def literal_identities(stored, rows):
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    def nodes(row):
        return [(kind, text) for kind, text in zip("ep", row) if text]

    for row in [*stored, *rows]:
        ends = sorted(find(x) for x in nodes(row))
        for x in ends[1:]:
            top[x] = ends[0]
    emails, readings = Counter(find(x) for x in top if x[0] == "e"), Counter(find(nodes(r)[0]) for r in rows if nodes(r))
    return sorted((x[1], find(x)[1], emails[find(x)], readings[find(x)]) for x in top if x[0] == "e")


def test_long_chains_blanks_and_equal_text(spark):
    # Made-up contacts: one chain of 60 links in mixed order, blanks, and a phone with the text of an email.
    chain = [(f"m{i * 37 % 61}@x", f"{i}") for i in range(60)] + [(f"m{(i + 1) * 37 % 61}@x", f"{i}") for i in range(60)]
    rows = [*chain, *chain[:7], ("a@x", None), ("a@x", ""), ("A@x", "  "), ("", "999"), (None, None), ("q@x", "a@x"), (None, "a@x")]
    stored = [("s@x", "5"), ("t@x", "999"), ("u@x", None)]
    schema = "botanist_email string, botanist_phone string"
    got = merge_identities(spark.createDataFrame(stored, schema), spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == literal_identities(stored, rows)
    assert merge_identities(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_people_of_the_polls(spark, request, which):
    data_dir = request.getfixturevalue(which)
    columns = ["botanist_email", "botanist_phone"]
    stored = read_table(spark, data_dir, "botanist").select(*columns).collect()
    keyed = transform_rows(spark, data_dir, columns=["poll_id", "endpoint_id", *columns])
    want = literal_identities(stored, keyed.select(*columns).collect())
    assert sorted(map(tuple, merge_botanist_identities(spark, data_dir).collect())) == want
