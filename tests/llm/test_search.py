"""Vector search and URL rules, on made-up rows."""

import numpy as np
import pytest

from leafline.llm import url_filter, vector_search


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 8)).round(2)
    vectors[100:300] = vectors[7]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0, 2.0]), (1005, []), (1006, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 700, 50))
    for query, near in found.items():
        scores = vector_search.cosines(np.broadcast_to(vectors[query], vectors.shape), vectors)
        scores[query] = -2
        assert near == np.lexsort((np.arange(700), -scores))[:5].tolist()


@pytest.mark.parametrize("vectors", [
    np.eye(40),  # all tied at cosine 0
    np.outer(2.0 ** np.arange(40), [1, 2]),  # scaled copies, all tied at 1
    np.concatenate([np.eye(30), -np.eye(30), 3 * np.eye(30)]),  # mirrored and scaled
], ids=["one-hot", "scaled", "mirrored"])
def test_ties_go_to_the_smaller_id(spark, vectors):
    n = len(vectors)
    ids = np.random.default_rng(2).permutation(n)
    df = spark.createDataFrame([(int(i), vectors[i].tolist()) for i in ids], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(df, df).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(n):
        scores = vector_search.cosines(np.broadcast_to(vectors[query], vectors.shape), vectors)
        scores[query] = -2
        assert found[query] == np.lexsort((np.arange(n), -scores))[:5].tolist()


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in vector_search.nearest_vectors(df, df).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert vector_search.nearest_vectors(df.limit(0), df).count() == 0


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr"), ("allow", "tie.org", ""), ("block", "tie.org", "")]


@pytest.mark.parametrize("url, expected", [
    ("https://A.Example.NET/en/1?x#y", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://example.net/de/", ("example.net", "/de/", "net/", "block")),
    ("http://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
    ("http://b.example.com/de", ("b.example.com", "/de", None, "allow")),
    ("http://x.net", ("x.net", "", None, "allow")),
    ("http://x.org/french/a", ("x.org", "/french/a", "org/fr", "allow")),
    ("http://www.tie.org?q=/", ("www.tie.org", "", "tie.org", "block")),
    (None, ("", "", None, "allow")), ("no scheme", ("", "", None, "allow")), ("", ("", "", None, "allow")),
])
def test_longest_rule_decides(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "replaced")], "page_id long, url string, verdict string")
    row = url_filter.judge_urls(pages, RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected
