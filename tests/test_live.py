import pytest
from leafline.sources.http import fetch_requests


def test_failed_requests_have_no_status(spark):
    requests = spark.createDataFrame([(1, 5)], "poll_id bigint, endpoint_id bigint")
    [row] = fetch_requests(requests, "nosuchscheme://host/{id}", tasks=1).collect()
    assert (row.endpoint_id, row.status_code, row.body) == (5, None, None)
