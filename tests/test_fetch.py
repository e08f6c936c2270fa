"""Requests for vehicle pages."""

from stopweave.sources.fetch import PAGES_AT_ONCE, fetch_pages


def test_a_task_hands_on_its_responses_in_small_parts(spark):
    requests = spark.range(3 * PAGES_AT_ONCE + 1).selectExpr("cast(id as string) as vehicle_id")

    def transport(part):
        return [(200, f" {url} ", str(len(part))) for url in part["url"]]

    found = fetch_pages(requests, "stored:%s", transport, partitions=1).collect()
    assert {r["vehicle_id"]: r["body"] for r in found} == {str(i): f"stored:{i}" for i in range(3 * PAGES_AT_ONCE + 1)}
    assert max(int(r["error"]) for r in found) == PAGES_AT_ONCE
