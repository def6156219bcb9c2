"""Per-site metrics that plain SQL does not state exactly: estimates and the as-of join."""

import os

import pytest

from parley import jobs
from parley.operators import presence


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_estimates_within_bound(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    for estimate, exact, column in [
        (jobs.approx_visitors_per_site, jobs.visitors_per_site, "visitors"),
        (jobs.approx_operators_per_site, jobs.operators_per_site, "operators"),
    ]:
        want = {r.site_id: r[column] for r in exact(spark, path).collect()}
        got = {r.site_id: r[1] for r in estimate(spark, path).collect()}
        assert set(got) == set(want)
        for site, n in want.items():
            if n <= 100:
                assert got[site] == n
            else:
                assert abs(got[site] - n) <= 0.05 * n


def test_approx_summary_matches_exact_counts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    exact = {r.site_id: r for r in jobs.site_summary(spark, path).collect()}
    approx = {r.site_id: r for r in jobs.approx_site_summary(spark, path).collect()}
    assert set(exact) == set(approx)
    for site, row in exact.items():
        a = approx[site]
        assert (a.emails, a.chats) == (row.emails, row.chats)
        assert a.operators_estimate == row.operators and a.visitors_estimate == row.visitors


@pytest.mark.parametrize("bucket_seconds,max_rows", [(1, 10 ** 9), (3600, 10 ** 9), (86_400, 50),
                                                     (10 ** 9, 10 ** 9), (10 ** 9, 100)])
def test_asof_independent_of_bucket_width_and_slicing(spark, data_dir, bucket_seconds, max_rows):
    """Bucket width and the cutting of crowded buckets change the work split, not the result."""
    path = os.path.join(data_dir, "sf0.01")
    messages, statuses = jobs.table(spark, path, "messages"), jobs.table(spark, path, "statuses")
    got = sorted(presence.asof_last_online(messages, statuses, bucket_seconds, max_rows).collect())
    want = sorted(jobs.asof_last_online(spark, path).collect())
    assert got == want


def test_classification_equals_asof_match(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    labels = {r.system_id: r.chat for r in jobs.classify_messages(spark, path).collect()}
    matched = {r.system_id: r.last_online is not None for r in jobs.asof_last_online(spark, path).collect()}
    assert labels == matched
