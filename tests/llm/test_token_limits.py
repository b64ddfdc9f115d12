"""Context limits that no document has as its length."""

from clickpath.llm.token_lengths import at_limits, length_histogram


def test_any_limit_is_answered(spark):
    lengths, limits = [5, 9, 9, 2000, 5000], [1, 5, 7, 4096, 9000]
    rows = at_limits(length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")), limits).collect()
    expected = {n: (lengths.count(n), sum(x > n for x in lengths), sum(min(x, n) for x in lengths), 5016 + 2007) for n in limits}
    assert {r.token_limit: (r.n_docs, r.docs_over, r.tokens_within, r.total_tokens) for r in rows} == expected
    assert all(abs(r.share_fitting - sum(x <= r.token_limit for x in lengths) / 5) < 1e-9 for r in rows)
