"""Captures are found by the URL as a caller writes it."""

from clickpath.llm.web_archive import captures, find_captures, index_captures, write_archives


def test_capture_lookup_by_raw_url(spark, scratch_dir):
    # Invented addresses: an apostrophe in the path, and a host outside ASCII.
    urls = ["https://www.example.org/it's", "https://www.Übung.example/a b", "https://www.example.org/its"]
    write_archives(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, html string"), f"{scratch_dir}/warc")
    index_captures(spark, f"{scratch_dir}/warc", f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    assert [[r.page_id for r in captures(index, [u]).collect()] for u in urls] == [[0], [1], [2]]
    assert [r.page_id for r in captures(index, ["https://www.übung.example/a%20b"]).collect()] == [1]


def test_lookup_of_many_urls(spark, scratch_dir):
    # Invented pages: most without a URL, so that one key fills several blocks; repeated URLs and a repeated row.
    urls = [None if i % 3 else f"https://h{i % 7}.example/{i % 10}" for i in range(60)]
    pages = spark.createDataFrame([*enumerate(urls), (59, urls[59])], "page_id long, url string").selectExpr("*", "'x' AS html")
    write_archives(pages, f"{scratch_dir}/many")
    index_captures(spark, f"{scratch_dir}/many", f"{scratch_dir}/many-index", lines_per_block=3)
    index = spark.read.parquet(f"{scratch_dir}/many-index")
    assert index.count() > 20
    assert sorted(r.page_id for r in find_captures(index, pages).collect()) == [*range(60), 59]
    some = {urls[3], urls[42], "https://h9.example/none"}
    asked = spark.createDataFrame([(u,) for u in [*some, urls[3]]], "url string")
    assert sorted(r.page_id for r in find_captures(index, asked).collect()) == [i for i, u in enumerate(urls) if u in some]
    assert find_captures(index.limit(0), asked).collect() == []
