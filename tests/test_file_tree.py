"""Test executor-side file listing and reading against Spark's built-in reader."""

from tests.support import to_sorted_tuples
from tickerstar.sources import file_tree
from tickerstar.sources.page_files import SavedCrawls

INCLUDED_PATHS = [
    "a.html",
    "crawl 1/é%20#.html",
    "crawl-2/b.html",
    "crawl-2/c.html/d.html",
    "_n=1/e.html",
]
SKIPPED_PATHS = ["_a.html", ".a.html", "_hidden/a.html", "crawl-2/a.txt"]


def test_executor_side_reader_matches_spark_reader(spark, tmp_path, monkeypatch):
    pages_dir = tmp_path / "saved pages"
    for name in INCLUDED_PATHS + SKIPPED_PATHS:
        (pages_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (pages_dir / name).write_text(name * 400_000, "utf-8")
    (pages_dir / "empty.html").touch()

    def read_fetches():
        crawls = SavedCrawls(spark, str(pages_dir))
        fetches_df = crawls.with_html(crawls.fetches())
        n_listed = sum(file.endswith(".html") for file in fetches_df.inputFiles())
        return n_listed, to_sorted_tuples(
            fetches_df.selectExpr("* EXCEPT (html)", "md5(html)")
        )

    n_listed_on_driver, fetches = read_fetches()
    assert n_listed_on_driver == 0 and sorted(row[0] for row in fetches) == sorted(
        INCLUDED_PATHS
    )
    monkeypatch.setattr(file_tree, "_is_reachable", lambda uri: False)
    assert read_fetches()[1] == fetches
