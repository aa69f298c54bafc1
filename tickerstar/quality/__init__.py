"""Data quality reports for the crawl and the staging table."""
