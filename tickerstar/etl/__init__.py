"""ETL jobs that load scraped pages into staging and staged data into the star schema."""
