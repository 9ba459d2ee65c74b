${lake_crawl_schema}
