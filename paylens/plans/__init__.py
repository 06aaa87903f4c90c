"""Ready-to-run jobs: the query catalogue, composite reports, loads, incremental refresh and snapshot storage."""
