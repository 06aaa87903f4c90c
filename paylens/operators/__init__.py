"""The analytics, each a DataFrame-to-DataFrame transformation, with SQL statements of what the queries return."""
