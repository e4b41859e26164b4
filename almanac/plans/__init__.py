"""Named queries over a folder of tables, SQL views, and load jobs."""
