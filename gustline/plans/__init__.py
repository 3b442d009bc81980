"""Jobs over a folder of tables, table builds and the incremental store."""
