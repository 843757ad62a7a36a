"""Reading and writing: input tables, landed raw files, dated landing folders, CSV/JSON
exports, the raw staging table and the run-partitioned change log."""
