"""Output storage: report files, Parquet tables, tables persisted across runs, and scratch space."""
