"""Domain-agnostic DataFrame operators that Spark lacks, parameterized by column name."""
