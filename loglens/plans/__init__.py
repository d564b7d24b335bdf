"""Jobs over a data folder of tables: one function of (spark, data_dir) per job, with DuckDB SQL of its result."""
