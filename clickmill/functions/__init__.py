"""Column expressions. Most use built-in Spark functions; `vectors` and `text` have Arrow UDFs."""
