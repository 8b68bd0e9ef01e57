"""Jobs of the form ``job(spark, tables)``: read tables from a folder, return a DataFrame."""
