"""Reports over the hiring tables, written as Spark DataFrame plans."""
