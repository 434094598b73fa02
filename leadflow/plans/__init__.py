"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write also take ``output_dir``, a ``Warehouse`` directory. It defaults to a new directory under
the cluster's checkpoint directory. Set it to ``data_dir`` to update the tables in place.

Most modules have a companion ``<module>_sql`` with equivalent DuckDB queries. The tests compare their results.
"""
