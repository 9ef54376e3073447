"""Built-in reports and jobs, each a function that takes a SparkSession and a source of input tables.

Queries that write output accept a `target` folder, which defaults to a new one under the shared folder.
Each module has a companion `_sql` module with equivalent DuckDB SQL that the tests use as a reference.
That SQL follows the definitions literally and is not designed to scale.
"""
