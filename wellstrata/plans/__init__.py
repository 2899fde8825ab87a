"""Job definitions, one package per domain.

A *job* is a function of `(spark, data_dir)` that reads the input tables under `data_dir` and returns its
result as a DataFrame. Jobs that publish files also take `output_dir`. Each package lists its jobs in
`__all__`; the underlying transformations take and return DataFrames and can be used on their own.
"""
