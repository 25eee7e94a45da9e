"""End-to-end jobs.

Each module holds pipelines over DataFrames with explicit output paths, and
job functions of ``(spark, source_dir)`` that read the landed tables from a
folder, run the pipeline with outputs under the session's shared folder and
return the result as a DataFrame.
"""
