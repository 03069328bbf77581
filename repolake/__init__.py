"""repolake: Spark jobs that turn raw source-code repository tables into a
date-partitioned Parquet lake and report on the Python code inside it.

The four raw inputs are repository language listings, commits, file paths per
branch and blob contents.  From them the jobs select Python repositories,
date each one by its newest commit, attach the master-branch files with their
contents, keep an analysis window, publish the lake and answer questions about
imports, file names and phrases.  Every step is an ordinary DataFrame plan.
"""

__all__ = ["settings", "schemas"]
