"""The jobs: datasets built from the raw tables, the lake reports, the commit
and file analytics, the full build and the repository classifier."""
