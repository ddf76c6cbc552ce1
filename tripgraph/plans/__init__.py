"""End-to-end jobs over a data folder. Each takes ``(spark, folder, ...)`` and
returns a DataFrame; jobs that write put their output below the shared folder
(see :mod:`tripgraph.session`) and return what they read back."""
