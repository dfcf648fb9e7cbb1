"""Ready-to-run jobs, each a function of a session and a library folder that returns its result.

Jobs that write take an ``out`` folder and publish a run there (see ``storage.runs``); without one
they write to the shared scratch folder. Beside a module of jobs, its ``*_sql`` module states the
same results in DuckDB's SQL, which the tests compare the jobs with.
"""
