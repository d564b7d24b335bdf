"""loglens: log and clickstream analytics on Spark tables and streams.

Subpackages: ``functions`` (column expressions), ``sources`` (message logs,
ledgers, delimited exports), ``operators`` (DataFrame-to-DataFrame jobs),
``streaming`` (micro-batch jobs) and ``plans`` (jobs over a data folder).
Ship the package to executors (a wheel or ``--py-files``) when a job runs
Python code there; only the keyed-state job does.
"""

__version__ = "0.1.0"
