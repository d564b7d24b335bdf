"""Run a pipeline app: ``python -m loglens <app> --help``."""

from loglens.apps import main

main()
