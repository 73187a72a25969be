"""Entry point for `python -m segue` and `spark-submit`."""

from segue.cli import main

main()
