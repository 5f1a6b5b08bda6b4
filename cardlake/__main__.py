"""Entry point for `python -m cardlake` and spark-submit."""

from cardlake.cli import main

main()
