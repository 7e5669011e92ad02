"""Command-line entry point for ``spark-submit``."""

import sys

from tabwright.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
