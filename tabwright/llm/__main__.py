"""The command line for the corpus jobs: ``python -m tabwright.llm JOB DATA_DIR``."""

import sys

from tabwright.__main__ import main
from tabwright.catalogue import discover_jobs
from tabwright.llm import jobs

if __name__ == "__main__":
    sys.exit(main(catalogue=discover_jobs(jobs)))
