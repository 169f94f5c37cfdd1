"""Command-line entry point for the corpus jobs: `python -m coverbook.llm --help`."""

import sys

from coverbook.catalog import discover_jobs
from coverbook.cli import main

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs("llm")))
