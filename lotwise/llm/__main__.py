"""CLI entry point for the corpus jobs: ``python -m lotwise.llm <job> <data_dir> [options]``."""

import sys

from lotwise.cli import discover_jobs, main
from lotwise.llm import jobs

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs([jobs])))
