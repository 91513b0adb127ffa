"""Command-line entry point for the corpus jobs: ``python -m accountloom.llm JOB``."""

import sys

from accountloom.cli import main
from accountloom.llm import jobs
from accountloom.registry import collect_module_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=collect_module_jobs(jobs)))
