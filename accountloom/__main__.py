"""Entry point for ``python -m accountloom``."""

import sys

from accountloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
