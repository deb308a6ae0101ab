"""Entry point for `python -m caseload` and `spark-submit`."""

import sys

from caseload.cli import main

if __name__ == "__main__":
    sys.exit(main())
