"""CLI entry point for `python -m stocktide` and `spark-submit stocktide/__main__.py`."""

import sys

from stocktide.cli import main

if __name__ == "__main__":
    sys.exit(main())
