"""Entry point for ``python -m postlake`` and ``spark-submit``."""

import sys

from postlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
