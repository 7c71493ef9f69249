"""Entry point for ``python -m foliowalk`` and ``spark-submit``."""

import sys

from foliowalk.cli import main

if __name__ == "__main__":
    sys.exit(main())
