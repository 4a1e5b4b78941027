"""Entry point for ``python -m weekmart`` and for ``spark-submit``."""

import sys

from weekmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
