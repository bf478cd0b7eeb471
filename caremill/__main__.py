"""Entry point for ``python -m caremill`` and for ``spark-submit``."""

import sys

from caremill.cli import main

if __name__ == "__main__":
    sys.exit(main())
