"""Entry point for ``python -m downrange`` and ``spark-submit downrange/__main__.py``."""

import sys

from downrange.cli import main

if __name__ == "__main__":
    sys.exit(main())
