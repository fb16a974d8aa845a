"""Entry point for `python -m emberwind` and `spark-submit`."""

import sys

from emberwind.cli import main

if __name__ == "__main__":
    sys.exit(main())
