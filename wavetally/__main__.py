"""Run the command line interface: ``python -m wavetally --help``."""

import sys

from wavetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
