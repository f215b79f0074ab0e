"""CLI entry point for `python -m halfstar` and `spark-submit`."""

import sys

from halfstar.cli import main

sys.exit(main())
